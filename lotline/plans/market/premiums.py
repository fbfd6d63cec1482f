"""Price premium estimates for homes in ZIP codes with a store, with progressively more controls."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, try_divide, when

from lotline.functions.columns import all_not_null
from lotline.models.bootstrap import bootstrap_medians
from lotline.models.fixed_effects import fit_fixed_effects
from lotline.operators.quantiles import Count, median, summarize
from lotline.operators.split import SEED
from lotline.plans.cleaning.cleaner import fit_price_imputer
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import with_store_flag
from lotline.plans.columns import CITY_COLUMNS, ROOM_COLUMNS
from lotline.sources.tables import Source
from lotline.workspace import run_in_parallel, small_table, stage

_NEAR = "is_near_store = 1"
_OTHER = "is_near_store = 0"


def _read_with_store_flag(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    return with_store_flag(
        spark, source, read_parsed(spark, source, "zip_code", "price", *columns)
    )


def _is_comparable() -> Column:
    return all_not_null((*CITY_COLUMNS, *ROOM_COLUMNS, "price")) & (
        col("house_size") > 0
    )


def _compare_by_store_proximity(
    listings: DataFrame, group_by: Sequence[str], column: str, prefix: str
) -> DataFrame:
    """Compute per-group counts and medians near stores and elsewhere, and the ratio of medians."""
    near_column = f"{prefix}_near"
    other_column = f"{prefix}_other"
    stats = summarize(
        listings,
        group_by,
        n_near=Count(column, where=_NEAR),
        n_other=Count(column, where=_OTHER),
        **{
            near_column: median(column, where=_NEAR),
            other_column: median(column, where=_OTHER),
        },
    )
    return stats.withColumn("price_ratio", try_divide(near_column, other_column))


def store_price_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Compare all listings near a store with the rest, with and without imputed prices."""
    flagged = stage(
        _read_with_store_flag(spark, source, *ROOM_COLUMNS).drop("zip_code"), "flagged"
    )
    imputer = fit_price_imputer(flagged)
    return summarize(
        imputer.transform(flagged.withColumn("valid_price", col("price"))),
        ["is_near_store"],
        n_listings=Count(),
        median_price=median("price"),
        mean_price=avg("price"),
        median_valid_price=median("valid_price"),
    )


def store_premium_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the median valid price in ZIP codes with and without a store, by state."""
    stats = _compare_by_store_proximity(
        _read_with_store_flag(spark, source, "state"), ["state"], "price", "median"
    )
    return stats.filter("n_near + n_other > 0")


def store_premium_like_for_like(spark: SparkSession, source: Source) -> DataFrame:
    """Compare price per square foot among listings with the same city, bed count and bath count.

    Only includes groups that have valid prices in ZIP codes both with and without a store.
    """
    listings = _read_with_store_flag(
        spark, source, *CITY_COLUMNS, *ROOM_COLUMNS, "house_size"
    )
    listings = listings.withColumn(
        "sqft_price", when(_is_comparable(), expr("price / house_size"))
    )
    stats = _compare_by_store_proximity(
        listings, (*CITY_COLUMNS, *ROOM_COLUMNS), "sqft_price", "sqft_price"
    )
    return stats.filter("n_near > 0 AND n_other > 0")


def store_premium_adjusted(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the store effect on log price, controlling for city, room counts and log size.

    The model has fixed effects for city and bed/bath group. The size and store coefficients are
    both null unless both are identifiable.
    """
    listings = _read_with_store_flag(
        spark, source, *CITY_COLUMNS, *ROOM_COLUMNS, "house_size"
    ).filter(_is_comparable())
    model_input = listings.selectExpr(
        "*", "ln(price) AS log_price", "ln(house_size) AS log_size"
    )
    fit = fit_fixed_effects(
        model_input,
        "log_price",
        ["log_size", "is_near_store"],
        CITY_COLUMNS,
        ROOM_COLUMNS,
    )
    effects = fit.slopes.values() if fit.slopes else (None, None)
    schema = (
        "n_listings bigint, n_cities bigint, size_effect double, store_effect double"
    )
    return small_table(spark, [(fit.n_rows, fit.n_absorbed, *effects)], schema)


def store_premium_interval(
    spark: SparkSession, source: Source, *, n_resamples: int = 4000, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the store premium, as a ratio of median prices.

    All listings in a ZIP code share the store flag, so this uses a cluster bootstrap over ZIP
    codes, stratified by that flag. The ratios are null if either stratum has no listing with both
    a valid price and a ZIP code.
    """
    flagged = stage(_read_with_store_flag(spark, source), "flagged")
    valid_prices = flagged.filter(all_not_null(("zip_code", "price")))

    def resample(is_near: int) -> tuple[int, np.ndarray]:
        listings = valid_prices.filter(col("is_near_store") == is_near)
        return bootstrap_medians(
            listings, "zip_code", "price", n_resamples, (seed, is_near)
        )

    (n_near, near_medians), (n_other, other_medians), observed = run_in_parallel(
        spark,
        lambda: resample(1),
        lambda: resample(0),
        lambda: _compare_by_store_proximity(
            valid_prices, [], "price", "median"
        ).first(),
    )
    bounds = (
        np.quantile(near_medians / other_medians, [0.025, 0.975]).tolist()
        if n_near and n_other
        else [None] * 2
    )
    ratio_fields = ", ".join(
        f"{name} double" for name in ("price_ratio", "ratio_low", "ratio_high")
    )
    row = (n_near, n_other, observed.price_ratio, *bounds)
    return small_table(
        spark, [row], f"n_near_zips bigint, n_other_zips bigint, {ratio_fields}"
    )


def prices_by_sale_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute listing counts and median prices by previous sale month and store proximity."""
    return summarize(
        _read_with_store_flag(spark, source, "prev_sold_date"),
        ["is_sold", "year_sold", "month_sold", "is_near_store"],
        n_listings=Count(),
        n_priced=Count("price"),
        median_price=median("price"),
    )
