"""Jobs that impute prices and lot sizes, or report the statistics used for imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from lotline.functions.columns import all_not_null
from lotline.operators.impute import ImputeStrategy, first_non_null
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import median, summarize
from lotline.plans.cleaning.cleaner import fit_lot_imputer, fit_price_imputer
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import is_kept, with_coordinates
from lotline.plans.columns import KEY_COLUMNS, ROOM_COLUMNS
from lotline.sources.tables import Source
from lotline.workspace import run_in_parallel, small_table


def read_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Read each listing's ID, bed and bath counts, and price (null if invalid)."""
    return read_parsed(spark, source, *KEY_COLUMNS, *ROOM_COLUMNS, "price")


def _read_retained_lots(spark: SparkSession, source: Source) -> DataFrame:
    columns = (*KEY_COLUMNS, "zip_code", "house_size", "prev_sold_date", "acre_lot")
    return with_coordinates(spark, source, read_parsed(spark, source, *columns)).filter(
        is_kept()
    )


def _imputed_prices(
    spark: SparkSession, source: Source, rule: ImputeStrategy, exact: bool = True
) -> DataFrame:
    prices = read_prices(spark, source)
    imputed = fit_price_imputer(prices, rule, exact=exact).transform(prices)
    return imputed.select(*KEY_COLUMNS, "price", "price_source")


def impute_group_median(spark: SparkSession, source: Source) -> DataFrame:
    """Impute each invalid price with the median of its bed/bath group.

    Falls back to the global median if the group has no valid prices. ``price_source`` records
    which median was used.
    """
    return _imputed_prices(spark, source, ImputeStrategy.GROUP_MEDIAN)


def impute_global_median(spark: SparkSession, source: Source) -> DataFrame:
    """Impute each invalid price with the median of all valid prices."""
    return _imputed_prices(spark, source, ImputeStrategy.GLOBAL_MEDIAN)


def impute_group_first(
    spark: SparkSession, source: Source, *, exact: bool = True
) -> DataFrame:
    """Impute each invalid price with the first valid price in its bed/bath group, ordered by ID.

    Falls back to the global median, which comes from a single-pass sketch if ``exact`` is false.
    """
    return _imputed_prices(spark, source, ImputeStrategy.GROUP_FIRST, exact)


def impute_group_median_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Return listings with invalid prices, imputed from single-pass approximate group medians."""
    prices = read_prices(spark, source)
    imputed = fit_price_imputer(prices, exact=False).transform(
        prices.filter("price IS NULL")
    )
    return imputed.selectExpr(
        *KEY_COLUMNS, "price", "price_source", "price_donors AS n_donors"
    )


def impute_cohort_median(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing lot sizes in retained listings with the median of those previously sold."""
    retained = _read_retained_lots(spark, source)
    imputed = fit_lot_imputer(retained).transform(
        retained.withColumn("lot_imputed", isnull("acre_lot"))
    )
    return imputed.select(*KEY_COLUMNS, "is_sold", "acre_lot", "lot_imputed")


def _overall_medians(spark: SparkSession, source: Source, *, exact: bool) -> DataFrame:
    imputers = run_in_parallel(
        spark,
        lambda: fit_price_imputer(
            read_prices(spark, source), ImputeStrategy.GLOBAL_MEDIAN, exact=exact
        ),
        lambda: fit_lot_imputer(_read_retained_lots(spark, source), exact=exact),
    )
    rows = [(imputer.column, imputer.n_donors, imputer.overall) for imputer in imputers]
    return small_table(
        spark, rows, "column_name string, n_donors bigint, median_value double"
    )


def exact_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median of all valid prices and the median lot size of retained, sold listings."""
    return _overall_medians(spark, source, exact=True)


def approx_median(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate price and lot size medians in one pass each.

    Each median is an observed value with a rank error of at most n/10,000.
    """
    return _overall_medians(spark, source, exact=False)


def price_group_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute imputation statistics per bed/bath group: counts, median price and first price."""
    return summarize(
        read_prices(spark, source).filter(all_not_null(ROOM_COLUMNS)),
        ROOM_COLUMNS,
        n_listings=count("*"),
        n_invalid=count_if(isnull("price")),
        median_price=median("price"),
        first_price=first_non_null("price", KEY_COLUMNS),
    )


def first_donors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listing whose price the ``GROUP_FIRST`` strategy uses for each bed/bath group."""
    donors = read_prices(spark, source).filter(all_not_null((*ROOM_COLUMNS, "price")))
    return donors.groupBy(*ROOM_COLUMNS).agg(
        F.min("listing_id").alias("listing_id"),
        first_non_null("price", KEY_COLUMNS).alias("first_price"),
    )


def group_median_transform(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each price with the median of its bed/bath group."""
    prices = read_prices(spark, source)
    medians = summarize(
        prices.filter(all_not_null(ROOM_COLUMNS)),
        ROOM_COLUMNS,
        group_median=median("price"),
    )
    joined = Lookup(medians, ROOM_COLUMNS).attach(prices)
    return joined.selectExpr(
        *KEY_COLUMNS, "price", "group_median", "price / group_median AS price_ratio"
    )


def group_price_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing with the count and range of valid prices in its bed/bath group.

    These indicate how reliable an imputed price is. Listings with a null bed or bath count do not
    match any group.
    """
    prices = read_prices(spark, source)
    ranges = prices.groupBy(*ROOM_COLUMNS).agg(
        count("price").alias("n_donors"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return (
        Lookup(ranges, ROOM_COLUMNS)
        .attach(prices.drop("price"))
        .fillna({"n_donors": 0})
    )
