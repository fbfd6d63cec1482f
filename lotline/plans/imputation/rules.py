"""Compare the three price imputation rules: global median, group median and first in group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr

from lotline.functions.columns import all_not_null
from lotline.operators.impute import ImputeStrategy, first_non_null
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import (
    OrderStatistic,
    median,
    summarize,
    summarize_with_overall,
)
from lotline.plans.columns import KEY_COLUMNS, ROOM_COLUMNS
from lotline.plans.imputation.jobs import read_prices
from lotline.sources.tables import Source
from lotline.workspace import stage


def _join_group_and_global_stats(
    rows: DataFrame, stats_lookup: Lookup, stat_names: list[str]
) -> DataFrame:
    """Join each row to its group's statistics and the global ``stat_names`` as ``all_<name>``."""
    global_stats = stats_lookup.table.filter(~all_not_null(ROOM_COLUMNS))
    prefixed_stats = global_stats.selectExpr(
        *(f"{name} AS all_{name}" for name in stat_names)
    )
    return Lookup(prefixed_stats, []).attach(stats_lookup.attach(rows))


def impute_rule_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Return each rule's imputed price for every listing without a valid price."""
    prices = read_prices(spark, source)
    fill_values = summarize_with_overall(
        prices,
        ROOM_COLUMNS,
        middle=median("price"),
        first_price=first_non_null("price", KEY_COLUMNS),
    )
    missing_prices = _join_group_and_global_stats(
        prices.filter("price IS NULL"), Lookup(fill_values, ROOM_COLUMNS), ["middle"]
    )
    return missing_prices.selectExpr(
        *KEY_COLUMNS,
        "all_middle AS by_global_median",
        "coalesce(middle, all_middle) AS by_group_median",
        "coalesce(first_price, all_middle) AS by_group_first",
    )


def _leave_one_out_median(prefix: str) -> Column:
    """Return the group median excluding the current row, or null for a single-row group.

    Removing one value shifts the median by half a rank, so the three central order statistics
    determine the result for every row. This avoids recomputing the median per listing.
    """
    n, below, middle, above = (
        f"{prefix}{name}" for name in ("n", "below", "middle", "above")
    )
    return expr(f"""CASE WHEN {n} % 2 = 0 THEN if(price <= {middle}, {above}, {middle})
                 WHEN price < {middle} THEN {middle} / 2 + {above} / 2
                 WHEN price > {middle} THEN {below} / 2 + {middle} / 2
                 ELSE {below} / 2 + {above} / 2 END""")


def _leave_one_out_estimates(known_prices: DataFrame) -> DataFrame:
    """Return each known price with its leave-one-out estimate under every rule."""
    median_aggs = {
        "n": count("*"),
        "below": OrderStatistic("price", 0.5, -1),
        "middle": OrderStatistic("price", 0.5),
        "above": OrderStatistic("price", 0.5, 1),
    }
    first_aggs = {
        "first_id": F.min("listing_id"),
        "first_price": first_non_null("price", KEY_COLUMNS),
    }
    statistics = summarize_with_overall(
        known_prices, ROOM_COLUMNS, **median_aggs, **first_aggs
    )
    prices_with_stats = _join_group_and_global_stats(
        known_prices, Lookup(statistics, ROOM_COLUMNS), list(median_aggs)
    )

    # A group's first listing cannot be imputed from its own price, so use the second listing's.
    grouped_without_first = prices_with_stats.filter("listing_id > first_id").groupBy(
        *ROOM_COLUMNS
    )
    second_price_lookup = Lookup(
        grouped_without_first.agg(
            first_non_null("price", KEY_COLUMNS).alias("second_price")
        ),
        ROOM_COLUMNS,
    )
    group_first = expr("if(listing_id = first_id, second_price, first_price)")

    global_median = _leave_one_out_median("all_")
    return second_price_lookup.attach(prices_with_stats).select(
        "price",
        global_median.alias(ImputeStrategy.GLOBAL_MEDIAN.value),
        coalesce(_leave_one_out_median(""), global_median).alias(
            ImputeStrategy.GROUP_MEDIAN.value
        ),
        coalesce(group_first, global_median).alias(ImputeStrategy.GROUP_FIRST.value),
    )


def impute_rule_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each rule's error using leave-one-out cross-validation on the known prices."""
    known_prices = stage(read_prices(spark, source), "prices").filter(
        "price IS NOT NULL"
    )
    rules = [rule.value for rule in ImputeStrategy]
    errors = _leave_one_out_estimates(known_prices).selectExpr(
        *(f"abs({rule} - price) AS {rule}" for rule in rules)
    )
    metrics = summarize(
        errors,
        [],
        n_listings=count(ImputeStrategy.GLOBAL_MEDIAN.value),
        **{f"{rule}_mean": avg(rule) for rule in rules},
        **{f"{rule}_median": median(rule) for rule in rules},
    )
    stack_args = ", ".join(
        f"'{rule}', n_listings, {rule}_mean, {rule}_median" for rule in rules
    )
    columns = "rule_name, n_listings, mean_abs_error, median_abs_error"
    return metrics.selectExpr(f"stack({len(rules)}, {stack_args}) AS ({columns})")
