"""Jobs that split the listings retained by cleaning into training and test sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from lotline.functions.dates import parse_date
from lotline.operators import split
from lotline.operators.quantiles import Count, median, summarize
from lotline.plans.cleaning.cleaner import Cleaner
from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.cleaning.locations import is_kept, with_coordinates
from lotline.plans.cleaning.steps import kept_listings
from lotline.plans.columns import KEY_COLUMNS, MODEL_COLUMNS
from lotline.plans.inputs import read_inputs
from lotline.sources.tables import Source, read_table
from lotline.workspace import small_table, stage

_STAT_AGGREGATES = {
    "n_values": Count,
    "mean_value": avg,
    "min_value": lambda column: expr(f"double(min({column}))"),
    "median_value": median,
    "max_value": lambda column: expr(f"double(max({column}))"),
}


def split_exact(
    spark: SparkSession, source: Source, *, seed: int = split.SEED
) -> DataFrame:
    """Assign exactly 20% of retained listings to the test set in a reproducible random split."""
    return split.split_exact(
        kept_listings(spark, source).select(*KEY_COLUMNS), KEY_COLUMNS, seed=seed
    )


def split_weighted(
    spark: SparkSession, source: Source, *, seed: int = split.SEED
) -> DataFrame:
    """Assign each retained listing to the test set with probability 0.2.

    Existing assignments stay the same when new data is added.
    """
    return split.split_weighted(
        kept_listings(spark, source).select(*KEY_COLUMNS), KEY_COLUMNS, seed=seed
    )


def split_by_sale_date(spark: SparkSession, source: Source) -> DataFrame:
    """Hold out the most recently sold 20% of retained listings as an out-of-time test set.

    Ties are broken by ID, with higher IDs treated as later. Listings without a parseable date
    always go to the training set.
    """
    columns = (*KEY_COLUMNS, "zip_code", "house_size", "prev_sold_date")
    listings = read_table(spark, source, "listings", columns)
    parsed = parse_fields(
        listings.withColumn("sale_date", parse_date("prev_sold_date"))
    )
    retained = (
        with_coordinates(spark, source, parsed)
        .filter(is_kept())
        .select(*KEY_COLUMNS, "sale_date")
    )
    return split.split_latest(stage(retained, "sale_dates"), "sale_date", *KEY_COLUMNS)


def split_balance(
    spark: SparkSession, source: Source, *, seed: int = split.SEED
) -> DataFrame:
    """Compare train and test statistics for each predictor and the price under the exact split."""
    _, cleaned = Cleaner.fit_staged(read_inputs(spark, source))
    rows = split.split_exact(cleaned, KEY_COLUMNS, seed=seed)
    aggregates = {
        f"{column}_{name}": agg_func(column)
        for column in MODEL_COLUMNS
        for name, agg_func in _STAT_AGGREGATES.items()
    }
    stack_args = ", ".join(
        f"'{column}', " + ", ".join(f"{column}_{name}" for name in _STAT_AGGREGATES)
        for column in MODEL_COLUMNS
    )
    stack_expr = f"stack({len(MODEL_COLUMNS)}, {stack_args}) AS (column_name, {', '.join(_STAT_AGGREGATES)})"
    split_stats = summarize(rows, ["split"], n_rows=Count(), **aggregates)
    column_stats = split_stats.selectExpr("split", "n_rows", stack_expr)
    # Include every (split, column) pair in the report, even if a split is empty.
    report_keys = [
        (split_name, name)
        for split_name in (split.TRAIN, split.TEST)
        for name in MODEL_COLUMNS
    ]
    report = small_table(spark, report_keys, "split string, column_name string")
    return report.join(column_stats, report.columns, "left").fillna(
        0, ["n_rows", "n_values"]
    )
