"""Summary counts for sanity-checking a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from lotline.operators.split import TEST_FRACTION
from lotline.plans.cleaning.cleaner import read_cleaned
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import is_kept, with_coordinates, with_store_flag
from lotline.plans.columns import MODEL_COLUMNS, ROOM_COLUMNS
from lotline.sources.tables import Source


def run_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count loaded, sold, invalid-price and retained listings, and expected train and test rows.

    ``needs_fallback`` is true if any invalid price cannot be imputed from its bed and bath group.
    """
    columns = ("price", *ROOM_COLUMNS, "zip_code", "house_size", "prev_sold_date")
    listings = with_coordinates(spark, source, read_parsed(spark, source, *columns))
    group_counts = listings.groupBy(*ROOM_COLUMNS).agg(
        count("*").alias("loaded"),
        F.sum("is_sold").alias("sold"),
        count("price").alias("priced"),
        count_if(is_kept()).alias("kept"),
    )
    no_group_price = "priced = 0 OR bed IS NULL OR bath IS NULL"
    totals = group_counts.selectExpr(
        "coalesce(sum(loaded), 0) AS n_loaded",
        "coalesce(sum(sold), 0) AS n_sold",
        "coalesce(sum(loaded - priced), 0) AS n_invalid_price",
        f"count_if(loaded > priced AND ({no_group_price})) > 0 AS needs_fallback",
        "coalesce(sum(kept), 0) AS n_kept",
    )
    n_test = f"bigint(ceil(n_kept * {TEST_FRACTION}BD))"
    return totals.selectExpr(
        "*", f"n_kept - {n_test} AS n_train", f"{n_test} AS n_test"
    )


def stage_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row count per pipeline stage: loaded, kept, train and test."""
    stages = ["loaded", "kept", "train", "test"]
    counts = run_counts(spark, source).selectExpr(
        *(f"n_{stage} AS {stage}" for stage in stages)
    )
    return counts.unpivot([], stages, "stage", "n_rows")


def sold_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all listings and those that were previously sold."""
    listings = read_parsed(spark, source, "prev_sold_date")
    return listings.selectExpr(
        "count(*) AS n_listings", "coalesce(sum(is_sold), 0) AS n_sold"
    )


def invalid_price_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all listings and those whose price needs imputation."""
    listings = read_parsed(spark, source, "price")
    return listings.selectExpr(
        "count(*) AS n_listings", "count(*) - count(price) AS n_invalid"
    )


def remaining_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report, for each predictor and the price, whether any nulls remain after cleaning."""
    null_checks = (f"count({name}) < count(*) AS {name}" for name in MODEL_COLUMNS)
    null_flags = read_cleaned(spark, source).selectExpr(*null_checks)
    return null_flags.unpivot([], list(MODEL_COLUMNS), "column_name", "any_missing")


def listed_zips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct listing ZIPs, including null, and whether each has a store."""
    return with_store_flag(
        spark, source, read_parsed(spark, source, "zip_code").distinct()
    )
