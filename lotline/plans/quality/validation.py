"""Pre-run validation of the three input tables."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotline.errors import InputError
from lotline.functions.numbers import finite
from lotline.plans.cleaning.locations import select_coordinate_columns
from lotline.plans.inputs import read_inputs
from lotline.sources.tables import Source


def require_unique_zips(zip_coords: DataFrame) -> None:
    """Raise ``InputError`` if the directory has duplicate ZIPs, which would cause join fan-out."""
    counts = zip_coords.filter("zip IS NOT NULL").groupBy("zip").count()
    duplicate = counts.filter("count > 1").first()
    if duplicate:
        raise InputError(
            f"Input 'zip_coords' repeats a ZIP, for example {duplicate['zip']}."
        )


def _evaluate_checks(group_counts: DataFrame, **failure_conditions: str) -> DataFrame:
    """Return total and failed row counts per check, from groups with their size in ``count``."""
    totals = group_counts.selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        *(
            f"coalesce(sum(if({condition}, count, 0)), 0) AS {name}"
            for name, condition in failure_conditions.items()
        ),
    )
    return totals.unpivot("n_rows", list(failure_conditions), "check_name", "n_failed")


def validate_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Count the data quality issues in the three inputs that would drop or duplicate rows.

    Only key uniqueness failures block a run. A missing input or column raises an ``InputError``
    naming it.
    """
    inputs = read_inputs(spark, source)
    listings = inputs.listings
    directory = select_coordinate_columns(inputs.zip_coords)
    directory_counts = directory.groupBy("zip_code").count()
    known_zips = directory_counts.selectExpr("zip_code", "true AS is_known")
    zip_unknown = "zip_code IS NOT NULL AND is_known IS NULL"
    listing_counts = listings.groupBy(
        "zip_code", finite("house_size").isNull().alias("no_size")
    ).count()
    store_counts = inputs.stores.groupBy(col("zip").alias("zip_code")).count()
    checks = [
        _evaluate_checks(
            listings.groupBy("listing_id").count(),
            listing_id_repeated="listing_id IS NULL OR count > 1",
        ),
        _evaluate_checks(
            listing_counts.join(known_zips, "zip_code", "left"),
            listing_zip_missing="zip_code IS NULL",
            listing_zip_unknown=zip_unknown,
            listing_size_missing="no_size",
        ),
        _evaluate_checks(
            store_counts.join(known_zips, "zip_code", "left"),
            store_zip_missing="zip_code IS NULL",
            store_zip_unknown=zip_unknown,
        ),
        _evaluate_checks(
            directory_counts, coords_zip_repeated="zip_code IS NULL OR count > 1"
        ),
        _evaluate_checks(
            directory.withColumn("count", lit(1)),
            coords_missing="latitude IS NULL OR longitude IS NULL",
        ),
    ]
    blocks_run = "endswith(check_name, '_repeated') AND n_failed > 0 AS blocks_run"
    report = functools.reduce(DataFrame.unionByName, checks)
    return report.selectExpr("check_name", "n_rows", "n_failed", blocks_run)
