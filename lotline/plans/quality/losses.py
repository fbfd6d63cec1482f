"""Reports on the rows that cleaning drops and the values it silently converts to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from lotline.functions.columns import all_not_null, place_name
from lotline.functions.dates import parse_date
from lotline.functions.numbers import finite, parse_currency, valid_amount
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import median, summarize
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import (
    select_coordinate_columns,
    is_kept,
    with_coordinates,
)
from lotline.plans.columns import COORDINATE_COLUMNS, MEASURE_COLUMNS, RAW_COLUMNS
from lotline.sources.tables import Source, read_table


def _read_zip_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each directory ``zip_code``, with ``is_located`` true if it has both coordinates."""
    directory = select_coordinate_columns(read_table(spark, source, "zip_coords"))
    return directory.select(
        "zip_code", all_not_null(COORDINATE_COLUMNS).alias("is_located")
    )


def _count_by_zip(spark: SparkSession, source: Source) -> DataFrame:
    """Count listings and non-null house sizes per ZIP. Pre-aggregating avoids skewed joins."""
    listings = read_parsed(spark, source, "zip_code", "house_size").filter(
        "zip_code IS NOT NULL"
    )
    counts = listings.groupBy("zip_code").agg(
        count("*").alias("n_listings"), count("house_size").alias("n_sized")
    )
    return counts.join(_read_zip_directory(spark, source), "zip_code", "left")


def dropped_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings that cleaning drops, with the reason: missing size, location or both."""
    listings = read_parsed(spark, source, "listing_id", "zip_code", "house_size")
    enriched = Lookup(_read_zip_directory(spark, source), ["zip_code"]).attach(listings)
    return enriched.selectExpr(
        "listing_id",
        "zip_code",
        "house_size IS NULL AS size_missing",
        """CASE WHEN zip_code IS NULL THEN 'no_zip'
                WHEN is_located IS NULL THEN 'unknown_zip'
                WHEN NOT is_located THEN 'no_coordinates' END AS location_gap""",
    ).filter("size_missing OR location_gap IS NOT NULL")


def unmatched_zips(spark: SparkSession, source: Source) -> DataFrame:
    """Return listing ZIPs without coordinates, and how many rows fixing each would recover."""
    unmatched = _count_by_zip(spark, source).filter("is_located IS NOT TRUE")
    return unmatched.selectExpr(
        "zip_code",
        "is_located IS NOT NULL AS in_directory",
        "n_listings",
        "n_sized AS n_recoverable",
    )


def store_zip_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the listings in each distinct store ZIP, before and after cleaning."""
    store_zips = read_table(spark, source, "stores").groupBy("zip").count()
    coverage = store_zips.join(
        _count_by_zip(spark, source), expr("zip = zip_code"), "left"
    )
    return coverage.selectExpr(
        "zip",
        "count AS n_store_rows",
        "coalesce(n_listings, 0) AS n_listings",
        "if(is_located, n_sized, 0) AS n_kept",
    )


def cleaning_loss_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Report retention, imputation counts and median prices of kept and dropped rows by state."""
    listings = read_parsed(
        spark, source, "state", "price", "acre_lot", "zip_code", "house_size"
    )
    return summarize(
        with_coordinates(spark, source, listings).withColumn("is_kept", is_kept()),
        ["state"],
        n_listings=count("*"),
        n_kept=count_if("is_kept"),
        n_price_gaps=expr("count_if(is_kept AND price IS NULL)"),
        n_lot_gaps=expr("count_if(is_kept AND acre_lot IS NULL)"),
        median_price_kept=median("price", where="is_kept"),
        median_price_dropped=median("price", where="NOT is_kept"),
    )


def missing_value_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count missing values, and values that are present but invalid, by state and column."""
    listings = read_table(spark, source, "listings", ("state", *RAW_COLUMNS))
    present = {
        name: finite(name) if name in MEASURE_COLUMNS else name for name in RAW_COLUMNS
    }
    parsed = {
        "price": valid_amount("price"),
        "prev_sold_date": parse_date("prev_sold_date"),
    }
    counts = listings.groupBy(place_name("state").alias("state")).agg(
        count("*").alias("n_rows"),
        *(count(value).alias(f"{name}_present") for name, value in present.items()),
        *(
            count(value).alias(f"{name}_usable")
            for name, value in (present | parsed).items()
        ),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_present, {name}_usable" for name in RAW_COLUMNS
    )
    stack_expr = (
        f"stack({len(RAW_COLUMNS)}, {stack_args}) AS (column_name, n_present, n_usable)"
    )
    return counts.selectExpr("state", "n_rows", stack_expr).selectExpr(
        "state",
        "column_name",
        "n_rows",
        "n_rows - n_present AS n_missing",
        "n_present - n_usable AS n_unusable",
        "n_present < n_rows AS any_missing",
    )


def unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw price and date strings that fail to parse, with their frequencies."""
    parsers = {"price": parse_currency, "prev_sold_date": parse_date}
    listings = read_table(spark, source, "listings", ["listing_id", *parsers])
    parse_failures = listings.withColumns(
        {name: when(parse(name).isNull(), col(name)) for name, parse in parsers.items()}
    )
    return (
        parse_failures.unpivot("listing_id", list(parsers), "column_name", "raw_text")
        .filter("raw_text IS NOT NULL")
        .groupBy("column_name", "raw_text")
        .agg(
            count("*").alias("n_listings"),
            F.min("listing_id").alias("first_listing_id"),
        )
    )
