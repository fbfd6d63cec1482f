"""Individual cleaning steps as standalone jobs, for checking each step against its input."""

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.columns import presence_flag
from lotline.functions.dates import date_parts, parse_date
from lotline.functions.numbers import is_invalid_amount, parse_currency
from lotline.plans.cleaning.cleaner import fit_price_imputer, read_cleaned
from lotline.plans.cleaning.fields import parse_fields, read_parsed
from lotline.plans.cleaning.locations import (
    Locations,
    is_kept,
    with_coordinates,
    with_store_flag,
)
from lotline.plans.columns import MODEL_COLUMNS, PREDICTORS, ROOM_COLUMNS
from lotline.plans.inputs import read_inputs
from lotline.sources.tables import Source, read_table


def sold_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw sale date with ``is_sold``, which is 1 for any text, even an invalid date."""
    listings = read_table(spark, source, "listings", ["listing_id", "prev_sold_date"])
    return listings.withColumn("is_sold", presence_flag("prev_sold_date"))


def sale_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw sale date with its parsed value."""
    listings = read_table(spark, source, "listings", ["listing_id", "prev_sold_date"])
    return listings.withColumn("sold_on", parse_date("prev_sold_date"))


def sale_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parsed sale date with its year and month, both 0 if the date is null."""
    year, month = date_parts("sold_on")
    dates = sale_dates(spark, source).drop("prev_sold_date")
    return dates.withColumns({"year_sold": year, "month_sold": month})


def invalid_price_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag raw prices that are missing, unparseable, zero or negative."""
    listings = read_table(spark, source, "listings", ["listing_id", "price"])
    return listings.withColumn("is_invalid", is_invalid_amount(parse_currency("price")))


def price_donors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings with a valid price, which are used to compute all price medians."""
    return read_parsed(spark, source, "listing_id", *ROOM_COLUMNS, "price").filter(
        "price IS NOT NULL"
    )


def replaced_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listed price, even if zero or negative, with its label after imputation."""
    listings = read_table(
        spark, source, "listings", ["listing_id", *ROOM_COLUMNS, "price"]
    )
    parsed = parse_fields(listings.withColumn("listed_price", parse_currency("price")))
    return (
        fit_price_imputer(parsed)
        .transform(parsed)
        .select("listing_id", "listed_price", "price")
    )


def zero_filled_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing bed and bath counts with 0, as for vacant land, for models that reject nulls."""
    return read_parsed(spark, source, "listing_id", *ROOM_COLUMNS).fillna(
        0.0, subset=list(ROOM_COLUMNS)
    )


def store_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag listings whose ZIP code has a store. Duplicate stores do not duplicate listings."""
    return with_store_flag(
        spark, source, read_parsed(spark, source, "listing_id", "zip_code")
    )


def listing_coordinates(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each listing's coordinates by ZIP code, leaving them null if not found."""
    return with_coordinates(
        spark, source, read_parsed(spark, source, "listing_id", "zip_code")
    )


def map_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing as ``id``, ``x`` and ``y``, the column names mapping tools expect."""
    geocoded = listing_coordinates(spark, source)
    return geocoded.selectExpr("listing_id AS id", "longitude AS x", "latitude AS y")


def raw_predictors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's ten predictors before filtering or imputation, without its ZIP code."""
    inputs = read_inputs(spark, source)
    enriched = Locations.of(inputs.stores, inputs.zip_coords).attach(
        parse_fields(inputs.listings)
    )
    return enriched.select("listing_id", *PREDICTORS)


def kept_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listings retained by cleaning: those with a house size and both coordinates."""
    listings = read_parsed(spark, source, "listing_id", "zip_code", "house_size")
    return with_coordinates(spark, source, listings).filter(is_kept()).drop("zip_code")


def labelled_predictors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned table in training column order: ten predictors, then the price."""
    return read_cleaned(spark, source).select("listing_id", *MODEL_COLUMNS)
