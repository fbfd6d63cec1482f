"""Jobs that clean entire listings or individual columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotline.functions import numbers
from lotline.functions.columns import all_not_null
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import median, summarize
from lotline.plans.cleaning.cleaner import Cleaner, clean, fit_old_and_read_new
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import (
    Locations,
    select_coordinate_columns,
    with_coordinates,
)
from lotline.plans.columns import CITY_COLUMNS, COORDINATE_COLUMNS
from lotline.plans.inputs import read_inputs
from lotline.plans.quality.validation import require_unique_zips
from lotline.sources.tables import InputFiles, Source, read_table
from lotline.workspace import run_in_parallel, new_folder, write_and_reload


def parse_currency(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each listing's price string as a number and flag prices that need imputation."""
    listings = read_table(spark, source, "listings", ["listing_id", "price"])
    parsed = listings.withColumn("price", numbers.parse_currency("price"))
    return parsed.withColumn("is_invalid", numbers.is_invalid_amount("price"))


def sale_date_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each listing's sold flag, and the year and month of its last sale (0 if unknown)."""
    return read_parsed(spark, source, "listing_id", "prev_sold_date")


def enrich_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each listing with its ZIP's coordinates and a flag for a store in the same ZIP."""
    listings = read_table(spark, source, "listings", ["listing_id", "zip_code"])
    located = Locations.read(spark, source).attach(listings)
    return located.select(
        "listing_id", "zip_code", "is_near_store", *COORDINATE_COLUMNS
    )


def locate_by_city(spark: SparkSession, source: Source) -> DataFrame:
    """Geocode listings by ZIP, falling back to the city centre if the ZIP has no coordinates.

    The centre is the median position of the city's other listings. ``location_source`` is ``zip``,
    ``city`` or ``none``; ``city`` marks rows that would otherwise be dropped for a bad ZIP.
    """
    listings = read_parsed(spark, source, "listing_id", "zip_code", *CITY_COLUMNS)
    located = with_coordinates(spark, source, listings).withColumn(
        "by_zip", all_not_null(COORDINATE_COLUMNS)
    )
    medians = {f"city_{name}": median(name) for name in COORDINATE_COLUMNS}
    city_centres = Lookup(
        summarize(located.filter("by_zip"), CITY_COLUMNS, **medians), CITY_COLUMNS
    )
    return city_centres.attach(located).selectExpr(
        "listing_id",
        *(f"if(by_zip, {name}, city_{name}) AS {name}" for name in COORDINATE_COLUMNS),
        "if(by_zip, 'zip', if(city_latitude IS NULL, 'none', 'city')) AS location_source",
    )


def enrich_repeated_zips(spark: SparkSession, source: Source) -> DataFrame:
    """Join each listing to the coordinates of every matching ZIP directory revision.

    This shows how the coordinate lookup fans out on duplicate ZIPs, producing one row per match.
    Unmatched listings appear once, with ``n_matches`` set to 0.
    """
    listings = read_table(spark, source, "listings", ["listing_id", "zip_code"])
    revisions = select_coordinate_columns(
        read_table(spark, source, "zip_revisions"), "revision_id"
    )
    counts = revisions.groupBy("zip_code").agg(count("*").alias("n_matches"))
    candidates = Lookup(counts, ["zip_code"]).attach(revisions, "inner")
    matched = Lookup(candidates, ["zip_code"]).attach(listings).fillna({"n_matches": 0})
    return matched.select("listing_id", "revision_id", *COORDINATE_COLUMNS, "n_matches")


def clean_listings(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Build the cleaned, unscaled table and write it as ``clean_listings``.

    Listings without a house size or coordinates are dropped. Invalid prices are imputed with the
    median for the same bed and bath counts, falling back to the overall median. Missing lot sizes
    are imputed with the median of kept, sold listings. Beds and baths are never imputed. Nothing
    is written if input validation fails.
    """
    destination = destination or new_folder(spark, "clean_listings")
    return write_and_reload(
        _validate_and_clean(spark, source), f"{destination}/clean_listings"
    )


def clean_csv_files(
    spark: SparkSession,
    listings: str,
    stores: str,
    zip_coords: str,
    destination: str,
    **options,
) -> DataFrame:
    """Clean like ``clean_listings``, given three explicit input paths and listings without an ID.

    ``record_number``, a listing's position in its input files, replaces the ID. ``options`` such as
    ``date_format`` and ``quarantine`` are passed to ``InputFiles``.
    """
    paths = {"listings": listings, "stores": stores, "zip_coords": zip_coords}
    cleaned = _validate_and_clean(
        spark, InputFiles(paths=paths, number_rows=True, **options)
    )
    numbered = cleaned.withColumnRenamed("listing_id", "record_number")
    return write_and_reload(numbered, f"{destination}/clean_listings")


def _validate_and_clean(spark: SparkSession, source: Source) -> DataFrame:
    inputs = read_inputs(spark, source)
    steps = (lambda: require_unique_zips(inputs.zip_coords), lambda: clean(inputs))
    return run_in_parallel(spark, *steps)[1]


def clean_new_listings(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Clean new listings from the change feed using medians fitted on the existing listings.

    The medians are saved as ``medians`` and reloaded before use, so new listings are imputed
    consistently with the training data and never influence each other.
    """
    path = f"{destination or new_folder(spark, 'clean_new_listings')}/medians"
    cleaner, _, new_listings = fit_old_and_read_new(spark, source)
    cleaner.save(spark, path)
    return Cleaner.load(spark, path, cleaner.locations).transform(new_listings)
