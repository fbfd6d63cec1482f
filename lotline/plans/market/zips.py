"""Price reports aggregated by ZIP code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from lotline.functions.columns import all_not_null
from lotline.operators.nearest_site import find_nearest_site
from lotline.operators.quantiles import Count, Quantile, median, summarize
from lotline.operators.scaling import QUARTILES
from lotline.plans.cleaning.cleaner import read_cleaned
from lotline.plans.cleaning.fields import read_parsed
from lotline.plans.cleaning.locations import select_coordinate_columns
from lotline.plans.columns import COORDINATE_COLUMNS
from lotline.sources.tables import Source, read_table
from lotline.workspace import run_in_parallel


def zip_market_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cleaned listings by ZIP code, with coordinates and store flag, for a price map."""
    return summarize(
        read_cleaned(spark, source),
        ["zip_code"],
        **{column: F.max(column) for column in (*COORDINATE_COLUMNS, "is_near_store")},
        n_listings=Count(),
        n_sold=F.sum("is_sold"),
        n_price_imputed=count_if("price_imputed"),
        median_price=median("price"),
        median_house_size=median("house_size"),
        median_acre_lot=median("acre_lot"),
    )


def zip_price_quartiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate price quartiles per ZIP code in one pass.

    Each quartile is an observed price with a rank error of at most n/10,000.
    """
    prices = read_parsed(spark, source, "zip_code", "price").filter(
        "zip_code IS NOT NULL"
    )
    quartiles = {
        name: Quantile("price", probability, exact=False)
        for name, probability in QUARTILES.items()
    }
    zip_stats = summarize(prices, ["zip_code"], n_prices=Count("price"), **quartiles)
    return zip_stats.filter("n_prices > 0")


def price_by_store_distance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each geocoded ZIP code's median price and distance to the nearest store ZIP code.

    If prices decline gradually with distance, defining proximity as a shared ZIP code is too narrow.
    """
    prices = read_parsed(spark, source, "zip_code", "price").filter(
        "zip_code IS NOT NULL"
    )
    zip_coords = select_coordinate_columns(read_table(spark, source, "zip_coords"))
    geocoded = zip_coords.filter(all_not_null(COORDINATE_COLUMNS))
    stores = geocoded.join(
        read_table(spark, source, "stores"), expr("zip_code = zip"), "semi"
    )
    sites = stores.withColumnRenamed("zip_code", "store_zip")
    zip_stats, nearest_stores = run_in_parallel(
        spark,
        lambda: summarize(
            prices, ["zip_code"], n_listings=Count(), median_price=median("price")
        ),
        lambda: find_nearest_site(
            geocoded, "zip_code", sites, "store_zip", COORDINATE_COLUMNS
        ),
    )
    report = zip_stats.join(geocoded, "zip_code", "semi").join(
        nearest_stores, "zip_code", "left"
    )
    return report.select(
        "zip_code", "store_zip", "distance_km", "n_listings", "median_price"
    )
