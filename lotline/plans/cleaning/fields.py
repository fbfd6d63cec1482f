"""Row-level parsing and normalisation of listing fields."""

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.columns import place_name, presence_flag
from lotline.functions.dates import date_parts, parse_date
from lotline.functions.numbers import finite, valid_amount
from lotline.plans.columns import MEASURE_COLUMNS
from lotline.sources.tables import Source, read_table

_PARSERS = {
    "price": valid_amount,
    "city": place_name,
    "state": place_name,
    **dict.fromkeys(MEASURE_COLUMNS, finite),
}


def parse_fields(listings: DataFrame) -> DataFrame:
    """Parse whichever raw columns are present.

    Invalid prices, NaN and infinities become null, and place names are normalised.
    ``prev_sold_date`` is replaced by ``is_sold``, ``year_sold`` and ``month_sold``.
    An unparseable date still marks the home as sold, with year and month set to 0.
    """
    columns = listings.columns
    parsed = {name: parse(name) for name, parse in _PARSERS.items() if name in columns}
    if "prev_sold_date" not in columns:
        return listings.withColumns(parsed)
    parsed["is_sold"] = presence_flag("prev_sold_date")
    parsed["prev_sold_date"] = parse_date("prev_sold_date")
    year, month = date_parts("prev_sold_date")
    with_date_parts = listings.withColumns(parsed).withColumns(
        {"year_sold": year, "month_sold": month}
    )
    return with_date_parts.drop("prev_sold_date")


def read_parsed(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the given raw listing columns and apply ``parse_fields``."""
    return parse_fields(read_table(spark, source, "listings", columns))
