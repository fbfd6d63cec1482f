"""Column expressions for parsing and converting dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    month,
    timestamp_add,
    trim,
    try_to_date,
    unix_micros,
    when,
    year,
)

from lotline.functions.columns import ColumnOrName, as_column

_ISO_DATE = (
    r"(?s)\A *+(?!0000)[0-9]{4}(?:-[0-9]{1,2}+(?:-[0-9]{1,2}+(?:[ T].*+)?+)?+)?+ *+\z"
)


def parse_date(column: ColumnOrName, pattern: str | None = None) -> Column:
    """Parse a string as a date, returning null if it is malformed or not a valid date.

    Without a Spark date ``pattern``, expects a four-digit year, optionally followed by
    ``-month`` and ``-day``, which default to 1. A time component after the day is ignored.
    """
    text = as_column(column).cast("string")
    if pattern is not None:
        date = try_to_date(trim(text), pattern)
        # Reject year 0 and signed years with more than four digits, which Spark accepts.
        return when((year(date) > 0) & ~text.rlike(r"\+[0-9]{5}"), date)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def normalize_date_format(column: ColumnOrName, pattern: str) -> Column:
    """Convert date strings from ``pattern`` to the ISO format ``parse_date`` expects by default.

    Non-matching values stay unparseable: any that look like an ISO date are prefixed with ``?``.
    """
    text = as_column(column).cast("string")
    escaped_iso = when(parse_date(text).isNotNull(), concat(lit("?"), text))
    return coalesce(parse_date(text, pattern).cast("string"), escaped_iso, text)


def date_parts(date: ColumnOrName, default: int = 0) -> tuple[Column, Column]:
    """Return the year and month of a date, or ``default`` for both if the date is null."""
    return coalesce(year(date), lit(default)), coalesce(month(date), lit(default))


def utc_clock_time(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
