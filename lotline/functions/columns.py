"""Helpers for column references and common column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, lit, lower, nullif, trim

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(names: list[str] | tuple[str, ...]) -> Column:
    """Return true where no column is null. Unlike ``dropna``, it pushes down to joins and scans."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def presence_flag(column: ColumnOrName) -> Column:
    """Return 1 where the column is not null, otherwise 0."""
    return isnotnull(column).cast("int")


def place_name(column: ColumnOrName) -> Column:
    """Trim and lowercase a city or state name, returning null if the result is empty."""
    return nullif(lower(trim(column)), lit(""))
