"""Cast raw columns to declared or inferred types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from lotline.functions.columns import ColumnOrName, quoted
from lotline.functions.dates import parse_date, utc_clock_time
from lotline.functions.numbers import parse_decimal, parse_integer, parse_whole

# Ordered from narrowest to widest; a column gets the widest type required by any of its values.
INFERRED_TYPES = ("bigint", "double", "string")

_TEXT_PARSERS = {"bigint": parse_whole, "double": parse_decimal, "date": parse_date}


def type_width(text: ColumnOrName) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that can represent ``text``."""
    return (
        when(parse_integer(text).isNotNull(), 0)
        .when(parse_decimal(text).isNotNull(), 1)
        .when(isnotnull(text), 2)
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer each string column's type from all its values. All-null columns default to string."""
    widths = df.select(
        *(F.max(type_width(quoted(name))) for name in df.columns)
    ).first()
    return {
        name: "string" if width is None else INFERRED_TYPES[width]
        for name, width in zip(df.columns, widths, strict=True)
    }


def convert(column: Column, source_type: str, target_type: str) -> Column:
    """Cast ``column`` to ``target_type``; values that cannot be converted become null."""
    if source_type == target_type:
        return column
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        return utc_clock_time(column)
    may_have_fraction = (
        source_type.startswith(("float", "double", "decimal"))
        and target_type == "bigint"
    )
    if target_type in _TEXT_PARSERS and (source_type == "string" or may_have_fraction):
        return _TEXT_PARSERS[target_type](column.cast("string"))
    return column.try_cast(target_type)


def conform_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``types``, in order, and cast each to its declared type."""
    source_types = dict(df.dtypes)
    return df.select(
        *(
            (
                quoted(name)
                if source_types[name] == target_type
                else convert(col(quoted(name)), source_types[name], target_type).alias(
                    name
                )
            )
            for name, target_type in types.items()
        )
    )
