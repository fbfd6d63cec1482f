"""Column expressions for parsing numbers from strings.

Spark's cast also accepts ``NaN``, ``inf``, ``12f`` and hexadecimal, so strings are first
validated against a regex for decimal numbers.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from lotline.functions.columns import ColumnOrName, as_column

_DECIMAL = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_PLAIN_WHOLE_NUMBER = r"\A *+[+-]?+[0-9]++(?:\.0*+)?+ *+\z"
# Fast path: nearly all amounts use this format, which guarantees a finite, positive value.
_PLAIN_AMOUNT = r"\A\$?+[1-9][0-9,]{0,30}+(?:\.[0-9]++)?+\z"
_BIGINT_DIGITS = 19


def finite(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(column)
    return when(F.abs(number) < math.inf, number)


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a string as a finite double, ignoring surrounding spaces; null if invalid."""
    text = as_column(column)
    return when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def parse_integer(column: ColumnOrName) -> Column:
    """Parse digits with an optional sign as a 64-bit integer; null if invalid."""
    text = as_column(column)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_whole(column: ColumnOrName) -> Column:
    """Parse a 64-bit integer in any decimal notation: ``00601``, ``601.0`` or ``6.01e2``.

    The result is never converted through a double, which would corrupt ids above 2**53.
    """
    text = as_column(column)
    digits = length(btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0")))
    # Within these bounds, the cast to decimal loses no precision.
    fits = (digits <= _BIGINT_DIGITS) & F.abs(text.try_cast("double")).between(
        0.5, 1e19
    )
    exact = text.try_cast(f"decimal(38, {_BIGINT_DIGITS})")
    slow_path = when(digits == 0, 0).when(
        fits, when(exact % 1 == 0, exact.try_cast("bigint"))
    )
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_PLAIN_WHOLE_NUMBER), fast_path).when(
        text.rlike(_DECIMAL), slow_path
    )


def _parse_amount_above(column: ColumnOrName, lower_bound: float) -> Column:
    text = as_column(column).cast("string")
    stripped = replace(replace(text, lit("$")), lit(","))
    amount = stripped.try_cast("double")
    is_in_range = (
        stripped.rlike(_DECIMAL) & (amount > lower_bound) & (amount < math.inf)
    )
    return when(text.rlike(_PLAIN_AMOUNT) | is_in_range, amount)


def parse_currency(column: ColumnOrName) -> Column:
    """Parse a finite amount, ignoring ``$``, commas and surrounding spaces; null if invalid."""
    return _parse_amount_above(column, -math.inf)


def is_invalid_amount(column: ColumnOrName) -> Column:
    """Return true if a parsed amount is null, zero or negative. The result is never null."""
    return coalesce(as_column(column) <= 0, lit(True))


def valid_amount(column: ColumnOrName) -> Column:
    """Parse an amount like ``parse_currency``, returning null unless it is positive."""
    return _parse_amount_above(column, 0.0)
