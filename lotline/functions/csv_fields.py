"""Column expressions for parsing the fields of a CSV line.

``from_csv`` requires one schema for all rows and silently accepts unclosed quotes. Input files
each have their own header, and malformed lines must be detected, so lines are split by regex.
Quantifiers are possessive to avoid backtracking and deep recursion on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

from lotline.functions.columns import ColumnOrName, as_column

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|(?!"))[^,]*+'
_ENDS_IN_OPEN_FIELD = rf"\A(?:{_FIELD},)*+{_OPEN_FIELD}\z"


def has_unclosed_quote(column: ColumnOrName) -> Column:
    """Return true if the line ends inside a quoted field."""
    line = as_column(column)
    return line.contains('"') & line.rlike(_ENDS_IN_OPEN_FIELD)


def split_fields(column: ColumnOrName) -> Column:
    """Split a line into fields, keeping quotes. An unclosed field consumes the rest of the line."""
    line = as_column(column)
    pattern = lit(f'(?s)({_FIELD}|".*),')
    matched_fields = regexp_extract_all(concat(line, lit(",")), pattern, 1)
    return when(line.contains('"'), matched_fields).otherwise(split(line, ","))


def unquote(column: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    field = as_column(column)
    unquoted = regexp_replace(substr(field, lit(2)), '(?s)"(?:(")|(.*))', "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_header_names(column: ColumnOrName) -> Column:
    """Parse a header line into an array of column names."""
    return transform(split_fields(column), unquote)


def without_gap_tokens(column: ColumnOrName) -> Column:
    """Replace values that exactly match one of ``NULL_TOKENS`` with null."""
    text = as_column(column)
    return when(~text.isin(*NULL_TOKENS), text)
