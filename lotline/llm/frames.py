"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sqrt,
    transform,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty())


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long")


class PassthroughColumns:
    """Aliases the input columns to internal names to avoid collisions with operator columns.

    ``rows`` contains the aliased ``columns`` plus the operator's ``working_cols``.
    """

    def __init__(self, docs: DataFrame, **working_cols: Column):
        self._names = docs.columns
        self.columns = [f"_carried_{index}" for index in range(len(self._names))]
        self.rows = docs.select("*", *working_cols.values()).toDF(
            *self.columns, *working_cols
        )

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the input columns and append ``output_cols``, replacing any of the same name."""
        output_names = {output_col.lower() for output_col in output_cols}
        input_cols = [
            col(internal_name).alias(name)
            for internal_name, name in zip(self.columns, self._names, strict=True)
            if name.lower() not in output_names
        ]
        return df.select(*input_cols, *output_cols)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Precomputes sums over blocks of size sqrt(n) to avoid quadratic time on long arrays.
    """

    def slice_sum(values: Column, start: Column | int, length: Column) -> Column:
        return aggregate(F.slice(values, start, length), lit(0), lambda acc, x: acc + x)

    def accumulate(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        starts = sequence(lit(1), size(values), block_size)

        def prefix_sum(block_sums: Column, index: Column) -> Column:
            offset = index % block_size
            full_blocks_sum = slice_sum(block_sums, 1, (index / block_size).cast("int"))
            return full_blocks_sum + slice_sum(values, index - offset + 1, offset + 1)

        return let(
            transform(starts, lambda start: slice_sum(values, start, block_size)),
            lambda block_sums: transform(
                values, lambda _, index: prefix_sum(block_sums, index)
            ),
        )

    return let(numbers, accumulate)
