"""Two-pass selection of order statistics from very large groups, without a full sort.

The first pass builds a histogram of each group's values using logarithmic buckets. This is an
ordinary aggregation, so it combines map-side and runs across all tasks. Its cumulative counts
identify the buckets containing the target ranks. The second pass counts the distinct values in
those buckets only. If a bucket has too many to sort in one task, the process repeats on those
values at a higher resolution.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, size

from lotline import settings
from lotline.functions.columns import quoted
from lotline.operators.lookup import Lookup
from lotline.workspace import checkpoint

# Buckets per factor of e. The first resolution covers all doubles in under 3 million buckets, each
# later one splits a bucket into 2**14, and the finest buckets hold at most 2**15 distinct doubles.
_GRID_RESOLUTIONS = (2**10, 2**24, 2**38)


class Rank(NamedTuple):
    """The 0-based position ``floor(fraction * (n - 1)) + shift`` in a column's n sorted values."""

    column: str
    fraction: float
    shift: int


def select_ranks(
    df: DataFrame, by: Sequence[str], ranks: Mapping[Rank, str]
) -> DataFrame:
    """Return, per group, the value at each rank (named by ``ranks``) and each ``<column>_count``.

    The ranked columns must contain finite doubles or nulls. Groups with only nulls are omitted.
    """
    columns = list(dict.fromkeys(rank.column for rank in ranks))
    stack_args = ", ".join(
        f"{index}, {quoted(name)}" for index, name in enumerate(columns)
    )
    values = df.selectExpr(
        *map(quoted, by),
        f"stack({len(columns)}, {stack_args}) AS (_column, _value)",
        "1L AS _rows",
    ).filter("_value IS NOT NULL")

    series_keys = [*by, "_column"]
    matched_ranks = _ranks_in_range(ranks, columns)
    limit = settings.group_rows(df.sparkSession)
    for resolution in _GRID_RESOLUTIONS:
        values = checkpoint(
            _narrow_to_cells(
                values, series_keys, resolution, is_wanted=size(matched_ranks) > 0
            )
        )
        if (
            values.groupBy(*series_keys, "_before")
            .count()
            .filter(f"count > {limit}")
            .isEmpty()
        ):
            break

    selected = _with_cumulative_counts(values, series_keys, "_value").withColumn(
        "_name", explode(matched_ranks)
    )
    rank_exprs = [
        f"max(if(_name = '{name}', _value, NULL)) AS {name}" for name in ranks.values()
    ]
    count_exprs = [
        f"max(if(_column = {index}, _total, 0)) AS {quoted(f'{name}_count')}"
        for index, name in enumerate(columns)
    ]
    return selected.groupBy(*by).agg(*map(expr, rank_exprs + count_exprs))


def _ranks_in_range(ranks: Mapping[Rank, str], columns: list[str]) -> Column:
    """Return the names of the ranks that fall in ``[_before, _before + _rows)``."""
    rank_structs = ", ".join(
        f"named_struct('name', '{name}', 'series', {columns.index(rank.column)},"
        f" 'fraction', {rank.fraction}D, 'shift', {rank.shift})"
        for rank, name in ranks.items()
    )
    offset = "floor(r.fraction * (_total - 1)) + r.shift - _before"
    in_range = f"r.series = _column AND {offset} >= 0 AND {offset} < _rows"
    return expr(f"filter(array({rank_structs}), r -> {in_range}).name")


def _narrow_to_cells(
    values: DataFrame, series_keys: list[str], resolution: int, is_wanted: Column
) -> DataFrame:
    """Return distinct values in the target buckets, with ``_rows`` and the bucket's ``_before``."""
    # ln of the smallest positive double is above -746, so bucket IDs preserve value order.
    magnitude = f"floor((ln(abs(_value)) + 746) * {resolution}D)"
    bucket_sql = f"CASE WHEN _value > 0 THEN {magnitude} WHEN _value < 0 THEN -{magnitude} ELSE 0 END"
    bucketed = values.withColumn("_cell", expr(bucket_sql))
    bucket_keys = [name for name in bucketed.columns if name not in ("_value", "_rows")]
    histogram = _with_cumulative_counts(
        bucketed.groupBy(*bucket_keys).agg(F.sum("_rows").alias("_rows")),
        series_keys,
        "_cell",
    )
    target_buckets = Lookup(
        histogram.filter(is_wanted).drop("_rows"),
        [*series_keys, "_cell"],
        match_nulls=True,
    )
    return (
        target_buckets.attach(bucketed.drop("_before", "_total"), "inner")
        .groupBy(*series_keys, "_before", "_total", "_value")
        .agg(F.sum("_rows").alias("_rows"))
    )


def _with_cumulative_counts(
    counts: DataFrame, series_keys: list[str], order_by: str
) -> DataFrame:
    """Set ``_before`` to the number of smaller values in the series and ``_total`` to its size.

    After narrowing, ``counts`` covers only some buckets, so each cumulative count starts from its
    bucket's existing ``_before``.
    """
    if "_total" in counts.columns:
        offset = col("_before")
        window = Window.partitionBy(*series_keys, "_before")
    else:
        offset = lit(0)
        window = Window.partitionBy(*series_keys)
        counts = counts.withColumn("_total", F.sum("_rows").over(window))
    cumulative_count = F.sum("_rows").over(window.orderBy(order_by))
    return counts.withColumn("_before", offset + cumulative_count - col("_rows"))
