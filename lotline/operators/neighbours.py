"""Grouped one-dimensional k-nearest-neighbour search without a pairwise self-join.

Rows at the same position share a candidate list, built from the closest positions with candidates
on either side. A group too large for one task is range-partitioned into bands of consecutive rows.
Each band only needs the outside candidates nearest to its two boundaries, which are found by
running the same search recursively on a few rows per band.

Internally, each row has a ``_position`` and a query key (``_asker``), a candidate neighbour
(``_offer``) or both.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    isnotnull,
    row_number,
    sort_array,
    struct,
    when,
)

from lotline import settings
from lotline.functions.columns import quoted
from lotline.operators.lookup import Lookup
from lotline.workspace import stage


def find_nearest_neighbours(
    df: DataFrame, by: Sequence[str], key: str, position: str, value: str, k: int
) -> DataFrame:
    """Return each row's ``key`` and ``neighbours``, up to ``k`` structs with ``key`` and ``value``.

    Neighbours are other rows in the same group with a non-null ``value``, ordered by distance in
    ``position`` and then by ascending key. The key must be a unique integer, and the grouping
    columns and position must be non-null.
    """
    candidate = struct(
        col(key).alias("key"),
        col(position).alias("position"),
        col(value).alias("value"),
    )
    # Cast float grouping keys to strings, since Spark reshuffles whenever it groups by a float.
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    points = df.select(
        *(
            expr(f"string({quoted(c)} + 0)").alias(c) if c in float_columns else c
            for c in by
        ),
        col(position).alias("_position"),
        col(key).alias("_asker"),
        when(isnotnull(value), candidate).alias("_offer"),
    )
    # Fetch k + 1 candidates because a row can match itself.
    neighbours_sql = f"slice(filter(_shortlist, offer -> offer.key != _asker), 1, {k})"
    candidates = _find_candidates(points, list(by), k + 1)
    return candidates.selectExpr(
        f"_asker AS {quoted(key)}", f"{neighbours_sql} AS neighbours"
    )


def _find_candidates(df: DataFrame, by: list[str], k: int) -> DataFrame:
    """Return the ``k`` nearest candidates in each query row's group as ``_shortlist``."""
    # A band must be much larger than the number of rows it passes to the next recursion level.
    band_size = max(settings.group_rows(df.sparkSession), 32 * k)
    large_groups = Lookup(df.groupBy(*by).count().filter(f"count > {band_size}"), by)
    if large_groups.n_rows == 0:
        return _find_candidates_in_tasks(df, by, k)

    (n_large_group_rows,) = large_groups.table.selectExpr("sum(count)").first()
    bands = _partition_into_bands(
        large_groups.attach(df, "semi"), by, n_large_group_rows, band_size
    )
    boundary_candidates = (
        _find_candidates(_get_band_boundaries(bands, by, k), by, k)
        .selectExpr(
            *map(quoted, by), "_asker AS _band", "explode(_shortlist) AS _offer"
        )
        .withColumn("_position", col("_offer.position"))
    )
    small_group_rows = large_groups.attach(df, "anti")
    for part in (boundary_candidates, small_group_rows):
        bands = bands.unionByName(part, allowMissingColumns=True)
    return _find_candidates_in_tasks(bands, [*by, "_band"], k).drop("_band")


def _partition_into_bands(
    df: DataFrame, by: list[str], n_rows: int, band_size: int
) -> DataFrame:
    """Add ``_band`` and materialise the result, as sampled range bounds can change on recompute."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [*by, "_position", "_asker"]
    partitioned = df.repartitionByRange(
        min(math.ceil(n_rows / band_size), max_partitions), *sort_keys
    )
    band_id = expr(f"monotonically_increasing_id() DIV {band_size}")
    return stage(
        partitioned.sortWithinPartitions(*sort_keys).withColumn("_band", band_id),
        "bands",
    )


def _get_band_boundaries(bands: DataFrame, by: list[str], k: int) -> DataFrame:
    """Return a query row and the band's ``k`` nearest candidates for each band boundary."""
    band_keys = [*by, "_band"]
    extents = bands.groupBy(*band_keys).agg(
        expr("array(min(_position), max(_position)) AS _ends")
    )
    boundaries = extents.selectExpr(
        *map(quoted, by), "explode(_ends) AS _position", "_band AS _asker"
    )
    for sort_order in (asc("_position"), desc("_position")):
        rank = row_number().over(
            Window.partitionBy(*band_keys).orderBy(sort_order, "_offer.key")
        )
        ranked = bands.filter("_offer IS NOT NULL").withColumn("_rank", rank)
        outermost = ranked.filter(f"_rank <= {k}").select(*by, "_position", "_offer")
        boundaries = boundaries.unionByName(outermost, allowMissingColumns=True)
    # Deduplicate so a candidate selected at both boundaries counts once at the next level.
    return stage(boundaries.distinct(), "band_ends")


def _find_candidates_in_tasks(df: DataFrame, by: list[str], k: int) -> DataFrame:
    """Compute ``_find_candidates`` in a single shuffle for groups known to fit in one task."""
    top_candidates = F.slice(sort_array(collect_set("_offer")), 1, k)
    positions = (
        df.repartition(*by)
        .groupBy(*by, "_position")
        .agg(collect_list("_asker").alias("_askers"), top_candidates.alias("_offers"))
        .withColumn("_offers", expr("if(size(_offers) > 0, _offers, NULL)"))
    )
    group_keys = list(map(quoted, by))
    window = (
        f"IGNORE NULLS OVER (PARTITION BY {', '.join(group_keys)} ORDER BY _position)"
    )
    adjacent_exprs = [
        f"{window_fn}(_offers, {offset}) {window}"
        for window_fn in ("lag", "lead")
        for offset in range(1, k + 1)
    ]
    candidates_sql = (
        f"flatten(array_compact(array(_offers, {', '.join(adjacent_exprs)})))"
    )
    # Use the subtraction's rounding error (Knuth's two-sum) to order distances that round equal.
    diff = "(offer.position - _position)"
    error = f"(offer.position - ({diff} + _position)) - (_position + ({diff} - ({diff} + _position)))"
    with_distance = (
        f"transform(_pool, offer -> struct(abs{diff}, sign{diff} * ({error}), offer))"
    )
    return (
        positions.withColumn("_pool", expr(candidates_sql))
        .withColumn(
            "_shortlist", expr(f"slice(sort_array({with_distance}), 1, {k}).offer")
        )
        .selectExpr(*group_keys, "explode(_askers) AS _asker", "_shortlist")
    )
