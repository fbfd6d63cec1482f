"""Skew-resistant joins and running totals that distribute each key across many tasks.

Keys are salted with a hash of another column. Per-key data is replicated only to the salt values
present in that key's rows, so a rare key needs a single copy and key frequencies do not have to
be computed up front. Each function scans ``rows`` twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

RANGE_BUCKET = "_stretch"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(F.hash(salt_by), lit(_get_shuffle_partitions(rows)))
    )


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``."""
    salted = _with_salt(rows, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy(key).agg(collect_set("_salt").alias("_salts"), *agg_exprs)
    replicated = groups.filter(having).select(
        key, *aggregates, explode("_salts").alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def skew_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join ``rows`` to a table of any size, salting the join key to handle skewed rows."""
    salted = _with_salt(rows, salt_by)
    salts = salted.groupBy(key).agg(collect_set("_salt").alias("_salt"))
    replicated = table.join(salts, key).withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"]).drop("_salt")


def with_offsets(
    rows: DataFrame,
    keys: Sequence[str],
    size: Column,
    id_cols: Sequence[str],
    seed: int = 0,
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows with the same ``keys``.

    Rows are ordered by a seeded hash of ``id_cols``, so the order is deterministic on any cluster.
    """
    bucket_starts = compute_bucket_starts(
        _assign_range_buckets(rows, id_cols, seed), keys, size
    )
    joined = with_bucket_offsets(rows, keys, size, id_cols, seed).join(
        bucket_starts, [*keys, RANGE_BUCKET]
    )
    return joined.withColumn("offset", F.expr("offset + _start")).drop(
        "_start", RANGE_BUCKET
    )


def with_bucket_offsets(
    rows: DataFrame,
    keys: Sequence[str],
    size: Column,
    id_cols: Sequence[str],
    seed: int,
) -> DataFrame:
    """Add each row's ``RANGE_BUCKET`` and its offset within it (step 1 of ``with_offsets``)."""
    window_spec = Window.partitionBy(*keys, RANGE_BUCKET).orderBy("_draw", *id_cols)
    running_total = F.sum(size).over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _assign_range_buckets(rows, id_cols, seed)
        .withColumn("offset", running_total - size)
        .drop("_draw")
    )


def compute_bucket_starts(
    rows: DataFrame, keys: Sequence[str], size: Column
) -> DataFrame:
    """Compute the ``_start`` offset of each range bucket (step 2 of ``with_offsets``).

    Each key has a few buckets per shuffle partition.
    """
    totals = rows.groupBy(*keys, RANGE_BUCKET).agg(F.sum(size).alias("_size"))
    running_total = F.sum("_size").over(Window.partitionBy(*keys).orderBy(RANGE_BUCKET))
    return totals.select(
        *keys, RANGE_BUCKET, (running_total - col("_size")).alias("_start")
    )


def _assign_range_buckets(
    rows: DataFrame, id_cols: Sequence[str], seed: int
) -> DataFrame:
    sort_hash = xxhash64(lit(seed), *id_cols)
    bucket_bits = _get_shuffle_partitions(rows).bit_length() + 1
    return rows.withColumns(
        {"_draw": sort_hash, RANGE_BUCKET: shiftright(sort_hash, 64 - bucket_bits)}
    )
