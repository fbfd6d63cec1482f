"""Deterministic train/test splits based only on row keys and a seed.

``randomSplit`` depends on partitioning and row order. These splits use a seeded hash of each row's
key, so results are reproducible across reruns, task retries and cluster sizes.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    shiftright,
    struct,
    unix_date,
    when,
    xxhash64,
)

from lotline import settings

TEST_FRACTION = 0.2
SEED = 42
TRAIN, TEST = "train", "test"

# Each counting pass reads 12 more leading bits, so it returns at most 4,096 counts.
_SHIFTS = (52, 40, 28, 16, 4, 0)


def _hash_keys(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(expr(f"{seed}L"), *keys)


def _to_fraction(test_fraction: float) -> Fraction:
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"test_fraction must lie between 0 and 1, not {test_fraction}."
        )
    return Fraction(str(test_fraction))


def exact_test_size(n_rows: int, test_fraction: float) -> int:
    """Return the number of test rows in an exact split."""
    return math.ceil(_to_fraction(test_fraction) * n_rows)


def _with_split_column(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the ``train`` or ``test`` rows of a split table."""
    return df.filter(col("split") == split_name)


def split_weighted(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning keys to ``test`` independently with probability ``test_fraction``.

    Assignments are stable when other rows are added or removed. Requires no shuffle and supports
    streaming DataFrames.
    """
    threshold = math.floor(_to_fraction(test_fraction) * 2**64) - 2**63
    return _with_split_column(df, _hash_keys(keys, seed) < threshold)


def split_exact(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, with exactly ``ceil(test_fraction * n)`` rows in ``test``.

    ``keys`` must uniquely identify a row. The test rows are those with the lowest hashes. The
    cutoff is found by radix selection on the hash, so the table is neither sorted nor shuffled.
    """
    fraction = _to_fraction(test_fraction)
    key_hash = _hash_keys(keys, seed)
    cutoff = _find_row_at_rank(
        df.select(key_hash.alias("_order"), *keys),
        lambda n_rows: math.ceil(fraction * n_rows),
    )
    if cutoff is None:
        return _with_split_column(df, lit(False))
    cutoff_key = struct(
        *(lit(cutoff[key]).cast(df.schema[key].dataType) for key in keys)
    )
    is_test_on_tie = (key_hash == cutoff["_order"]) & (struct(*keys) <= cutoff_key)
    return _with_split_column(df, (key_hash < cutoff["_order"]) | is_test_on_tie)


def split_latest(
    df: DataFrame, date_column: str, key: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split``, with the latest ``ceil(test_fraction * n)`` rows in ``test``.

    Rows are ordered by ``date_column`` and then by the integer ``key``. Rows with a null date count
    towards n but always go to ``train``. As in ``split_exact``, the cutoff is found by counting.
    """
    day = unix_date(date_column)
    bucket_counts = df.groupBy(shiftright(day, 12)).count().collect()
    dated_counts = sorted(
        (bucket, n_rows) for bucket, n_rows in bucket_counts if bucket is not None
    )
    n_test = exact_test_size(sum(n_rows for _, n_rows in bucket_counts), test_fraction)
    n_dated_train = sum(n_rows for _, n_rows in dated_counts) - n_test
    if n_dated_train <= 0:
        return _with_split_column(df, day.isNotNull())
    bucket, _, rank = _find_rank_bucket(dated_counts, n_dated_train + 1)
    day_counts = sorted(
        df.filter(shiftright(day, 12) == bucket).groupBy(day).count().collect()
    )
    cutoff_day, _, rank = _find_rank_bucket(day_counts, rank)
    keys = df.filter(day == cutoff_day).select(col(key).cast("long").alias("_order"))
    cutoff_key = _find_row_at_rank(keys, lambda _: rank)["_order"]
    return _with_split_column(
        df, (day > cutoff_day) | ((day == cutoff_day) & (col(key) >= cutoff_key))
    )


def _find_row_at_rank(
    candidates: DataFrame, rank_from_count: Callable[[int], int]
) -> Row | None:
    """Return the row at a 1-based rank, ordered by ``_order`` (a long), then the other columns."""
    rank = None
    for shift in _SHIFTS:
        leading_bits = shiftright("_order", shift)
        counts = sorted(candidates.groupBy(leading_bits).count().collect())
        if not counts:
            return None
        if rank is None:
            rank = rank_from_count(sum(n_rows for _, n_rows in counts))
        bucket, n_rows, rank = _find_rank_bucket(counts, rank)
        candidates = candidates.filter(leading_bits == bucket)
        if n_rows <= settings.group_rows(candidates.sparkSession):
            break
    else:
        raise ValueError(
            f"An exact split needs unique keys, but {n_rows} rows share one."
        )

    row, *next_rows = candidates.orderBy(*candidates.columns).offset(rank - 1).take(2)
    if row in next_rows:
        raise ValueError(
            f"An exact split needs unique keys, but several rows have {row[1:]}."
        )
    return row


def _find_rank_bucket(
    counts: Sequence[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the bucket containing the 1-based ``rank``, its size, and the rank within it."""
    for bucket, n_rows in counts:
        if rank <= n_rows:
            return bucket, n_rows, rank
        rank -= n_rows
    raise RuntimeError("The table changed while it was being split.")
