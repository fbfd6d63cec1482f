"""Numerically stable, single-pass means and cross-products of many columns.

Each task reduces its rows to the triangular factor of their QR decomposition: a small matrix that
preserves the sums and cross-products and is computed without squaring any values. Factors are
merged by stacking and reducing again, and any least-squares fit or correlation can be derived from
the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lotline.functions.columns import quoted

# Variation below this fraction of a column's magnitude is treated as floating-point error.
_CONSTANT_TOLERANCE = 1e-12
# Limits the number of blocks collected to the driver, regardless of the input partition count.
_MERGE_TASKS = 64


@dataclass(frozen=True)
class Scatter:
    """Means and centred cross-products (``factor.T @ factor``) of rows without missing values."""

    names: Sequence[str]
    n_rows: int
    means: np.ndarray
    factor: np.ndarray

    def centred(self, names: Sequence[str]) -> np.ndarray:
        """Return the factor's columns for ``names``. Constant columns are all zeros."""
        return self.factor[:, [self.names.index(name) for name in names]]

    def mean(self, name: str) -> float:
        """Return the column's mean."""
        return float(self.means[self.names.index(name)])

    def norm(self, name: str) -> float:
        """Return the L2 norm of the mean-centred column."""
        return float(np.hypot.reduce(self.centred([name]).ravel(), initial=0.0))

    def varying(self, names: Sequence[str]) -> list[str]:
        """Return the non-constant columns in ``names``."""
        return [name for name in names if self.norm(name) > 0]

    def correlation(self, a: str, b: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        if len(self.varying([a, b])) < 2:
            return None
        unit_a, unit_b = (self.centred([a, b]) / [self.norm(a), self.norm(b)]).T
        return float(np.clip(unit_a @ unit_b, -1, 1))


@dataclass(frozen=True)
class Moments:
    """A table reduced to one small block per missing-value pattern.

    A block's columns are a row count, the constant 1 and then ``names``, with NaN where missing.
    """

    names: Sequence[str]
    blocks: Sequence[np.ndarray]

    @classmethod
    def of(cls, df: DataFrame, names: Sequence[str]) -> Moments:
        """Compute moments of numeric columns, treating null and non-finite values as missing."""
        n_cols = len(names) + 2
        schema = "block array<double>"
        values_sql = ", ".join(f"double({quoted(name)})" for name in names)
        blocks_df = df.selectExpr(f"array(1D, 1D, {values_sql}) AS block")
        partials_df = blocks_df.mapInArrow(_make_block_reducer(n_cols), schema)
        shuffled_df = partials_df.withColumn("task", spark_partition_id()).repartition(
            "task"
        )
        merged_rows = (
            shuffled_df.coalesce(_MERGE_TASKS)
            .mapInArrow(_make_block_reducer(n_cols), schema)
            .collect()
        )
        return cls(
            list(names), [np.reshape(row.block, (-1, n_cols)) for row in merged_rows]
        )

    def spread(self, names: Sequence[str] | None = None) -> Scatter:
        """Return the ``Scatter`` of rows with no missing values in ``names`` (default: all)."""
        names = list(names or self.names)
        col_indices = [0, 1, *(self.names.index(name) + 2 for name in names)]
        blocks = [block[:, col_indices] for block in self.blocks]
        complete_blocks = [block for block in blocks if np.isfinite(block).all()]
        if not complete_blocks:
            return Scatter(
                names, 0, np.full(len(names), np.nan), np.zeros((0, len(names)))
            )
        stacked = np.vstack(complete_blocks)
        r_factor = np.linalg.qr(stacked[:, 1:], mode="r")
        # The constant column comes first, so the top row gives the means and the rest is centred.
        factor = r_factor[1:, 1:]
        noise_floor = _CONSTANT_TOLERANCE * np.abs(r_factor[0, 1:])
        is_varying = np.abs(factor).max(axis=0, initial=0.0) > noise_floor
        means = r_factor[0, 1:] / r_factor[0, 0]
        return Scatter(names, int(stacked[:, 0].sum()), means, factor * is_varying)


def compute_scatter(df: DataFrame, names: Sequence[str]) -> Scatter:
    """Compute the ``Scatter`` of the rows of ``df`` with no missing values in ``names``."""
    return Moments.of(df, names).spread()


def _make_block_reducer(
    n_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that reduces flattened blocks. One row is a valid block."""

    def to_block(rows, present_mask):
        col_indices = np.flatnonzero(present_mask)[1:]
        values = rows[:, col_indices]
        # Shift by the first row so constant columns are zero and accumulate no rounding error.
        origin = np.append(0.0, values[0, 1:] / values[0, 0])
        r_factor = np.linalg.qr(values - values[:, :1] * origin, mode="r")
        r_factor[0] += r_factor[0, 0] * origin
        block = np.where(present_mask, np.zeros((len(r_factor), n_cols)), np.nan)
        block[0, 0], block[:, col_indices] = rows[:, 0].sum(), r_factor
        return block

    def reduce_partition(batches):
        blocks = {}
        for batch in batches:
            rows = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_cols)
            )
            while len(rows):
                is_present = np.isfinite(rows)
                key = is_present[0].tobytes()
                same_pattern = (is_present == is_present[0]).all(axis=1)
                stacked = np.vstack([blocks.get(key, rows[:0]), rows[same_pattern]])
                blocks[key], rows = (
                    to_block(stacked, is_present[0]),
                    rows[~same_pattern],
                )
        if blocks:
            yield pa.record_batch(
                {"block": [block.ravel() for block in blocks.values()]}
            )

    return reduce_partition
