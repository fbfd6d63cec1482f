"""Cluster bootstrap of the median, without materializing the resampled rows.

Rows are counted per cluster in histogram cells (bins) that are each 0.1% wide. A resample is then
a weight per cluster, and its histogram is a matrix product that tasks compute over blocks of
clusters. Cells start coarse, and only those that contain a resample's median are refined.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log,
    pmod,
    shiftleft,
    shiftright,
    xxhash64,
)

from lotline.workspace import stage

_CELLS_PER_LOG_UNIT = 1024
# Log2 of the number of cells merged into one in each pass. The first pass has under 100 in total.
_MERGED_BITS = (14, 7, 0)
_BLOCK_CLUSTERS, _MOST_BLOCKS = 1024, 1024
_RESAMPLE_BATCH_SIZE = 100


def bootstrap_medians(
    df: DataFrame,
    cluster_col: str,
    value_col: str,
    n_resamples: int,
    seed: tuple[int, ...],
) -> tuple[int, np.ndarray]:
    """Return the cluster count and each resample's median of ``value_col``, accurate to 0.05%.

    Values must be positive. Each resample draws as many clusters as the input has, with
    replacement, and includes all their rows. Sampling depends only on ``seed`` and the integer
    keys in ``cluster_col``. If there are no clusters, no medians are returned.
    """
    cell = floor(log(value_col) * _CELLS_PER_LOG_UNIT).alias("cell")
    cells = stage(df.groupBy(col(cluster_col).alias("cluster"), cell).count(), "cells")
    clusters = cells.select("cluster").distinct()
    n_clusters = clusters.count()
    if not n_clusters:
        return 0, np.empty(0)
    n_blocks = min(math.ceil(n_clusters / _BLOCK_CLUSTERS), _MOST_BLOCKS)
    block = pmod(xxhash64("cluster"), lit(n_blocks)).alias("block")
    block_sizes = dict(clusters.groupBy(block).count().collect())
    block_probs = [block_sizes.get(index, 0) / n_clusters for index in range(n_blocks)]
    block_draws = (
        np.random.default_rng(seed).multinomial(n_clusters, block_probs, n_resamples).T
    )
    count_rows = _make_resample_counter(block_draws, seed)

    histogram, active_cells = {}, cells
    for bits in _MERGED_BITS:
        first_cell = shiftleft(shiftright("cell", bits), bits)
        merged = active_cells.groupBy("cluster", first_cell.alias("cell")).agg(
            F.sum("count").alias("n")
        )
        # Every cluster must be eligible for sampling, even if it has no rows in the active cells.
        blocks = merged.unionByName(clusters, allowMissingColumns=True).select(
            "*", block
        )
        histogram |= _sum_cell_counts(
            blocks.groupBy("block").applyInArrow(count_rows, "cell long, rows binary")
        )
        median_cells = _find_median_cells(histogram)
        to_refine = np.unique(median_cells).tolist()
        histogram = {
            start: counts
            for start, counts in histogram.items()
            if start not in to_refine
        }
        active_cells = cells.filter(first_cell.isin(to_refine))
    return n_clusters, (
        np.exp((median_cells + 0.5) / _CELLS_PER_LOG_UNIT - math.log(2))
    ).sum(axis=0)


def _make_resample_counter(block_draws: np.ndarray, seed: tuple[int, ...]) -> Callable:
    """Build the task function that counts a block's rows per cell for every resample."""
    batch_size = _RESAMPLE_BATCH_SIZE

    def count_rows(key: tuple, entries: pa.Table) -> pa.Table:
        block = key[0].as_py()
        clusters = np.unique(entries["cluster"].to_numpy())
        entries = entries.drop_null()
        cells, cell_indices = np.unique(entries["cell"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(clusters), len(cells)))
        counts[clusters.searchsorted(entries["cluster"].to_numpy()), cell_indices] = (
            entries["n"]
        )
        rng = np.random.default_rng([*seed, block + 1])
        totals = []
        for start in range(0, block_draws.shape[1], batch_size):
            sizes = block_draws[block, start : start + batch_size]
            samples = (rng.integers(len(clusters), size=size) for size in sizes)
            weights = [
                np.bincount(sample, minlength=len(clusters)) for sample in samples
            ]
            totals.append(np.array(weights, float) @ counts)
        packed_counts = pa.array(
            [column.tobytes() for column in np.vstack(totals).T], pa.binary()
        )
        return pa.table({"cell": cells, "rows": packed_counts})

    return count_rows


def _sum_cell_counts(block_counts: DataFrame) -> dict[int, np.ndarray]:
    def sum_blocks(blocks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(packed_counts) for packed_counts in blocks["rows"].to_pylist()
        )
        return pa.table({"cell": blocks["cell"][:1], "rows": [total.tobytes()]})

    totals = (
        block_counts.groupBy("cell")
        .applyInArrow(sum_blocks, block_counts.schema)
        .collect()
    )
    return {cell: np.frombuffer(packed_counts) for cell, packed_counts in totals}


def _find_median_cells(histogram: dict[int, np.ndarray]) -> np.ndarray:
    """Return the cells that contain the lower and upper median of each resample."""
    cells = np.array(sorted(histogram))
    doubled_cumsum = 2 * np.cumsum([histogram[cell] for cell in cells], axis=0)
    total = doubled_cumsum[-1] / 2
    return cells[np.argmax([doubled_cumsum >= total, doubled_cumsum > total], axis=1)]
