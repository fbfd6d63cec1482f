"""One pass of an iterative fit: apply a NumPy function to each batch and aggregate in Spark."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Totals(NamedTuple):
    """Element-wise sums and maxima across all batches."""

    sums: np.ndarray
    peaks: np.ndarray


def aggregate_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Totals:
    """Apply ``batch_fn`` to each batch of ``df`` and aggregate the resulting equal-length vectors.

    Partial results are merged by position in a shuffle, so the driver collects a single vector
    regardless of the number of partitions.
    """

    def aggregate_partition(batches):
        sums, maxima = 0.0, -np.inf
        for batch in batches:
            vector = batch_fn(batch)
            sums = sums + vector
            maxima = np.maximum(maxima, vector)
        if np.ndim(sums):
            yield pa.record_batch(
                {"position": np.arange(len(sums)), "total": sums, "peak": maxima}
            )

    partials_df = df.mapInArrow(
        aggregate_partition, "position bigint, total double, peak double"
    )
    merged_table = (
        partials_df.groupBy("position").agg(F.sum("total"), F.max("peak")).toArrow()
    )
    _, sums, maxima = merged_table.sort_by("position").columns
    return Totals(sums.to_numpy(), maxima.to_numpy())
