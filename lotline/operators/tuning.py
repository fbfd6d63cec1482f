"""Performance helpers that change the execution plan without affecting results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def repartition_small_scan(scan: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a file scan across all cores if it has too few partitions to use half of them.

    Large inputs are returned unchanged. Useful before expensive transformations on a single
    compressed file or row group.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(n_cores, *by)
        if 2 * scan.rdd.getNumPartitions() < n_cores
        else scan
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so downstream filters do not re-evaluate them."""
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(row)))
