"""Helpers that keep a multi-step job's disk and memory usage close to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotline.workspace import stage

_LOW_FOOTPRINT_CONF = {
    # Delete shuffle files when a query ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_GC_HEAP_FRACTION = 0.5
# Keep row groups small: writers buffer a whole group, and text or token rows are wide.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


@contextmanager
def lean_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply low-footprint Spark settings without overriding any that are already set."""
    unset_keys = [
        key for key in _LOW_FOOTPRINT_CONF if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, _LOW_FOOTPRINT_CONF[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
        _collect_garbage_if_needed(spark)


def _collect_garbage_if_needed(spark: SparkSession) -> None:
    """Trigger a JVM GC when the heap is large, since Spark only frees old broadcasts after a GC."""
    runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if runtime.totalMemory() > _GC_HEAP_FRACTION * runtime.maxMemory():
        runtime.gc()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, so that it survives executor loss, and read it back."""
    with lean_settings(df.sparkSession):
        return stage(df, label, **_PARQUET_OPTIONS)


def write_step(df: DataFrame, path: str) -> DataFrame:
    """Write and read back ``df`` like ``materialize``, but at a new, permanent ``path``."""
    with lean_settings(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
