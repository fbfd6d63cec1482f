"""Materialize intermediate results on shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Thread-local Spark property, inherited by the threads and streaming queries that a thread starts.
_SCOPE = "lotline.stagingFolder"


def shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where that is unset, the application gets a folder of its own on the default file system,
    until it exits. A cluster whose default file system is each machine's disk has to set it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = f"{filesystem.get_temp_dir(spark)}/lotline-{uuid.uuid4().hex}"
    if root.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
        )
    filesystem.create_temp_dir(spark, root)
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/lotline/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for tables that are read in full."""
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and read it back."""
    df.write.options(**options).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize ``df`` as shared Parquet. Best for large tables that benefit from column pruning."""
    return write_and_reload(df, staging_path(df.sparkSession, prefix), **options)


def staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the active ``staging_scope``, if any, exits."""
    staging_dir = (
        spark.sparkContext.getLocalProperty(_SCOPE)
        or f"{shared_root(spark)}/lotline/staged"
    )
    return f"{staging_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Stage this block's tables in a new directory, and delete that directory on exit.

    Jobs on other threads are not affected. Staged results must be consumed inside the block.
    """
    sc = spark.sparkContext
    staging_dir = new_folder(spark, "staged")
    previous_dir = sc.getLocalProperty(_SCOPE)
    sc.setLocalProperty(_SCOPE, staging_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE, previous_dir)
        fs, hadoop_path = filesystem.resolve(spark, staging_dir)
        fs.delete(hadoop_path, True)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted values, via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
