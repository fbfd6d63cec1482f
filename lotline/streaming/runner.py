"""Helpers for running streaming queries over the input tables and reading their sinks."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotline import filesystem, settings
from lotline.errors import InputError
from lotline.sources.keyed_table import KeyedTable
from lotline.sources.tables import (
    TABLE_TYPES,
    Source,
    is_parquet,
    resolve_column_types,
    table_path,
)
from lotline.sources.types import conform_to_schema
from lotline.workspace import small_table, staging_scope

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    source: Source,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table as a Parquet file stream, ``spark.lotline.batchBytes`` per trigger.

    Falls back to the table's declared schema if no files have arrived yet.
    """
    path = table_path(spark, source, table_name)
    is_folder = filesystem.is_folder(spark, path)
    if not is_parquet(spark, path) and not (
        is_folder and not filesystem.list_names(spark, path)
    ):
        raise InputError(
            f"Input '{table_name}' must be Parquet to be read as a stream."
        )
    try:
        schema = spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = ", ".join(
            f"{column} {data_type}"
            for column, data_type in TABLE_TYPES[table_name].items()
        )
    # The file source requires a directory or a glob, so pass a single file as a glob pattern.
    parent_dir, separator, file_name = path.rpartition("/")
    reader = spark.readStream.option("maxBytesPerTrigger", settings.batch_bytes(spark))
    stream = reader.schema(schema).parquet(
        path if is_folder else f"{parent_dir}{separator}{{{file_name}}}"
    )
    return conform_to_schema(
        stream, resolve_column_types(table_name, columns, stream.columns)
    )


def read_trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a rate stream whose only purpose is to produce one micro-batch per trigger."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def run(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    destination: str,
    every: str | None,
) -> None:
    """Process all available data in micro-batches, or run until stopped if ``every`` is set.

    After a restart, the last batch may be replayed with the same batch ID. For stateful streams,
    ``process_batch`` must evaluate the batch exactly once per call.
    """

    def process_in_staging_scope(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_in_staging_scope)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .option("checkpointLocation", f"{destination}/checkpoint")
    )
    # A query copies the session config on start, so the caller's config is restored right after.
    unset_keys = [key for key in _STATE_STORE if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all ``batch=<batch_id>`` partitions, or return an empty DataFrame if there are none."""
    empty_df = small_table(spark, [], schema)
    if not filesystem.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def read_state_table(
    table: KeyedTable, schema: str, up_to: int | None = None
) -> DataFrame:
    """Read a state table as of version ``up_to``, or return an empty DataFrame if not yet written."""
    has_version = any(
        up_to is None or version.number <= up_to for version in table.versions()
    )
    return table.read(up_to) if has_version else small_table(table.spark, [], schema)
