"""Incrementally ingest listing files as they are delivered."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotline import filesystem
from lotline.operators.tuning import repartition_small_scan
from lotline.plans.files.imports import RECORD_TYPES
from lotline.sources import deliveries
from lotline.sources.tables import Source, delivery_folder
from lotline.sources.text_files import list_files
from lotline.streaming.runner import read_trigger_stream, read_stream, run
from lotline.workspace import run_in_parallel, new_folder, small_table, write_and_reload

_LOG_SCHEMA = "file_id bigint, file_name string, n_loaded bigint, n_malformed bigint, n_sold bigint"


def stream_csv_ingest(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Load deliveries into ``records`` and ``quarantine``, and return the ``load_log``.

    Each micro-batch writes its own ``batch=<batch_id>`` partition of the three tables and
    overwrites it on retry. Spark's file source skips empty files and certain file names, so new
    files in a delivery folder are found by listing it and anti-joining against the log instead.
    """
    destination = destination or new_folder(spark, "stream_csv_ingest")

    def load_contents(files: DataFrame, batch_id: int) -> None:
        lines = deliveries.split_file_contents(
            repartition_small_scan(files, ["file_id"])
        )
        _load_batch(
            files, lines, lambda table: f"{destination}/{table}/batch={batch_id}"
        )

    def load_new_files(_: DataFrame, batch_id: int) -> None:
        paths_df = small_table(
            spark, ([path] for path in list_files(spark, folder)), "path string"
        )
        all_files = paths_df.select("path", *deliveries.file_identity(folder, "path"))
        new_files = all_files.join(
            _read_log(spark, destination, without=batch_id), "file_id", "anti"
        )
        if paths := [row.path for row in new_files.select("path").collect()]:
            lines = deliveries.read_file_lines(spark, folder, paths)
            _load_batch(
                new_files,
                lines,
                lambda table: f"{destination}/{table}/batch={batch_id}",
            )

    if folder := delivery_folder(spark, source):
        run(read_trigger_stream(spark), load_new_files, destination, every)
    else:
        run(
            read_stream(spark, source, "listing_files"),
            load_contents,
            destination,
            every,
        )
    return _read_log(spark, destination)


def _load_batch(
    files: DataFrame, lines: DataFrame, get_output_path: Callable[[str], str]
) -> None:
    """Write one batch. The load log is written last, with counts of the rows actually persisted."""
    parsed = deliveries.split_records(lines)
    records, malformed = run_in_parallel(
        lines.sparkSession,
        lambda: write_and_reload(
            deliveries.typed_records(parsed, RECORD_TYPES), get_output_path("records")
        ),
        lambda: write_and_reload(
            deliveries.malformed_lines(parsed), get_output_path("quarantine")
        ),
    )
    loaded_counts = records.groupBy("file_id").agg(
        count("*").alias("n_loaded"), count("prev_sold_date").alias("n_sold")
    )
    malformed_counts = malformed.groupBy("file_id").agg(count("*").alias("n_malformed"))
    count_cols = ["n_loaded", "n_malformed", "n_sold"]
    log = files.join(loaded_counts, "file_id", "left").join(
        malformed_counts, "file_id", "left"
    )
    write_and_reload(
        log.select("file_id", "file_name", *count_cols).fillna(0, count_cols),
        get_output_path("load_log"),
    )


def _read_log(
    spark: SparkSession, destination: str, without: int | None = None
) -> DataFrame:
    log_path = f"{destination}/load_log"
    batches = set(filesystem.list_names(spark, log_path, "batch=*")) - {
        f"batch={without}"
    }
    paths = [f"{log_path}/{batch}" for batch in batches]
    return (
        spark.read.schema(_LOG_SCHEMA).parquet(*paths)
        if paths
        else small_table(spark, [], _LOG_SCHEMA)
    )
