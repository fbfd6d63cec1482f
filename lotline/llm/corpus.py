"""Readers for the corpus tables in a source folder."""

from pyspark.sql import DataFrame, SparkSession

from lotline import filesystem

# Spark's minimum file split size, which applies regardless of the processing cost per row.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**19


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``documents.parquet``: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns.

    Repartitions the table if it is too small for the scan to use all cores.
    """
    path = f"{source}/documents.parquet"
    docs = spark.read.parquet(path)
    fs, hadoop_path = filesystem.resolve(spark, path)
    size_bytes = fs.getContentSummary(hadoop_path).getLength()
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = min(size_bytes // _MIN_BYTES_PER_TASK, n_cores)
    needs_repartition = n_partitions > 1 and size_bytes < n_cores * _MIN_SPLIT_BYTES
    return docs.repartition(n_partitions, "doc_id") if needs_repartition else docs


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read ``labels.parquet``: ``doc_id`` and 0/1 ``quality`` and ``toxic`` for some documents."""
    return spark.read.parquet(f"{source}/labels.parquet")
