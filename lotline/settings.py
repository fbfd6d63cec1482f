"""Size thresholds for choosing execution plans. They are Spark configs and never affect results."""

from pyspark.sql import SparkSession

GROUP_ROWS = "spark.lotline.groupRows"
BROADCAST_BYTES = "spark.lotline.broadcastBytes"
BATCH_BYTES = "spark.lotline.batchBytes"


def group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum total input file size, in bytes, per streaming micro-batch."""
    return int(spark.conf.get(BATCH_BYTES, str(8 * 2**30)))
