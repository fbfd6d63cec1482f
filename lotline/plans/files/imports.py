"""Jobs that ingest delivered listing files.

The input is either a ``listing_files`` table holding each file's content, or a ``listing_files``
directory that is searched recursively for CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.tuning import repartition_small_scan
from lotline.sources import deliveries
from lotline.sources.tables import HOME_TYPES, Source, delivery_folder, read_table
from lotline.sources.text_files import list_files
from lotline.workspace import new_folder, write_and_reload

RECORD_TYPES = {"listing_id": "bigint", **HOME_TYPES}


def read_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Read all delivered files and split each line into fields."""
    if folder := delivery_folder(spark, source):
        lines = deliveries.read_file_lines(spark, folder, list_files(spark, folder))
    else:
        contents = read_table(spark, source, "listing_files", ["file_id", "content"])
        lines = deliveries.split_file_contents(
            repartition_small_scan(contents, ["file_id"])
        )
    return deliveries.split_records(lines)


def csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read the delivered files into one typed DataFrame, using each file's own header.

    Null markers and unparseable numbers become null, and malformed lines are dropped.
    """
    records = deliveries.typed_records(read_deliveries(spark, source), RECORD_TYPES)
    return records.drop("line_number")


def csv_quarantine(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write the lines that ``csv_scan`` drops to ``quarantine``, with their rejection reasons."""
    destination = destination or new_folder(spark, "csv_quarantine")
    malformed = deliveries.malformed_lines(read_deliveries(spark, source))
    return write_and_reload(malformed, f"{destination}/quarantine")


def csv_infer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each delivered file's schema, to detect string prices or floating-point ZIP codes."""
    return deliveries.infer_column_types(read_deliveries(spark, source))
