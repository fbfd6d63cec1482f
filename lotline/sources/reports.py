"""Read and write small JSON documents, such as fitted model parameters and run metrics."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from lotline.workspace import small_table

logger = logging.getLogger(__name__)


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a document to a folder as a single line of JSON, overwriting existing output."""
    json_df = small_table(spark, [[json.dumps(document)]], "value string")
    json_df.write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json`` or ``write_report``."""
    return json.loads(spark.read.text(path).first().value)


def write_report(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Log the metrics and write them as JSON."""
    logger.info("%s: %s", path, metrics)
    write_json(spark, metrics, path)
