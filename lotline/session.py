"""The Spark session used by the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs make several passes that share generated code; the default cache holds 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, so limit generated methods to it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("lotline").config(map=_SETTINGS)
    if local_cores:
        local_settings = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.driver.memory": "4g",
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_settings)
    return builder.config(map=dict(settings or {})).getOrCreate()
