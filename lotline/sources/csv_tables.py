"""Read CSV files with headers without silently dropping records or misaligning fields."""

import logging
import threading
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    lower,
    min_by,
    posexplode,
    struct,
    substring,
)

from lotline.errors import InputError
from lotline.functions.columns import quoted
from lotline.functions.csv_fields import parse_header_names
from lotline.operators.lookup import Lookup
from lotline.sources.deliveries import split_records, with_typed_fields
from lotline.sources.positions import POSITION, number_rows
from lotline.sources.text_files import list_files, read_lines, read_quoted_records
from lotline.sources.types import conform_to_schema, infer_types

logger = logging.getLogger(__name__)

RECORD_NUMBER = "_record_number"
# Serialize quarantine writes, since a job may read the same input from multiple threads.
_QUARANTINE_LOCK = threading.Lock()


@dataclass(frozen=True)
class CsvTable:
    """A CSV file or folder of CSV files, with columns resolved from each file's own header."""

    path: str
    lines: DataFrame
    headers: Lookup

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, *, multi_line: bool = False
    ) -> "CsvTable":
        """Open the files at ``path`` and extract their headers.

        By default each record is one line, so large files can be split across tasks. With
        ``multi_line``, quoted fields may contain line breaks and each file is read by one task.
        """
        lines = (read_quoted_records if multi_line else read_lines)(
            spark, list_files(spark, path)
        )
        # Including collect_set makes Spark hash-aggregate by block instead of sorting the lines.
        first_lines = lines.groupBy("_file", "_block").agg(
            min_by("line", "_serial").alias("line"),
            collect_set("_block")[0].alias("start"),
        )
        header = parse_header_names(min_by("line", "start")).alias("header")
        return cls(
            path, lines, Lookup(first_lines.groupBy("_file").agg(header), ["_file"])
        )

    def columns(self) -> list[str]:
        """Return the names from all headers by position, deduplicated case-insensitively."""
        fields = self.headers.table.select(posexplode("header")).filter("col != ''")
        names = fields.groupBy(lower("col")).agg(F.min(struct("pos", "col")))
        return [name for _, name in sorted(first for _, first in names.collect())]

    def read(
        self, types: Mapping[str, str], quarantine: str | None = None
    ) -> DataFrame:
        """Return the given columns and ``RECORD_NUMBER``, parsed once and materialized.

        A record with an unclosed quote, or with more or fewer fields than its header, raises an
        ``InputError``. If a ``quarantine`` folder is set, such records are written there instead.
        """
        records = split_records(self.headers.attach(self.lines))
        parsed = with_typed_fields(records, types).select(
            *POSITION,
            "values",
            "reason",
            expr("if(reason IS NULL, NULL, line) AS line"),
        )
        numbered = number_rows(parsed, RECORD_NUMBER, headed=True)
        malformed = numbered.filter("reason IS NOT NULL").selectExpr(
            "_file AS file", f"{RECORD_NUMBER} AS record_number", "reason", "line"
        )
        n_malformed = malformed.count()
        if quarantine:
            with _QUARANTINE_LOCK:
                malformed.write.parquet(quarantine, mode="overwrite")
            logger.info("%s holds %d malformed records", quarantine, n_malformed)
        elif n_malformed:
            truncated = malformed.withColumn("line", substring("line", 1, 80))
            first_malformed = truncated.orderBy("record_number").first().asDict()
            raise InputError(
                f"{self.path} has {n_malformed} malformed records, first {first_malformed}."
                " Name a quarantine folder to set them aside, or set multi_line if fields hold"
                " line breaks."
            )
        return numbered.filter("reason IS NULL").select("values.*", RECORD_NUMBER)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multi_line: bool = False,
    quarantine: str | None = None,
) -> DataFrame:
    """Read a CSV file or folder with the given column types, inferring them if omitted."""
    table = CsvTable.open(spark, path, multi_line=multi_line)
    if types:
        return table.read(types, quarantine).select(*map(quoted, types))
    raw_df = table.read(dict.fromkeys(table.columns(), "string"), quarantine).drop(
        RECORD_NUMBER
    )
    return conform_to_schema(raw_df, infer_types(raw_df))
