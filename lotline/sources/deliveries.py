"""Parse delivered CSV files with per-file headers and single-line, possibly malformed records.

Deliveries arrive as either a table of file contents or a folder. Both are first converted to a
*lines* DataFrame: ``file_id``, ``line_number``, ``line`` and the file's ``header`` names. Empty
lines are not counted, and line 0 is the header.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    octet_length,
    posexplode_outer,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from lotline.functions.csv_fields import (
    has_unclosed_quote,
    parse_header_names,
    split_fields,
    unquote,
    without_gap_tokens,
)
from lotline.operators.lookup import Lookup
from lotline.operators.tuning import with_columns_evaluated_once
from lotline.sources.positions import number_rows
from lotline.sources.text_files import read_lines
from lotline.sources.types import convert, type_width

_BYTE_ORDER_MARK = "\ufeff"
_LARGE_FILE_BYTES = 2**20
_LINES_PER_CHUNK = 1000


def split_file_contents(files: DataFrame) -> DataFrame:
    """Split a DataFrame of ``file_id`` and ``content`` into one row per line.

    Small files are parsed without a shuffle. Only lines from large files are repartitioned,
    to avoid straggler tasks.
    """
    is_large = octet_length("content") > _LARGE_FILE_BYTES
    chunk = expr(f"line_number DIV {_LINES_PER_CHUNK}")
    large_file_lines = _explode_lines(files.filter(is_large)).repartition(
        "file_id", chunk
    )
    return _explode_lines(files.filter(~is_large)).unionByName(large_file_lines)


def _explode_lines(files: DataFrame) -> DataFrame:
    content = col("content")
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    lines = array_remove(split(without_bom.otherwise(content), "\r?\n"), "")
    return (
        files.select("file_id", lines.alias("lines"))
        .withColumn("header", parse_header_names(get("lines", 0)))
        .select(
            "file_id", posexplode_outer("lines").alias("line_number", "line"), "header"
        )
        .filter("line IS NOT NULL")
    )


def file_identity(folder: str, path_col: str) -> tuple[Column, Column]:
    """Derive ``file_id`` and ``file_name`` from a column of full paths in a delivery ``folder``.

    The name is the relative path and the ID is its hash, so both are stable if the folder moves.
    """
    name = substr(path_col, lit(len(folder) + 2))
    return xxhash64(name).alias("file_id"), name.alias("file_name")


def read_file_lines(
    spark: SparkSession, folder: str, files: Sequence[str]
) -> DataFrame:
    """Read the lines of ``files``, which may be of any size and at any depth under ``folder``."""
    lines = number_rows(read_lines(spark, files), "line_number", restart_by=["_file"])
    headers = lines.filter("line_number = 0").select(
        "_file", parse_header_names("line").alias("header")
    )
    file_id, _ = file_identity(folder, "_file")
    return (
        Lookup(headers, ["_file"])
        .attach(lines)
        .select(file_id, "line_number", "line", "header")
    )


def split_records(lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and add the ``reason`` it is malformed (null if valid)."""
    records = with_columns_evaluated_once(
        lines, fields=split_fields("line"), _open=has_unclosed_quote("line")
    )
    reason = (
        "CASE WHEN _open THEN 'unclosed_quote'"
        " WHEN size(fields) != size(header) THEN 'field_count' END"
    )
    return records.withColumn("reason", expr(reason)).drop("_open")


def with_typed_fields(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add a ``values`` struct of the given typed columns to the output of ``split_records``.

    Each column resolves to the first header field with its name, or to null if none matches.
    """
    raw_values = lit(list(types))
    for transform_fn in (_get_field_by_name, unquote, without_gap_tokens):
        raw_values = transform(raw_values, transform_fn)
    typed_cols = (
        convert(get("texts", index), "string", dtype).alias(name)
        for index, (name, dtype) in enumerate(types.items())
    )
    return records.withColumn("texts", raw_values).withColumn(
        "values", struct(*typed_cols)
    )


def typed_records(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return valid ``split_records`` rows as ``file_id``, ``line_number`` and the given columns."""
    well_formed = records.filter("line_number > 0 AND reason IS NULL")
    return with_typed_fields(well_formed, types).select(
        "file_id", "line_number", "values.*"
    )


def malformed_lines(records: DataFrame) -> DataFrame:
    """Return malformed ``split_records`` rows as ``file_id``, the raw ``line`` and ``reason``."""
    malformed = records.filter("line_number > 0 AND reason IS NOT NULL")
    return malformed.select("file_id", "line", "reason")


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values for each column of each file."""
    # Include the header row with null values so that empty columns still appear in the result.
    fields = records.filter("line_number = 0 OR reason IS NULL").selectExpr(
        "file_id", "line_number", "header", "posexplode(fields) AS (position, field)"
    )
    values = fields.select(
        "file_id",
        expr("position + 1 AS column_position"),
        expr("header[position] AS column_name"),
        when(col("line_number") > 0, unquote("field")).alias("value"),
    ).withColumn("value", without_gap_tokens("value"))
    type_name = get(lit(["integer", "double", "string"]), F.max(type_width("value")))
    return values.groupBy("file_id", "column_position", "column_name").agg(
        coalesce(type_name, lit("string")).alias("inferred_type"),
        count("value").alias("n_values"),
    )


def _get_field_by_name(name: Column) -> Column:
    return get("fields", array_position("header", name).cast("int") - 1)
