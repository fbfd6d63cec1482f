"""Assign row numbers based on each row's position in its source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, row_number

from lotline.operators.lookup import Lookup
from lotline.workspace import stage

POSITION = ("_file", "_block", "_serial")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the ``POSITION`` columns, which define the row order of a file scan."""
    return df.selectExpr(
        "*",
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _serial",
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    restart_by: Sequence[str] = (),
    *,
    headed: bool = False
) -> DataFrame:
    """Number ``with_file_position`` rows from 0, regardless of how files were split into tasks.

    If ``headed`` is true, each file's header row is dropped and not counted. The input is
    materialized first because ``_serial`` is nondeterministic across scans. Window functions
    process only one row per block.
    """
    staged = stage(df, "positioned")
    block_keys = ["_file", "_block"]
    is_first_block = (
        row_number().over(Window.partitionBy("_file").orderBy("_block")) == 1
    )
    block_stats = (
        staged.groupBy(*block_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .withColumn("_rows", col("_rows") - (is_first_block & lit(headed)).cast("int"))
        .withColumn(
            "_end",
            F.sum("_rows").over(Window.partitionBy(*restart_by).orderBy(block_keys)),
        )
    )
    return (
        Lookup(block_stats, block_keys)
        .attach(staged, skewed=False)
        .filter("_serial > _last - _rows")
        .withColumn(output_col, expr("_end - 1 - (_last - _serial)"))
        .drop("_block", "_serial", "_rows", "_last", "_end")
    )
