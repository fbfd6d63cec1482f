"""Write DataFrames as CSV files with headers, and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from lotline import filesystem
from lotline.functions.columns import quoted
from lotline.functions.numbers import finite

# Spark escapes embedded quotes with a backslash by default; double them to match other tools.
_DIALECT = {
    "escape": '"',
    # With the default value, the reader drops a NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write a folder of UTF-8 CSV files, each with a header, overwriting any existing output.

    Nulls, empty strings, NaN and infinities become empty fields. With ``single_file``, part files
    are written in parallel and then concatenated by the file system. If concatenation is not
    supported, as on most object stores, a single task writes all rows.
    """
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    output_df = df.withColumns(
        {name: finite(quoted(name)).cast("string") for name in float_columns}
    )
    spark = df.sparkSession
    if not single_file:
        _write(output_df, path)
    elif not filesystem.can_concatenate(spark, path):
        _write(output_df.repartition(1), path)
    else:
        _write(output_df.limit(0), path)
        with filesystem.appending_parts(spark, path) as parts_path:
            _write(output_df, parts_path, header=False)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Only empty fields are null; strings like ``NA`` are preserved."""
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    return spark.read.csv(
        path, schema=schema, header=True, multiLine=has_strings, **_DIALECT
    )


def _write(df: DataFrame, path: str, header: bool = True) -> None:
    df.write.csv(path, mode="overwrite", header=header, emptyValue="", **_DIALECT)
