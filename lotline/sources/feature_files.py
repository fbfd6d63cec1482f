"""Read and write feature tables as Parquet or CSV. CSV has one named column per vector element."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotline.operators.vectors import FEATURES, build_assembler, unpack_vector
from lotline.sources.csv_files import read_written_csv, write_csv

FileFormat = Literal["parquet", "csv"]


def write_features(
    df: DataFrame,
    path: str,
    feature_names: Sequence[str],
    file_format: FileFormat = "parquet",
    *,
    single_file: bool = False,
) -> None:
    """Overwrite ``path`` with a DataFrame whose ``features`` vector contains ``feature_names``."""
    if file_format == "csv":
        write_csv(unpack_vector(df, feature_names), path, single_file=single_file)
    else:
        (df.repartition(1) if single_file else df).write.parquet(path, mode="overwrite")


def read_features(
    spark: SparkSession,
    path: str,
    schema: StructType,
    feature_names: Sequence[str],
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Read ``write_features`` output with the given ``schema``, restoring the feature vector."""
    if file_format == "parquet":
        return spark.read.schema(schema).parquet(path)
    flat_schema = StructType()
    for field in schema:
        for name in feature_names if field.name == FEATURES else [field.name]:
            flat_schema.add(
                name, "double" if field.name == FEATURES else field.dataType
            )
    return (
        build_assembler(feature_names)
        .transform(read_written_csv(spark, path, flat_schema))
        .select(*schema.names)
    )
