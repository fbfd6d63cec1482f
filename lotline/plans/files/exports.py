"""Jobs that export files for other tools. Each job reads its output back and returns it."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.operators.tuning import repartition_small_scan
from lotline.operators.vectors import FEATURES, build_assembler, vector_elements
from lotline.plans.cleaning.cleaner import read_cleaned
from lotline.plans.columns import KEY_COLUMNS, LABEL, PREDICTORS
from lotline.sources.csv_files import read_written_csv, write_csv
from lotline.sources.feature_files import FileFormat, read_features, write_features
from lotline.sources.tables import Source, read_table
from lotline.workspace import run_in_parallel, new_folder


def csv_sink(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Export listings to ``listings_csv`` so that values round-trip, including special characters.

    The only exceptions are empty strings, NaN and infinities, which are read back as null.
    """
    path = f"{destination or new_folder(spark, 'csv_sink')}/listings_csv"
    listings = read_table(spark, source, "listings")
    write_csv(
        repartition_small_scan(listings, KEY_COLUMNS), path, single_file=single_file
    )
    return read_written_csv(spark, path, listings.schema)


def vector_sink(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Write unscaled feature vectors and prices to ``features_parquet`` and ``features_csv``."""
    destination = destination or new_folder(spark, "vector_sink")
    assembled = build_assembler(PREDICTORS).transform(read_cleaned(spark, source))
    vectors = assembled.select(*KEY_COLUMNS, FEATURES, LABEL)

    def write_and_read(file_format: FileFormat) -> DataFrame:
        path = f"{destination}/features_{file_format}"
        write_features(vectors, path, PREDICTORS, file_format)
        reloaded = read_features(spark, path, vectors.schema, PREDICTORS, file_format)
        return reloaded.select(lit(file_format).alias("file_format"), "*")

    tasks = (
        functools.partial(write_and_read, file_format)
        for file_format in ("parquet", "csv")
    )
    parquet_df, csv_df = run_in_parallel(spark, *tasks)
    return parquet_df.unionByName(csv_df).withColumn(FEATURES, vector_elements())
