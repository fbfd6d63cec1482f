"""Conversions between named columns and MLlib feature vectors.

Missing values are NaN inside vectors and null elsewhere.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl, transform

from lotline.functions.columns import quoted

FEATURES = "features"

OnMissing = Literal["keep", "skip", "error"]


def build_assembler(
    columns: Sequence[str],
    output_column: str = FEATURES,
    on_missing: OnMissing = "keep",
) -> VectorAssembler:
    """Build a stage that assembles numeric and vector columns into a single vector.

    ``on_missing`` controls whether rows with missing values are kept, skipped or fail the job.
    """
    return VectorAssembler(
        inputCols=list(columns), outputCol=output_column, handleInvalid=on_missing
    )


def vector_elements(vector_column: str = FEATURES) -> Column:
    """Convert a dense or sparse vector to an array, replacing NaN with null."""
    return transform(
        vector_to_array(col(vector_column)), lambda value: nanvl(value, lit(None))
    )


def unpack_vector(
    df: DataFrame, names: Sequence[str], vector_column: str = FEATURES
) -> DataFrame:
    """Replace the vector column with one named column per element, preserving column order."""
    elements = [
        f"nanvl({quoted(vector_column)}[{index}], NULL) AS {quoted(name)}"
        for index, name in enumerate(names)
    ]
    columns = [quoted(column) for column in df.columns]
    position = df.columns.index(vector_column)
    columns[position : position + 1] = elements
    return df.withColumn(vector_column, vector_to_array(col(vector_column))).selectExpr(
        *columns
    )
