"""Pairwise correlations for identifying informative and collinear predictors."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from lotline.models.moments import Moments
from lotline.plans.cleaning.cleaner import read_cleaned
from lotline.plans.columns import MODEL_COLUMNS
from lotline.sources.tables import Source
from lotline.workspace import small_table


def feature_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations among the predictors and price, using pairwise-complete rows."""
    moments = Moments.of(read_cleaned(spark, source), MODEL_COLUMNS)
    rows = []
    for a, b in itertools.combinations(MODEL_COLUMNS, 2):
        pair_stats = moments.spread([a, b])
        rows.append((a, b, pair_stats.n_rows, pair_stats.correlation(a, b)))
    schema = "column_a string, column_b string, n_rows bigint, correlation double"
    return small_table(spark, rows, schema)
