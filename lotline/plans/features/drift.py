"""Drift detection between new listings and the baseline used to fit the imputers and scalers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log

from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import OrderStatistic, summarize
from lotline.plans.cleaning.cleaner import stage_located_listings
from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.cleaning.locations import is_kept
from lotline.plans.columns import MODEL_COLUMNS
from lotline.plans.inputs import read_inputs, read_new_listings
from lotline.sources.tables import Source

_DECILES = {
    f"decile_{decile}": OrderStatistic("value", decile / 10) for decile in range(1, 10)
}


def new_listing_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift in each predictor and the price between existing and new listings.

    ``stability_index`` is the population stability index (PSI) of the retained listings before
    imputation. Bin edges are the deciles of the existing listings. Nulls get a separate bin, as
    does any value shared by multiple deciles. A PSI below 0.1 is usually considered stable, and
    one above 0.25 suggests refitting. It is null if either dataset is empty.
    """
    locations, baseline = stage_located_listings(read_inputs(spark, source))
    incoming = locations.attach(
        parse_fields(read_new_listings(spark, source, baseline))
    )
    old_values, new_values = (
        listings.filter(is_kept()).unpivot(
            [], list(MODEL_COLUMNS), "column_name", "value"
        )
        for listings in (baseline, incoming)
    )
    bin_edges = Lookup(
        summarize(old_values, ["column_name"], **_DECILES), ["column_name"]
    )
    values = old_values.selectExpr("*", "1 AS is_old").union(
        new_values.selectExpr("*", "0")
    )
    n_edges_below, n_edges_equal = (
        " + ".join(f"if(value {operator} {edge}, 1, 0)" for edge in _DECILES)
        for operator in ">="
    )
    bin_key = expr(f"struct(value IS NULL, {n_edges_below}, {n_edges_equal} > 1)")
    bins = bin_edges.attach(values).groupBy("column_name", bin_key)
    counts = bins.agg(F.sum("is_old").alias("old"), expr("sum(1 - is_old) AS new"))

    # Add 0.5 to each count to keep the logarithm finite when a bin is empty in one dataset.
    smoothed_counts = [col(column) + 0.5 for column in ("old", "new")]
    expected, actual = (
        n / F.sum(n).over(Window.partitionBy("column_name")) for n in smoothed_counts
    )
    psi_terms = counts.withColumn("term", (actual - expected) * log(actual / expected))
    return psi_terms.groupBy("column_name").agg(
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        expr("if(sum(old) > 0 AND sum(new) > 0, sum(term), NULL) AS stability_index"),
    )
