"""Incrementally maintain group medians as listings are inserted, repriced and deleted.

Standard quantile sketches do not support deletes, so prices are counted in a log-scale histogram.
Each bin is 1% wider than the previous one, and its centre is within 0.5% of every price in it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotline.functions.columns import all_not_null
from lotline.operators.changes import get_rows_to_upsert
from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.columns import KEY_COLUMNS, ROOM_COLUMNS
from lotline.plans.imputation.jobs import read_prices
from lotline.plans.inputs import CHANGE_ORDER
from lotline.plans.updates.jobs import as_baseline_changes
from lotline.sources.keyed_table import KeyedTable
from lotline.sources.tables import Source
from lotline.streaming.feed import read_changes
from lotline.streaming.runner import run
from lotline.workspace import checkpoint, run_in_parallel, new_folder

_BINS_PER_LOG_UNIT = 100
_HISTOGRAM_KEY = (*ROOM_COLUMNS, "band")


class _MedianState:
    """State tables for each listing's price bin, the counts per bin, and the group medians.

    Version 0 is the initial snapshot and version ``n + 1`` is written by micro-batch ``n``. Each
    batch reads the versions that precede it, so replaying it after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.listings = KeyedTable(spark, f"{destination}/listing_bands", KEY_COLUMNS)
        self.counts = KeyedTable(spark, f"{destination}/band_counts", _HISTOGRAM_KEY)
        self.medians = KeyedTable(spark, f"{destination}/group_medians", ROOM_COLUMNS)

    def start_from(self, listings: DataFrame) -> None:
        """Initialize the state tables from the baseline listings."""
        self.listings.replace(listings, 0)
        self._publish(self.listings.read().selectExpr(*_HISTOGRAM_KEY, "1L AS n"), 0)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the changed listings, then update the bin counts and medians to match."""
        existing = checkpoint(self.listings.read_touched(changes, up_to=batch_id))
        upserts = checkpoint(
            get_rows_to_upsert(existing, changes, KEY_COLUMNS, CHANGE_ORDER)
        )
        replaced = existing.join(upserts, list(KEY_COLUMNS), "semi")
        deltas = replaced.selectExpr(*_HISTOGRAM_KEY, "-1L AS n").unionByName(
            upserts.selectExpr(*_HISTOGRAM_KEY, "1L AS n")
        )
        run_in_parallel(
            self.spark,
            lambda: self.listings.upsert(upserts, batch_id + 1),
            lambda: self._publish(
                self.counts.read(up_to=batch_id).unionByName(deltas), batch_id + 1
            ),
        )

    def _publish(self, partial_counts: DataFrame, version: int) -> None:
        counts = (
            partial_counts.filter(all_not_null(_HISTOGRAM_KEY))
            .groupBy(*_HISTOGRAM_KEY)
            .agg(F.sum("n").alias("n"))
        )
        self.counts.replace(counts.filter("n > 0"), version, n_parts=1)
        self.medians.replace(
            _compute_histogram_medians(self.counts.read(up_to=version)),
            version,
            n_parts=1,
        )


def _assign_price_bins(listings: DataFrame) -> DataFrame:
    bin_expr = f"if(is_removed, NULL, floor(ln(price) * {_BINS_PER_LOG_UNIT}))"
    return listings.selectExpr(
        *KEY_COLUMNS, *CHANGE_ORDER, *ROOM_COLUMNS, f"{bin_expr} AS band"
    )


def _compute_histogram_medians(counts: DataFrame) -> DataFrame:
    """Estimate each group's median. All doubles fit in 150,000 bins, bounding the window size."""
    group_window = Window.partitionBy(*ROOM_COLUMNS)
    cumulative_counts = counts.withColumns(
        {
            "n_prices": F.sum("n").over(group_window),
            "so_far": F.sum("n").over(group_window.orderBy("band")),
        }
    )
    lower_median, upper_median = (
        f"exp((min(if(2 * so_far {comparison} n_prices, band, NULL)) + 0.5D) / {_BINS_PER_LOG_UNIT})"
        for comparison in (">=", ">")
    )
    median = expr(f"{lower_median} / 2 + {upper_median} / 2 AS median_price")
    return cumulative_counts.groupBy(*ROOM_COLUMNS, "n_prices").agg(median)


def stream_group_medians(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``group_medians``, the median price by beds and baths, accurate to within 1%."""
    destination = destination or new_folder(spark, "stream_group_medians")
    state = _MedianState(spark, destination)
    if not state.medians.versions():
        state.start_from(
            _assign_price_bins(as_baseline_changes(read_prices(spark, source)))
        )
    changes = _assign_price_bins(
        parse_fields(read_changes(spark, source, *ROOM_COLUMNS, "price"))
    )
    run(changes, state.apply, destination, every)
    return state.medians.read()
