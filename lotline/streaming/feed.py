"""Stream the change feed to maintain current listing state and daily data quality metrics."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.cleaning.locations import Locations, is_kept
from lotline.plans.columns import KEY_COLUMNS
from lotline.plans.inputs import CHANGE_COLUMNS, CHANGE_ORDER, mark_removals
from lotline.sources.keyed_table import KeyedTable
from lotline.sources.tables import Source
from lotline.streaming.runner import read_state_table, read_stream, run
from lotline.workspace import new_folder, stage

_COUNT_CONDITIONS = {
    "n_changes": "true",
    "n_removed": "is_removed",
    "n_sold": "NOT is_removed AND is_sold = 1",
    "n_near_store": "NOT is_removed AND is_near_store = 1",
    "n_invalid_price": "NOT is_removed AND price IS NULL",
    "n_kept": "NOT is_removed AND is_kept",
}
_DAILY_COUNTS_SCHEMA = ", ".join(
    ["change_day date", *(f"{name} bigint" for name in _COUNT_CONDITIONS)]
)


def read_changes(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the change feed as a stream with ``is_removed`` and the given home attributes."""
    return mark_removals(
        read_stream(spark, source, "listing_changes", (*CHANGE_COLUMNS, *columns))
    )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``change_id``, no matter how often or how late they are redelivered.

    Streaming ``dropDuplicates`` has no map-side combine, so all duplicates of a hot key would be
    shuffled to one task. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            _, first_indices = np.unique(
                batch.column("change_id").to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        ["change_id"]
    )


def stream_listings_upsert(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Upsert each changed listing's latest price and ZIP code into ``current_listings``.

    Removed listings are soft-deleted so that an older, late-arriving change cannot restore them.
    """
    destination = destination or new_folder(spark, "stream_listings_upsert")
    changes = deduplicate_changes(
        parse_fields(read_changes(spark, source, "price", "zip_code"))
    )
    latest = F.max(struct(*CHANGE_ORDER, "is_removed", "price", "zip_code"))
    listings = changes.groupBy(*KEY_COLUMNS).agg(
        latest.alias("newest"), count("*").alias("n_changes")
    )
    updates = listings.selectExpr(
        *KEY_COLUMNS,
        "newest.change_id",
        "newest.is_removed",
        "if(newest.is_removed, NULL, newest.price) AS price",
        "if(newest.is_removed, NULL, newest.zip_code) AS zip_code",
        "n_changes",
    )
    table = KeyedTable(spark, f"{destination}/current_listings", KEY_COLUMNS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            batch_df.write.format("noop").mode("overwrite").save()

    run(updates, upsert_batch, destination, every)
    return read_state_table(table, updates.schema.toDDL())


def stream_daily_counts(
    spark: SparkSession,
    source: Source,
    destination: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain change counts per UTC day in ``daily_counts``.

    Counts all changes and those that are removed, sold, near a store, missing a valid price, or
    have all required fields.
    """
    destination = destination or new_folder(spark, "stream_daily_counts")
    changes = read_changes(
        spark, source, "price", "zip_code", "house_size", "prev_sold_date"
    )
    locations = Locations.read(spark, source)
    table = KeyedTable(spark, f"{destination}/daily_counts", ["change_day"])

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        enriched = locations.attach(stage(batch_df, "changes")).withColumn(
            "is_kept", is_kept()
        )
        indicators = (
            f"bigint({condition}) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        )
        increments = enriched.selectExpr("date(changed_at) AS change_day", *indicators)
        combined = increments.unionByName(
            read_state_table(table, _DAILY_COUNTS_SCHEMA, up_to=batch_id - 1)
        )
        totals = combined.groupBy("change_day").agg(
            *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
        )
        table.replace(totals, batch_id, n_parts=1)

    run(deduplicate_changes(parse_fields(changes)), update_counts, destination, every)
    return read_state_table(table, _DAILY_COUNTS_SCHEMA)
