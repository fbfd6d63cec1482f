"""Jobs that merge changes into stored tables.

The first run performs an initial load into the destination. Every run then upserts only changed
rows. Merges are idempotent: replaying merged changes, even after an interruption, writes no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from lotline.functions.numbers import finite
from lotline.operators.changes import (
    diff_tables,
    get_latest_records,
    get_rows_to_upsert,
    upsert_rows,
)
from lotline.plans.cleaning.cleaner import clean
from lotline.plans.columns import KEY_COLUMNS, RAW_COLUMNS
from lotline.plans.inputs import (
    CHANGE_COLUMNS,
    CHANGE_ORDER,
    Inputs,
    mark_removals,
    read_inputs,
)
from lotline.sources.keyed_table import DELETED, KeyedTable
from lotline.sources.tables import HOME_TYPES, Source, read_table
from lotline.workspace import run_in_parallel, new_folder, stage, write_and_reload

_REVISION_ORDER = ("released_on", "revision_id")


def as_baseline_changes(listings: DataFrame) -> DataFrame:
    """Convert listings to baseline change records that sort before any real change."""
    change_metadata = (
        "bigint(NULL) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
    )
    return listings.selectExpr("*", *change_metadata, "false AS is_removed")


def _read_valid_revisions(spark: SparkSession, source: Source) -> DataFrame:
    is_valid = isnotnull("zip") & finite("lat").isNotNull() & finite("lng").isNotNull()
    return read_table(spark, source, "zip_revisions").filter(is_valid)


def listings_merge(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored table ``listings``, and return the non-deleted listings.

    A listing's latest change, identified by ``change_id``, inserts, updates or deletes it.
    Deletes are stored as tombstones, so a late-arriving older change cannot undo them.
    """
    destination = destination or new_folder(spark, "listings_merge")
    table = KeyedTable(spark, f"{destination}/listings", KEY_COLUMNS)
    changes = mark_removals(read_table(spark, source, "listing_changes"))
    if not table.versions():
        table.replace(
            as_baseline_changes(
                read_table(spark, source, "listings", (*KEY_COLUMNS, *HOME_TYPES))
            )
        )
    applied_changes = table.read_touched(changes).filter("change_id IS NOT NULL")
    table.upsert(
        get_rows_to_upsert(applied_changes, changes, KEY_COLUMNS, CHANGE_ORDER)
    )
    return (
        table.read()
        .filter("NOT is_removed")
        .select(*KEY_COLUMNS, "change_id", *HOME_TYPES)
    )


def zip_coords_merge(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Upsert revisions into the stored table ``zip_coords``, keeping one row per ZIP.

    The latest revision with a ZIP and both coordinates is applied and recorded in ``revision_id``.
    """
    destination = destination or new_folder(spark, "zip_coords_merge")
    table = KeyedTable(spark, f"{destination}/zip_coords", ["zip"])
    revisions = _read_valid_revisions(spark, source)
    if not table.versions():
        revision_metadata = ("bigint(NULL) AS revision_id", "date(NULL) AS released_on")
        table.replace(
            read_table(spark, source, "zip_coords").selectExpr("*", *revision_metadata)
        )
    table.upsert(
        get_rows_to_upsert(
            table.read_touched(revisions), revisions, ["zip"], _REVISION_ORDER
        )
    )
    return table.read().select("zip", "lat", "lng", "revision_id")


def _apply_updates(spark: SparkSession, source: Source, inputs: Inputs) -> Inputs:
    """Return the inputs with all listing changes and ZIP revisions applied."""

    def apply_listing_changes() -> DataFrame:
        changes = read_table(
            spark, source, "listing_changes", (*CHANGE_COLUMNS, *RAW_COLUMNS)
        )
        latest_changes = get_latest_records(
            mark_removals(changes), KEY_COLUMNS, CHANGE_ORDER
        )
        merged = upsert_rows(
            as_baseline_changes(inputs.listings), latest_changes, KEY_COLUMNS
        ).filter("NOT is_removed")
        return stage(merged.select(*inputs.listings.columns), "merged")

    def apply_zip_revisions() -> DataFrame:
        latest_revisions = get_latest_records(
            _read_valid_revisions(spark, source), ["zip"], _REVISION_ORDER
        )
        return upsert_rows(
            inputs.zip_coords, latest_revisions.drop(*_REVISION_ORDER), ["zip"]
        )

    merged_listings, merged_coords = run_in_parallel(
        spark, apply_listing_changes, apply_zip_revisions
    )
    return Inputs(merged_listings, inputs.stores, merged_coords)


def clean_listings_refresh(
    spark: SparkSession, source: Source, destination: str | None = None
) -> DataFrame:
    """Refresh the stored ``clean_table`` with changes and revisions, and return the diff.

    Medians are recomputed, so a listing may be updated even if its source record is unchanged.
    The inserts, updates and deletes of the latest run are also written to ``differences``.
    """
    destination = destination or new_folder(spark, "clean_listings_refresh")
    table = KeyedTable(spark, f"{destination}/clean_table", KEY_COLUMNS)
    inputs = read_inputs(spark, source)

    def read_or_create_table() -> DataFrame:
        if not table.versions():
            table.replace(clean(inputs))
        return table.read()

    before, after = run_in_parallel(
        spark,
        read_or_create_table,
        lambda: clean(_apply_updates(spark, source, inputs)),
    )
    diff_df = write_and_reload(
        diff_tables(before, after, KEY_COLUMNS), f"{destination}/differences"
    )
    table.upsert(
        diff_df.withColumn(DELETED, expr("difference = 'delete'")).drop("difference")
    )
    return diff_df
