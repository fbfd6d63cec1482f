"""Readers for the input tables shared by most jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotline.errors import InputError
from lotline.operators.changes import get_latest_records, filter_by_changed_keys
from lotline.plans.columns import KEY_COLUMNS, RAW_COLUMNS
from lotline.sources.tables import Source, read_table
from lotline.workspace import run_in_parallel

# Only a listing's latest change by these columns applies, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")
CHANGE_COLUMNS = ("change_id", "listing_id", "change_type", "changed_at")


@dataclass(frozen=True)
class Inputs:
    """The three raw tables used to build a training set."""

    listings: DataFrame
    stores: DataFrame
    zip_coords: DataFrame


def read_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Read the three input tables, or raise a single ``InputError`` listing all their errors."""

    def try_read(
        name: str, columns: Sequence[str] | None = None
    ) -> DataFrame | InputError:
        try:
            return read_table(spark, source, name, columns)
        except InputError as error:
            return error

    results = run_in_parallel(
        spark,
        lambda: try_read("listings", (*KEY_COLUMNS, *RAW_COLUMNS)),
        lambda: try_read("stores"),
        lambda: try_read("zip_coords"),
    )
    errors = [str(result) for result in results if isinstance(result, InputError)]
    if errors:
        raise InputError(" ".join(errors))
    return Inputs(*results)


def mark_removals(changes: DataFrame) -> DataFrame:
    """Replace ``change_type`` with ``is_removed``. Any type other than ``remove`` is an upsert."""
    return changes.selectExpr(
        "* EXCEPT (change_type)", "change_type <=> 'remove' AS is_removed"
    )


def read_new_listings(
    spark: SparkSession, source: Source, listings: DataFrame
) -> DataFrame:
    """Return the latest state of active listings in the change feed but not in ``listings``."""
    changes = read_table(
        spark, source, "listing_changes", (*CHANGE_COLUMNS, *RAW_COLUMNS)
    )
    current = get_latest_records(
        mark_removals(changes), KEY_COLUMNS, CHANGE_ORDER
    ).filter("NOT is_removed")
    existing_keys = filter_by_changed_keys(
        listings.select(*KEY_COLUMNS), changes, KEY_COLUMNS
    )
    return current.join(existing_keys, list(KEY_COLUMNS), "anti").select(
        *KEY_COLUMNS, *RAW_COLUMNS
    )
