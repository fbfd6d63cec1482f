"""Deciding between versions of keyed rows, and finding the changes between two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, max_by, struct

from lotline.operators.lookup import Lookup


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Each key's row with the greatest ``order_by``, nulls counting as oldest.

    Every task keeps one row per key before the shuffle, so a key may have any number of rows.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    newest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_row"))
    return newest.select(*keys, "_row.*").select(*df.columns)


def touched_by(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``stored``, in which no key is common, whose key occurs in ``changes``.

    While the changed keys are few enough to broadcast, the stored table is not shuffled.
    """
    return Lookup(changes.select(*keys).distinct(), keys).attach(
        stored, "semi", skewed=False
    )


def newer_rows(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Each key's latest change if it is newer than the ``stored`` row: what to upsert.

    So reordering merges gives the same table, and repeating one gives nothing to write.
    """
    sides = [
        rows.withColumn("_is_stored", lit(rows is stored)) for rows in (stored, changes)
    ]
    winners = latest(DataFrame.unionByName(*sides), keys, [*order_by, "_is_stored"])
    return winners.filter("NOT _is_stored").drop("_is_stored")


def overlay(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with ``rows`` inserted, or put in place of those with their key.

    Both have one row per key.
    """
    replaced = Lookup(rows.select(*keys), keys)
    return replaced.attach(table, "anti", skewed=False).unionByName(rows)


def differences(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key that differs: the keys, ``difference`` and the values of ``after``.

    ``difference`` is ``insert``, ``update`` or ``delete``; a delete has null values.
    """
    values = struct(*(column for column in after.columns if column not in keys))
    old = before.select(*keys, values.alias("_old"))
    new = after.select(*keys, values.alias("_new"))
    kind = "CASE WHEN _old IS NULL THEN 'insert' WHEN _new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.join(new, list(keys), "full")
        .filter("_old IS DISTINCT FROM _new")
        .select(*keys, expr(kind).alias("difference"), "_new.*")
    )
