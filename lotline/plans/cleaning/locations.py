"""ZIP code enrichment for listings: coordinates and a flag for ZIP codes with a store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.functions.columns import all_not_null
from lotline.functions.numbers import finite
from lotline.operators.lookup import KeySet, Lookup
from lotline.plans.columns import COORDINATE_COLUMNS
from lotline.sources.tables import Source, read_table
from lotline.workspace import run_in_parallel


def is_kept() -> Column:
    """Return a predicate for listings with the house size and coordinates required for training."""
    return all_not_null(("house_size", *COORDINATE_COLUMNS))


def select_coordinate_columns(zip_coords: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``zip``, ``lat`` and ``lng``, renamed to match the listings schema."""
    return zip_coords.select(
        col("zip").alias("zip_code"),
        finite("lat").alias("latitude"),
        finite("lng").alias("longitude"),
        *extra_columns,
    )


def build_coordinate_lookup(zip_coords: DataFrame) -> Lookup:
    """Build a lookup from ``zip_code`` to ``latitude`` and ``longitude``."""
    return Lookup(select_coordinate_columns(zip_coords), ["zip_code"])


def build_store_zip_set(stores: DataFrame) -> KeySet:
    """Build the set of ZIP codes that have a store."""
    return KeySet(stores, "zip", "zip_code")


def with_store_flag(
    spark: SparkSession, source: Source, listings: DataFrame
) -> DataFrame:
    """Add ``is_near_store`` using the ``stores`` table in ``source``."""
    return build_store_zip_set(read_table(spark, source, "stores")).flag(
        listings, "is_near_store"
    )


def with_coordinates(
    spark: SparkSession, source: Source, listings: DataFrame
) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the ``zip_coords`` table in ``source``."""
    return build_coordinate_lookup(read_table(spark, source, "zip_coords")).attach(
        listings
    )


@dataclass(frozen=True)
class Locations:
    """Store and coordinate lookups by ZIP code, reusable across tables and micro-batches."""

    stores: KeySet
    coordinates: Lookup

    @classmethod
    def of(cls, stores: DataFrame, zip_coords: DataFrame) -> Locations:
        """Build the lookups from the raw tables."""
        tasks = (
            lambda: build_store_zip_set(stores),
            lambda: build_coordinate_lookup(zip_coords),
        )
        return cls(*run_in_parallel(stores.sparkSession, *tasks))

    @classmethod
    def read(cls, spark: SparkSession, source: Source) -> Locations:
        """Build the lookups from the tables in ``source``."""
        return cls.of(
            read_table(spark, source, "stores"), read_table(spark, source, "zip_coords")
        )

    def attach(self, listings: DataFrame) -> DataFrame:
        """Add ``latitude``, ``longitude`` and ``is_near_store``. Null ZIP codes never match."""
        return self.stores.flag(self.coordinates.attach(listings), "is_near_store")
