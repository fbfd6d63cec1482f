"""The full cleaning pipeline, which can be fitted on one set of listings and applied to another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from lotline.operators.impute import Imputer, ImputeStrategy
from lotline.operators.tuning import repartition_small_scan
from lotline.plans.cleaning.fields import parse_fields
from lotline.plans.cleaning.locations import Locations, is_kept
from lotline.plans.columns import CLEAN_COLUMNS, KEY_COLUMNS, RAW_COLUMNS, ROOM_COLUMNS
from lotline.plans.inputs import Inputs, read_inputs, read_new_listings
from lotline.sources.tables import Source
from lotline.workspace import run_in_parallel, stage


def fit_price_imputer(
    listings: DataFrame,
    rule: ImputeStrategy = ImputeStrategy.GROUP_MEDIAN,
    *,
    exact: bool = True,
) -> Imputer:
    """Fit a price imputer on parsed listings, grouped by bed and bath counts."""
    return Imputer.fit(
        listings, "price", ROOM_COLUMNS, rule=rule, order_by=KEY_COLUMNS, exact=exact
    )


def fit_lot_imputer(located: DataFrame, *, exact: bool = True) -> Imputer:
    """Fit a median lot size imputer on sold listings that have the required fields."""
    return Imputer.fit(located.filter(_is_lot_donor()), "acre_lot", exact=exact)


def fit_price_and_lot_imputers(
    located: DataFrame,
    rule: ImputeStrategy | str | None,
    *,
    exact: bool = True,
    keys: Sequence[str] = KEY_COLUMNS,
) -> list[Imputer]:
    """Fit the price and lot size imputers in shared passes and return them in that order.

    The price imputer uses all listings, including those that cleaning drops. If ``rule`` is None,
    invalid prices stay null, which saves work when prices are not needed.
    """
    if rule is None:
        noop_price_imputer = Imputer.constant(located.sparkSession, "price", None)
        return [noop_price_imputer, fit_lot_imputer(located, exact=exact)]
    return Imputer.fit_together(
        located,
        "price",
        ROOM_COLUMNS,
        {"acre_lot": _is_lot_donor()},
        rule=rule,
        order_by=keys,
        exact=exact,
    )


def _is_lot_donor() -> Column:
    """Match sold listings that have the required fields.

    Unsold listings include vacant land, which would inflate the median lot size.
    """
    return is_kept() & (col("is_sold") == 1)


def stage_located_listings(inputs: Inputs) -> tuple[Locations, DataFrame]:
    """Return the ZIP lookups and a staged table of all parsed listings joined to them."""
    locations = Locations.of(inputs.stores, inputs.zip_coords)
    parsed = parse_fields(repartition_small_scan(inputs.listings, KEY_COLUMNS))
    return locations, stage(locations.attach(parsed), "located")


@dataclass(frozen=True)
class Cleaner:
    """Parses and geocodes raw listings, drops incomplete rows, and imputes prices and lot sizes."""

    locations: Locations
    prices: Imputer
    lots: Imputer

    @classmethod
    def fit(
        cls, inputs: Inputs, rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN
    ) -> Cleaner:
        """Fit prices on all listings, including dropped ones, and lot sizes on kept, sold ones."""
        return cls.fit_staged(inputs, rule)[0]

    @classmethod
    def fit_staged(
        cls, inputs: Inputs, rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN
    ) -> tuple[Cleaner, DataFrame]:
        """Fit and transform, staging the listings so the raw input is read only once."""
        return cls.fit_located(*stage_located_listings(inputs), rule)

    @classmethod
    def fit_located(
        cls,
        locations: Locations,
        located: DataFrame,
        rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN,
    ) -> tuple[Cleaner, DataFrame]:
        """Fit and transform like ``fit_staged``, given the output of ``stage_located_listings``."""
        cleaner = cls(locations, *fit_price_and_lot_imputers(located, rule))
        return cleaner, cleaner._keep_and_fill(located).select(
            *KEY_COLUMNS, *CLEAN_COLUMNS
        )

    def transform(self, listings: DataFrame) -> DataFrame:
        """Clean raw batch or streaming listings. Passthrough columns come first in the output."""
        passthrough_columns = [
            name for name in listings.columns if name not in RAW_COLUMNS
        ]
        located = self.locations.attach(parse_fields(listings))
        return self._keep_and_fill(located).select(*passthrough_columns, *CLEAN_COLUMNS)

    def _keep_and_fill(self, located: DataFrame) -> DataFrame:
        complete_listings = located.filter(is_kept()).withColumn(
            "price_imputed", isnull("price")
        )
        return self.lots.transform(self.prices.transform(complete_listings))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted fill values: per-group prices, the overall price and the lot size."""
        run_in_parallel(
            spark,
            lambda: self.prices.save(f"{path}/price"),
            lambda: self.lots.save(f"{path}/acre_lot"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, locations: Locations) -> Cleaner:
        """Load the imputers written by ``save``, using the current store and coordinate lookups."""
        price_imputer, lot_imputer = run_in_parallel(
            spark,
            lambda: Imputer.load(spark, f"{path}/price", "price"),
            lambda: Imputer.load(spark, f"{path}/acre_lot", "acre_lot"),
        )
        return cls(locations, price_imputer, lot_imputer)


def clean(
    inputs: Inputs, rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN
) -> DataFrame:
    """Clean the listings using imputers fitted on the same data."""
    return Cleaner.fit_staged(inputs, rule)[1]


def read_cleaned(
    spark: SparkSession,
    source: Source,
    rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN,
) -> DataFrame:
    """Read the inputs from ``source`` and return the cleaned listings."""
    return clean(read_inputs(spark, source), rule)


def fit_old_and_read_new(
    spark: SparkSession,
    source: Source,
    rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN,
) -> tuple[Cleaner, DataFrame, DataFrame]:
    """Fit on the existing listings and read the new listings from the change feed.

    Returns the cleaner, the cleaned existing listings and the raw new listings.
    """
    locations, located = stage_located_listings(read_inputs(spark, source))
    fit_result, new_listings = run_in_parallel(
        spark,
        lambda: Cleaner.fit_located(locations, located, rule),
        lambda: read_new_listings(spark, source, located),
    )
    return *fit_result, new_listings


def read_old_and_new(
    spark: SparkSession,
    source: Source,
    rule: ImputeStrategy | None = ImputeStrategy.GROUP_MEDIAN,
) -> tuple[DataFrame, DataFrame]:
    """Clean the existing listings and the feed's new listings, fitting on the existing ones."""
    cleaner, existing_listings, new_listings = fit_old_and_read_new(spark, source, rule)
    return existing_listings, cleaner.transform(new_listings)
