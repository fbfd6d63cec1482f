"""The price model bundled with the fitted cleaner that preprocessed its training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.models.hedonic import HedonicModel
from lotline.plans.cleaning.cleaner import Cleaner, clean
from lotline.plans.cleaning.locations import Locations
from lotline.plans.columns import COORDINATE_COLUMNS, LABEL, PREDICTORS
from lotline.plans.inputs import Inputs
from lotline.sources.reports import read_json, write_json
from lotline.workspace import run_in_parallel

STORE_FLAG = "is_near_store"
_ATTRIBUTES = tuple(
    name for name in PREDICTORS if name not in (*COORDINATE_COLUMNS, STORE_FLAG)
)


def _fit_hedonic_model(df: DataFrame) -> HedonicModel | None:
    return HedonicModel.fit(df, LABEL, _ATTRIBUTES, COORDINATE_COLUMNS, STORE_FLAG)


@dataclass(frozen=True)
class PriceModel:
    """Predicts listing prices. ``hedonic`` is None if the training data had no prices."""

    cleaner: Cleaner
    hedonic: HedonicModel | None

    @classmethod
    def fit(cls, cleaner: Cleaner, cleaned: DataFrame) -> PriceModel:
        """Fit on cleaned rows with observed prices, falling back to imputed ones if none exist."""
        return cls(
            cleaner,
            _fit_hedonic_model(cleaned.filter("NOT price_imputed"))
            or _fit_hedonic_model(cleaned),
        )

    @classmethod
    def fit_all(cls, inputs: Inputs) -> tuple[PriceModel, DataFrame]:
        """Fit on all inputs as ``fit`` does, using a cleaner that leaves invalid prices null.

        Returns the model and the listings produced by that cleaner.
        """
        cleaner, cleaned = Cleaner.fit_staged(inputs, rule=None)
        return (
            cls(
                cleaner,
                _fit_hedonic_model(cleaned) or _fit_hedonic_model(clean(inputs)),
            ),
            cleaned,
        )

    def predict(self, cleaned: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to a cleaned batch or streaming DataFrame."""
        if self.hedonic is None:
            return cleaned.withColumn("predicted_price", lit(None).cast("double"))
        return self.hedonic.transform(cleaned)

    def score(self, listings: DataFrame) -> DataFrame:
        """Clean raw listings and add ``predicted_price``."""
        return self.predict(self.cleaner.transform(listings))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and the cleaner's medians, overwriting any existing output."""
        steps = [
            lambda: self.cleaner.save(spark, f"{path}/medians"),
            lambda: write_json(spark, self.hedonic is not None, f"{path}/is_trained"),
        ]
        if self.hedonic:
            steps.append(lambda: self.hedonic.save(spark, f"{path}/hedonic"))
        run_in_parallel(spark, *steps)

    @classmethod
    def load(cls, spark: SparkSession, path: str, locations: Locations) -> PriceModel:
        """Load a saved model, using the current stores and coordinates from ``locations``."""
        is_trained = read_json(spark, f"{path}/is_trained")
        cleaner, hedonic = run_in_parallel(
            spark,
            lambda: Cleaner.load(spark, f"{path}/medians", locations),
            lambda: HedonicModel.load(spark, f"{path}/hedonic") if is_trained else None,
        )
        return cls(cleaner, hedonic)
