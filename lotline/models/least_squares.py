"""Linear models. One ``Scatter`` can be reused for any number of least-squares fits and metrics."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from lotline.models.moments import Scatter
from lotline.workspace import small_table

INTERCEPT = "intercept"

# Relative singular value cutoff below which predictors are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per predictor, in the predictors' original units."""

    intercept: float
    coefficients: Mapping[str, float]

    def terms(self) -> dict[str, float]:
        """Return the coefficients followed by the intercept, keyed by name."""
        return {**self.coefficients, INTERCEPT: self.intercept}

    def prediction(self) -> Column:
        """Return the prediction expression, which requires all predictors to be non-null."""
        products = (col(name) * value for name, value in self.coefficients.items())
        return sum(products, lit(self.intercept))

    def rmse(self, scatter: Scatter, label: str) -> float | None:
        """Return the root mean squared error, or None if ``scatter`` has no rows."""
        if scatter.n_rows == 0:
            return None
        weights = {label: -1.0, **self.coefficients}
        bias = self.intercept + sum(
            scatter.mean(name) * value for name, value in weights.items()
        )
        residual_norm = np.linalg.norm(
            scatter.centred(list(weights)) @ list(weights.values())
        )
        return math.hypot(bias, residual_norm / math.sqrt(scatter.n_rows))

    def r_squared(self, scatter: Scatter, label: str) -> float | None:
        """Return the fraction of label variance explained, or None if the label is constant."""
        if not scatter.varying([label]):
            return None
        return (
            1 - scatter.n_rows * (self.rmse(scatter, label) / scatter.norm(label)) ** 2
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the terms as a Parquet table, overwriting any existing output."""
        terms_df = small_table(
            spark, self.terms().items(), "term string, coefficient double"
        )
        terms_df.coalesce(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by ``save``."""
        terms = {
            row.term: row.coefficient for row in spark.read.parquet(path).collect()
        }
        return cls(terms.pop(INTERCEPT), terms)


def fit_least_squares(
    scatter: Scatter, predictors: Sequence[str], label: str, penalty: float = 0.0
) -> LinearModel | None:
    """Fit by minimising mean squared error plus a ridge penalty; return None if there are no rows.

    ``penalty`` multiplies the sum of squared coefficients, with predictors scaled by their sample
    standard deviations. The intercept is not penalised. A constant predictor gets a coefficient
    of 0, and collinear predictors share their effect.
    """
    if scatter.n_rows == 0:
        return None
    coefficients = dict.fromkeys(predictors, 0.0)
    varying_cols = scatter.varying(predictors)
    if varying_cols:
        stddevs = np.array([scatter.norm(name) for name in varying_cols]) / math.sqrt(
            scatter.n_rows - 1
        )
        ridge_matrix = math.sqrt(scatter.n_rows * penalty) * np.eye(len(varying_cols))
        design = np.vstack([scatter.centred(varying_cols) / stddevs, ridge_matrix])
        target = np.append(scatter.centred([label]), np.zeros(len(varying_cols)))
        solution = (
            np.linalg.lstsq(design, target, rcond=COLLINEARITY_TOLERANCE)[0] / stddevs
        )
        coefficients.update(zip(varying_cols, solution.tolist(), strict=True))
    mean_effect = sum(
        scatter.mean(name) * value for name, value in coefficients.items()
    )
    return LinearModel(scatter.mean(label) - mean_effect, coefficients)
