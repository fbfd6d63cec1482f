"""Scalers for named columns, as ``pyspark.ml`` stages that a ``Pipeline`` can fit and save.

MLlib's scalers operate on vectors, where one missing value invalidates a standard deviation, and
its robust scaler neither interpolates quartiles nor handles a zero range. These scalers ignore
missing values when fitting, preserve them when scaling, and leave other columns unchanged.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stddev_samp, when

from lotline.functions.columns import quoted
from lotline.functions.numbers import finite
from lotline.operators.quantiles import Count, Quantile, summarize
from lotline.workspace import small_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Squaring risks overflow above this magnitude and underflow below its inverse, so the standard
# deviation is recomputed after dividing the column by its largest absolute value.
_MAX_SAFE_TO_SQUARE = 1e100


class _ColumnScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for models that scale each column using its fitted statistics."""

    statistics = Param(
        Params._dummy(), "statistics", "one dictionary per scaled column"
    )
    _SCHEMA: str

    def __init__(self, statistics: Sequence[dict] = ()):
        super().__init__()
        self._set(statistics=list(statistics))

    def _scaled(self, value: Column, stats: dict) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                stats["feature"]: self._scaled(finite(stats["feature"]), stats)
                for stats in self.getOrDefault(self.statistics)
            }
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per scaled column."""
        rows = [list(stats.values()) for stats in self.getOrDefault(self.statistics)]
        return small_table(spark, rows, self._SCHEMA)


class RobustColumnScalerModel(_ColumnScalerModel):
    """Scales to ``(x - median) / interquartile range``, treating a zero range as 1."""

    _SCHEMA = "feature string, n_values bigint, q25 double, q50 double, q75 double, divisor double"

    def _scaled(self, value: Column, stats: dict) -> Column:
        if stats["n_values"] == 0:
            return lit(None).cast("double")
        return (value - stats["q50"]) / stats["divisor"]


class StandardColumnScalerModel(_ColumnScalerModel):
    """Divides by the sample standard deviation, without centring; a zero deviation gives 0."""

    _SCHEMA = "feature string, n_values bigint, deviation double"

    def _scaled(self, value: Column, stats: dict) -> Column:
        if stats["deviation"] == 0:
            return when(value.isNotNull(), 0.0)
        return value / stats["deviation"]


class RobustColumnScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes each column's quartiles: interpolated if ``exact``, else from one-pass sketches."""

    exact = Param(Params._dummy(), "exact", "exact quartiles", TypeConverters.toBoolean)

    def __init__(self, columns: Sequence[str] = (), *, exact: bool = True):
        super().__init__()
        self._set(inputCols=list(columns), exact=exact)

    def _fit(self, dataset: DataFrame) -> RobustColumnScalerModel:
        columns = self.getInputCols()
        exact = self.getOrDefault(self.exact)
        aggregations = {f"{column}_n": Count(column) for column in columns} | {
            f"{column}_{name}": Quantile(column, fraction, exact=exact)
            for column in columns
            for name, fraction in QUARTILES.items()
        }
        summary_row = summarize(dataset, [], **aggregations).first()
        statistics = []
        for column in columns:
            n_values = summary_row[f"{column}_n"]
            quartiles = {name: summary_row[f"{column}_{name}"] for name in QUARTILES}
            divisor = (quartiles["q75"] - quartiles["q25"] or 1.0) if n_values else None
            statistics.append(
                {
                    "feature": column,
                    "n_values": n_values,
                    **quartiles,
                    "divisor": divisor,
                }
            )
        return RobustColumnScalerModel(statistics)


class StandardColumnScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes each column's sample standard deviation; 0 for constant columns or if undefined."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))

    def _fit(self, dataset: DataFrame) -> StandardColumnScalerModel:
        columns = self.getInputCols()
        values = dataset.withColumns({column: finite(column) for column in columns})
        stats_exprs = (
            f"struct(count({name}), min({name}), max({name}), stddev_samp({name}))"
            for name in map(quoted, columns)
        )
        statistics = []
        for column, stats in zip(
            columns, values.selectExpr(*stats_exprs).first(), strict=True
        ):
            n_values, min_value, max_value, stddev = stats
            if min_value == max_value:
                # Rounding when merging partial aggregates gives a constant column a tiny stddev.
                stddev = 0.0
            elif (
                not 1 / _MAX_SAFE_TO_SQUARE
                < (max_abs := max(-min_value, max_value))
                < _MAX_SAFE_TO_SQUARE
            ):
                (scaled_stddev,) = values.select(
                    stddev_samp(col(quoted(column)) / max_abs)
                ).first()
                stddev = min(scaled_stddev * max_abs, sys.float_info.max)
            statistics.append(
                {"feature": column, "n_values": n_values, "deviation": stddev}
            )
        return StandardColumnScalerModel(statistics)
