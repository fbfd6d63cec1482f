"""Hedonic price model: a home's log price is a sum of individually interpretable effects.

    ln(price) = base + a curve per attribute + the area's price level + flag * the area's premium

Each curve is a linear spline with knots at the attribute's quantiles. It is constant beyond the
outer knots, so an outlier such as a size with an extra digit has a bounded effect on the
prediction. Areas are nested latitude/longitude grid cells. Each cell's estimate is shrunk towards
its parent's, with stronger shrinkage for cells with fewer homes.

Fitting is non-iterative: compute the quantiles, fit the curves, then fit the area effects.
Prediction uses Spark expressions and lookup joins, so it also works on streaming DataFrames.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
)

from lotline.functions.columns import quoted
from lotline.models.least_squares import fit_least_squares
from lotline.models.moments import compute_scatter
from lotline.operators.lookup import Lookup
from lotline.operators.quantiles import OrderStatistic, summarize
from lotline.operators.tuning import with_columns_evaluated_once
from lotline.sources.reports import read_json, write_json
from lotline.workspace import checkpoint

_KNOT_FRACTIONS = (0.005, 0.1, 0.35, 0.65, 0.9, 0.995)
_GRID_CELLS_PER_DEGREE = (0.25, 1.0, 4.0, 16.0)
_GRID_COLUMNS = tuple(f"square{depth}" for depth in range(len(_GRID_CELLS_PER_DEGREE)))
# Prior strengths as pseudo-counts: the parent area's weight, in number of homes.
_LEVEL_PRIOR = 5
_PREMIUM_PRIOR = 50
_CURVE_PRIOR = 5


@dataclass(frozen=True)
class Curve:
    """One attribute's effect on log price, centred to zero mean over the training rows."""

    column: str
    knots: Sequence[float]
    weights: Sequence[float] = ()
    offset: float = 0.0

    def terms(self) -> list[str]:
        """Return SQL for a null indicator and a hinge term at each knot except the last."""
        column = quoted(self.column)
        knots = [f"{knot!r}D" for knot in self.knots]
        terms = [f"if({column} IS NULL, 1D, 0D)"]
        if knots:
            value = f"least(coalesce({column}, {knots[len(knots) // 2]}), {knots[-1]})"
            terms += [f"greatest({value}, {knot})" for knot in knots[:-1]]
        return terms

    def effect(self) -> Column:
        """Return a column expression that evaluates the curve."""
        weighted_terms = zip(self.weights, self.terms(), strict=True)
        products = [
            f"{weight!r}D * {term}" for weight, term in weighted_terms if weight
        ]
        return expr(" + ".join([f"{self.offset!r}D", *products]))


@dataclass(frozen=True)
class HedonicModel:
    """A fitted hedonic model. ``areas`` maps each ``_area`` to its ``_level`` and ``_premium``."""

    base: float
    curves: Sequence[Curve]
    coordinates: Sequence[str]
    flag: str
    overall_premium: float
    areas: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        attributes: Sequence[str],
        coordinates: Sequence[str],
        flag: str,
    ) -> HedonicModel | None:
        """Fit on the rows with a positive ``label``, or return None if there are none.

        ``attributes`` may contain nulls. ``coordinates`` are latitude and longitude, and ``flag``
        is a 0/1 column whose premium is estimated by comparing homes in the same finest grid cell.
        """
        train_df = df.filter(col(label) > 0)
        quantiles = _compute_knot_quantiles(train_df, [label, *attributes])
        if not quantiles[label]:
            return None
        train_df = train_df.withColumn(
            "_target", log(_clip_label(label, quantiles[label]))
        )
        unfitted_curves = [
            Curve(name, sorted(set(quantiles[name]))) for name in attributes
        ]
        base, curves = _fit_curves(train_df, unfitted_curves)
        prediction = sum((curve.effect() for curve in curves), lit(base))
        train_df = train_df.withColumn("_excess", col("_target") - prediction)
        return cls(
            base,
            curves,
            list(coordinates),
            flag,
            *_fit_area_effects(train_df, coordinates, flag),
        )

    def effects(self, df: DataFrame) -> DataFrame:
        """Add ``log_price`` and ``effects``, a struct of each predictor's contribution to it.

        Latitude and longitude have a joint effect, so each is attributed half the area's level.
        """
        result_df = df.withColumns(
            {"_at_level": lit(0.0), "_at_premium": lit(self.overall_premium)}
        )
        overrides = {
            f"_at{name}": coalesce(name, f"_at{name}")
            for name in ("_level", "_premium")
        }
        for cell_id in _grid_cell_ids(self.coordinates):
            joined_df = self.areas.attach(result_df.withColumn("_area", cell_id))
            result_df = joined_df.withColumns(overrides).drop(
                "_area", "_level", "_premium"
            )
        effects = {
            **{curve.column: curve.effect() for curve in self.curves},
            **dict.fromkeys(self.coordinates, expr("_at_level / 2")),
            self.flag: expr(f"{quoted(self.flag)} * _at_premium"),
        }
        effects_struct = struct(
            *(effect.alias(name) for name, effect in effects.items())
        )
        log_price_sql = " + ".join(
            [f"{self.base!r}D", *(f"effects.{quoted(name)}" for name in effects)]
        )
        result_df = result_df.withColumn("effects", effects_struct).drop(*overrides)
        return result_df.withColumn("log_price", expr(log_price_sql))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price``, which is always finite and positive."""
        price = expr("exp(least(greatest(log_price, -700), 700))")
        return with_columns_evaluated_once(
            self.effects(df), predicted_price=price
        ).drop("effects", "log_price")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing output."""
        fields = {**vars(self), "curves": [asdict(curve) for curve in self.curves]}
        fields.pop("areas").table.write.parquet(f"{path}/areas", mode="overwrite")
        write_json(spark, fields, f"{path}/curves")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HedonicModel:
        """Load a model written by ``save``."""
        fields = read_json(spark, f"{path}/curves")
        fields["curves"] = [Curve(**curve) for curve in fields["curves"]]
        return cls(
            **fields, areas=Lookup(spark.read.parquet(f"{path}/areas"), ["_area"])
        )


def _compute_knot_quantiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[float]]:
    """Return each column's quantiles at the knot fractions, or an empty list if it has no values."""
    column_fractions = list(itertools.product(columns, _KNOT_FRACTIONS))
    aggregations = {
        f"knot_{index}": OrderStatistic(*pair)
        for index, pair in enumerate(column_fractions)
    }
    quantiles = {column: [] for column in columns}
    for (column, _), value in zip(
        column_fractions, summarize(df, [], **aggregations).first(), strict=True
    ):
        if value is not None:
            quantiles[column].append(value)
    return quantiles


def _clip_label(label: str, quantiles: Sequence[float]) -> Column:
    """Clip the price so that placeholder values such as $1 do not distort the fit.

    The bounds are the outermost quantiles. In case those are also placeholders, the bounds extend
    at most a factor of p90 / p10 below p10 and above p90.
    """
    lowest, p10, *_, p90, highest = quantiles
    lower_bound = max(lowest, p10 / (p90 / p10))
    upper_bound = min(highest, p90 * (p90 / p10))
    return least(greatest(label, lit(lower_bound)), lit(upper_bound))


def _fit_curves(df: DataFrame, curves: Sequence[Curve]) -> tuple[float, list[Curve]]:
    """Fit the curves jointly by ridge regression; return the mean ``_target`` and fitted curves."""
    aliases = {
        term: f"term_{i}" for i, term in enumerate(t for c in curves for t in c.terms())
    }
    design_df = df.selectExpr(
        "_target", *(f"{term} AS {name}" for term, name in aliases.items())
    )
    scatter = compute_scatter(design_df, design_df.columns)
    model = fit_least_squares(
        scatter, list(aliases.values()), "_target", _CURVE_PRIOR / scatter.n_rows
    )
    fitted_curves = []
    for curve in curves:
        weights = {
            aliases[term]: model.coefficients[aliases[term]] for term in curve.terms()
        }
        mean_effect = sum(
            weight * scatter.mean(name) for name, weight in weights.items()
        )
        fitted_curves.append(
            replace(curve, weights=list(weights.values()), offset=-mean_effect)
        )
    return scatter.mean("_target"), fitted_curves


def _grid_cell_ids(coordinates: Sequence[str]) -> list[Column]:
    """Return a row's grid cell ID at each resolution, coarsest first."""
    latitude, longitude = map(quoted, coordinates)
    return [
        expr(
            f"xxhash64({scale}D, floor({latitude} * {scale}D), floor({longitude} * {scale}D))"
        )
        for scale in _GRID_CELLS_PER_DEGREE
    ]


def _fit_area_effects(
    df: DataFrame, coordinates: Sequence[str], flag: str
) -> tuple[float, Lookup]:
    """Fit the overall premium and each area's level and premium to the ``_excess`` residuals."""
    gridded_df = df.withColumns(
        dict(zip(_GRID_COLUMNS, _grid_cell_ids(coordinates), strict=True))
    )
    sums_df = gridded_df.groupBy(*_GRID_COLUMNS).agg(
        count("*").alias("n"),
        F.sum(flag).alias("flagged"),
        F.sum("_excess").alias("excess"),
        F.sum(col(flag) * col("_excess")).alias("flagged_excess"),
    )
    # contrast / evidence is an area's difference in mean residual, flagged minus unflagged homes.
    areas_df = checkpoint(sums_df).selectExpr(
        "*",
        "flagged * (1 - flagged / n) AS evidence",
        "flagged_excess - excess * flagged / n AS contrast",
    )
    (overall_premium,) = areas_df.selectExpr(
        f"sum(contrast) / (sum(evidence) + {_PREMIUM_PRIOR})"
    ).first()
    areas_df = _with_hierarchical_means(
        areas_df, "premium", ("contrast", "evidence"), overall_premium, _PREMIUM_PRIOR
    )
    areas_df = areas_df.withColumn(
        "unflagged", expr(f"excess - flagged * {_GRID_COLUMNS[-1]}_premium")
    )
    areas_df = _with_hierarchical_means(
        areas_df, "level", ("unflagged", "n"), 0.0, _LEVEL_PRIOR
    )

    stack_args = ", ".join(
        f"{grid_col}, {grid_col}_level, {grid_col}_premium"
        for grid_col in _GRID_COLUMNS
    )
    lookup_df = areas_df.selectExpr(
        f"stack({len(_GRID_COLUMNS)}, {stack_args}) AS (_area, _level, _premium)"
    )
    return overall_premium, Lookup(lookup_df.dropDuplicates(["_area"]), ["_area"])


def _with_hierarchical_means(
    df: DataFrame,
    name: str,
    ratio_cols: tuple[str, str],
    global_mean: float,
    prior_weight: int,
) -> DataFrame:
    """Add ``<grid_col>_<name>``: each cell's ratio of two sums, shrunk towards its parent's.

    A window partition holds at most 4,096 rows: the finest cells within one coarsest cell.
    """
    parent_mean = lit(global_mean)
    for depth, grid_col in enumerate(_GRID_COLUMNS, start=1):
        total, weight = (
            F.sum(column).over(Window.partitionBy(*_GRID_COLUMNS[:depth]))
            for column in ratio_cols
        )
        df = df.withColumn(
            f"{grid_col}_{name}",
            (total + prior_weight * parent_mean) / (weight + prior_weight),
        )
        parent_mean = col(f"{grid_col}_{name}")
    return df
