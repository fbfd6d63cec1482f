"""Tests that compare the regression models with single-machine reference solutions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from lotline.models.fixed_effects import fit_fixed_effects
from lotline.models.hedonic import HedonicModel
from lotline.models.least_squares import fit_least_squares
from lotline.models.median_regression import fit_median_regression
from lotline.models.moments import Moments, compute_scatter


def make_df(spark, **columns):
    return spark.createDataFrame(pd.DataFrame(columns)).repartition(3)


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    data = pd.DataFrame(
        rng.normal(size=(500, 3)) @ rng.normal(size=(3, 3)), columns=list("abc")
    )
    data = data.mask(rng.random(data.shape) < 0.2)
    # A mean this large would cause catastrophic cancellation with naive sums of squares.
    moments = Moments.of(make_df(spark, **data.assign(a=data.a + 1e8)), list("abc"))
    for a, b in itertools.combinations("abc", 2):
        scatter = moments.spread([a, b])
        assert scatter.n_rows == len(data[[a, b]].dropna())
        assert scatter.correlation(a, b) == pytest.approx(
            data[a].corr(data[b]), abs=1e-7
        )


def test_correlation_is_none_when_column_is_constant_on_complete_rows(spark):
    df = make_df(spark, a=[0.1] * 99 + [5.0], b=[*map(float, range(99)), math.nan])
    assert compute_scatter(df, ["a", "b"]).correlation("a", "b") is None


def test_constant_columns_are_detected_despite_accumulated_float_error(spark):
    df = spark.range(0, 3_000_000, numPartitions=5).selectExpr(
        "0.1D a", "1e9 / 7 b", "id = 9 c"
    )
    scatter = compute_scatter(df, df.columns)
    assert (scatter.n_rows, scatter.varying(df.columns)) == (3_000_000, ["c"])


def test_least_squares_handles_constant_and_collinear_predictors(spark):
    x = np.arange(30.0)
    df = make_df(
        spark, x=x, twice=2 * x + 1, constant=np.full(30, 0.1), y=3 * x + np.cos(x)
    )
    model = fit_least_squares(
        compute_scatter(df, df.columns), ["x", "twice", "constant"], "y"
    )
    predicted = [row[0] for row in df.orderBy("x").select(model.prediction()).collect()]
    assert model.coefficients["constant"] == 0
    assert predicted == pytest.approx(
        np.polyval(np.polyfit(x, 3 * x + np.cos(x), 1), x)
    )


def brute_force_min_error(design: np.ndarray, label: np.ndarray) -> float:
    """Return the minimum mean absolute error by exhaustive search.

    With k terms, some optimal fit interpolates k rows, so every subset of k rows is tried.
    """
    subsets = np.array(list(itertools.combinations(range(len(label)), design.shape[1])))
    coefficients = np.einsum(
        "sij,sj->si", np.linalg.pinv(design[subsets]), label[subsets]
    )
    return np.abs(coefficients @ design.T - label).mean(axis=1).min()


def median_regression_cases():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 60))
    signal = 3e5 + 5e4 * a - 2e4 * b
    noise = rng.normal(size=60) * 3e4
    return {
        "plain": (a, b, signal + noise),
        "extreme prices": (a, b, np.where(np.arange(60) < 6, 1e11, signal + noise)),
        "extreme predictors": (np.where(np.arange(60) < 2, 5e4, a), b, signal + noise),
        "mostly exact": (a, b, np.where(np.arange(60) < 10, signal + noise, signal)),
        "mostly one price": (a, b, np.where(np.arange(60) < 5, signal, 250000.0)),
        "ties": (np.sign(a), np.sign(b), np.floor(signal / 5e4)),
        "collinear": (a, 2 * a, signal + noise),
        "constant predictors": (a * 0, b * 0 + 1, signal),
        "exact": (a, b, signal),
        "one row": (a[:1], b[:1], signal[:1]),
    }


@pytest.mark.parametrize("case", median_regression_cases())
def test_median_regression_error_is_near_optimal(spark, case):
    a, b, y = median_regression_cases()[case]
    fit = fit_median_regression(
        make_df(spark, a=a, b=b, y=y).checkpoint(), ["a", "b"], "y"
    )
    design = np.column_stack([a, b, np.ones(len(y))])
    optimal_mae = brute_force_min_error(design, y) if len(y) > 3 else 0.0
    actual_mae = np.abs(design @ list(fit.model.terms().values()) - y).mean()
    assert fit.mean_abs_error == pytest.approx(actual_mae, rel=1e-9, abs=1e-6)
    assert fit.lower_bound <= optimal_mae * (1 + 1e-9) + 1e-6
    assert actual_mae <= 1.004 * optimal_mae + 1e-6


def test_median_regression_raises_when_convergence_stalls(spark, monkeypatch):
    a, _, y = median_regression_cases()["plain"]
    monkeypatch.setattr("lotline.models.median_regression._PATIENCE", 3)
    monkeypatch.setattr("lotline.models.median_regression._LENGTHS", np.zeros(1))
    with pytest.raises(ArithmeticError, match="stalled"):
        fit_median_regression(make_df(spark, a=a, y=y).checkpoint(), ["a"], "y")


def slopes_with_dummies(data: pd.DataFrame) -> list[float]:
    dummies = pd.get_dummies(data[["town", "kind"]].astype(str), dtype=float)
    design = np.column_stack([data.x, data.flag, dummies])
    return np.linalg.lstsq(design, data.y, rcond=None)[0][:2].tolist()


def fit_fixed_effects_model(spark, data: pd.DataFrame):
    return fit_fixed_effects(
        make_df(spark, **data), "y", ["x", "flag"], ["town"], ["kind"]
    )


@pytest.fixture
def towns() -> pd.DataFrame:
    """Return data with two home types per town, so factor levels form a weakly connected chain."""
    rng = np.random.default_rng(0)
    town = rng.integers(0, 12, 400)
    kind = town + rng.integers(0, 2, 400)
    x = rng.normal(size=400) + kind
    flag = rng.random(400) < town / 15
    y = 0.8 * x + 0.1 * flag + np.sin(town) + kind**2 + rng.normal(size=400)
    return pd.DataFrame({"town": town, "kind": kind, "x": x, "flag": flag * 1, "y": y})


def test_fixed_effects_match_dummy_variable_regression(spark, towns):
    fit = fit_fixed_effects_model(spark, towns)
    assert (fit.n_rows, fit.n_absorbed) == (400, 12)
    assert list(fit.slopes.values()) == pytest.approx(
        slopes_with_dummies(towns), rel=1e-9
    )


def test_crossed_factor_supports_over_a_million_levels(spark):
    base_df = spark.range(2_100_000).selectExpr(
        "id % 2 AS town", "id div 2 AS kind", "sin(id) AS x"
    )
    train_df = base_df.withColumn("y", expr("0.8 * x + town + cos(kind)"))
    fit = fit_fixed_effects(train_df, "y", ["x"], ["town"], ["kind"])
    assert fit.slopes == pytest.approx({"x": 0.8})


@pytest.mark.parametrize(
    "flag", ["town * 0", "town % 2", "kind % 2 + town % 3", "2 * x + town"]
)
def test_slopes_are_none_when_predictors_are_collinear_with_fixed_effects(
    spark, towns, flag
):
    assert (
        fit_fixed_effects_model(spark, towns.assign(flag=towns.eval(flag))).slopes
        is None
    )


def test_hedonic_model_recovers_local_price_levels_and_premiums(spark, tmp_path):
    rng = np.random.default_rng(0)
    size = rng.uniform(800, 3000, 6000)
    west = rng.random(6000) < 0.5
    flag = rng.random(6000) < 0.3
    price = (
        100 * size * np.exp(west * (0.7 + 0.3 * flag) + rng.normal(size=6000) * 0.05)
    )
    train_df = make_df(
        spark,
        size=size,
        lat=np.full(6000, 40.0),
        lng=-75.0 - 45 * west,
        flag=flag * 1,
        price=price,
    )
    HedonicModel.fit(train_df, "price", ["size"], ["lat", "lng"], "flag").save(
        spark, str(tmp_path)
    )
    model = HedonicModel.load(spark, str(tmp_path))

    inliers = [(2000.0, 40.0, lng, flag) for lng in (-75.0, -120.0) for flag in (0, 1)]
    outliers = [(None, 0.0, 0.0, 1), (1e300, 40.0, -75.0, 0), (-5.0, 40.0, -75.0, 0)]
    test_df = spark.createDataFrame(
        inliers + outliers, "size double, lat double, lng double, flag int"
    )
    predicted = [row.predicted_price for row in model.transform(test_df).collect()]
    assert predicted[:4] == pytest.approx(2e5 * np.exp([0, 0, 0.7, 1.0]), rel=0.02)
    assert all(price.min() < value < price.max() for value in predicted[4:])
