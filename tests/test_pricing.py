"""Test pricing jobs against NumPy references and check their accuracy on held-out listings."""

import numpy as np
import pandas as pd
import pytest

from lotline.models.least_squares import LinearModel
from lotline.plans.cleaning.locations import Locations
from lotline.plans.columns import PREDICTORS
from lotline.plans.inputs import read_inputs
from lotline.plans.market.premiums import store_premium_adjusted, store_premium_interval
from lotline.plans.pricing import linear, predictions
from lotline.plans.pricing.price_model import PriceModel
from lotline.sources.reports import read_json
from lotline.workspace import run_in_parallel
from tests import tables
from tests.support import assert_same_rows, configured, query_statement_rows


def training_arrays(
    source: str, name: str = "clean_listings"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (intercept last) and prices of complete, non-imputed-price rows."""
    rows = (
        pd.DataFrame(query_statement_rows(source, name))
        .query("not price_imputed")
        .dropna()
    )
    return (
        np.column_stack([rows[list(PREDICTORS)], np.ones(len(rows))]),
        rows.price.to_numpy(),
    )


def r_squared(design: np.ndarray, label: np.ndarray) -> float:
    residuals = label - design @ np.linalg.lstsq(design, label, rcond=None)[0]
    return 1 - residuals.var() / label.var()


@pytest.fixture(params=["awkward", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


def test_linear_model(spark, source, tmp_path):
    design, prices = training_arrays(source)
    actual = linear.price_linear_model(spark, source, str(tmp_path)).toPandas()
    assert list(actual.term) == [*PREDICTORS, "intercept"]
    expected = np.linalg.lstsq(design, np.log(prices), rcond=None)[0]
    assert list(actual.coefficient) == pytest.approx(expected, rel=1e-7)
    assert list(actual.r_squared) == pytest.approx(
        [r_squared(design, np.log(prices))] * 11
    )
    assert set(actual.n_rows) == {len(prices)}
    saved_model = LinearModel.load(spark, f"{tmp_path}/linear_model")
    assert saved_model.terms() == dict(
        zip(actual.term, actual.coefficient, strict=True)
    )


def test_ablation(spark, source):
    design, prices = training_arrays(source)
    designs = {
        name: np.delete(design, index, axis=1) for index, name in enumerate(PREDICTORS)
    }
    expected = [
        (name, float(r_squared(ablated_design, np.log(prices))), len(prices))
        for name, ablated_design in {"none": design, **designs}.items()
    ]
    assert_same_rows(linear.predictor_ablation(spark, source).collect(), expected)


def test_tuning(spark, source, tmp_path):
    train = training_arrays(source)
    validation = training_arrays(source, "clean_new_listings")
    design, label = train[0], np.log(train[1])
    coefficients, rmse = {}, {}
    for penalty in linear.PENALTIES:
        ridge_term = np.diag(len(label) * penalty * design.var(axis=0, ddof=1))
        coefficients[penalty] = np.linalg.solve(
            design.T @ design + ridge_term, design.T @ label
        )
        residuals = (
            x @ coefficients[penalty] - np.log(y) for x, y in (train, validation)
        )
        rmse[penalty] = [float(np.sqrt(np.mean(residual**2))) for residual in residuals]
    best_penalty = min(rmse, key=lambda penalty: rmse[penalty][1])
    actual = linear.price_model_tuning(spark, source, str(tmp_path)).collect()
    assert_same_rows(actual, [(p, *rmse[p], p == best_penalty) for p in rmse])
    saved_model = LinearModel.load(spark, f"{tmp_path}/linear_model")
    assert list(saved_model.terms().values()) == pytest.approx(
        coefficients[best_penalty], rel=1e-6
    )


def test_median_regression_matches_irls_reference(spark, source):
    design, prices = training_arrays(source)
    errors = np.ones(len(prices))
    for _ in range(300):
        weights = 1 / np.sqrt(np.maximum(errors, 0.01))
        coefficients = np.linalg.lstsq(
            design * weights[:, None], prices * weights, rcond=None
        )[0]
        errors = np.abs(design @ coefficients - prices)
    actual = linear.price_median_regression(spark, source).toPandas()
    actual_mae = np.abs(design @ actual.coefficient - prices).mean()
    assert list(actual.mean_abs_error) == pytest.approx([actual_mae] * 11, rel=1e-9)
    assert actual_mae <= 1.004 * errors.mean()


def test_adjusted_premium(spark, source):
    required = ["price", "state", "city", "bed", "bath"]
    homes = pd.DataFrame(query_statement_rows(source, "located_listings")).dropna(
        subset=required
    )
    homes = homes[homes.house_size > 0]
    room_dummies = pd.get_dummies(homes.groupby(["bed", "bath"]).ngroup(), dtype=float)
    values = [
        np.log(homes.price),
        np.log(homes.house_size),
        homes.is_near_store,
        room_dummies,
    ]
    columns = pd.concat(values, axis=1)
    city_ids = homes.groupby(["state", "city"]).ngroup()
    centred = (columns - columns.groupby(city_ids).transform("mean")).to_numpy()
    effects = np.linalg.lstsq(centred[:, 1:], centred[:, 0], rcond=1e-10)[0][
        :2
    ].tolist()
    expected = [(len(homes), city_ids.nunique(), *effects)]
    assert_same_rows(store_premium_adjusted(spark, source).collect(), expected)


def test_empty_input_produces_no_estimates(spark, empty):
    for job in (linear.price_linear_model, linear.price_median_regression):
        assert [row[1:] for row in job(spark, empty).collect()] == [
            (None, None, 0)
        ] * 11
    ablation_rows = linear.predictor_ablation(spark, empty).collect()
    assert [row[1:] for row in ablation_rows] == [(None, 0)] * 11
    tuning_rows = linear.price_model_tuning(spark, empty).collect()
    assert [row[1:] for row in tuning_rows] == [(None, None, False)] * 5
    assert store_premium_adjusted(spark, empty).collect() == [(0, 0, None, None)]
    for job in (predictions.price_model_holdout, predictions.store_premium_by_zip):
        assert job(spark, empty).collect() == []


def test_model_beats_constant_baseline_on_holdout(spark, sample, tmp_path):
    result = predictions.price_model_holdout(spark, sample, str(tmp_path))
    rows = result.toPandas()
    expected_splits = [
        row.values() for row in query_statement_rows(sample, "split_exact")
    ]
    assert_same_rows(rows[["listing_id", "split"]].to_numpy().tolist(), expected_splits)
    assert np.isfinite(np.log(rows.predicted_price)).all()

    test = rows.query("split == 'test' and not price_imputed")
    error = np.abs(np.log(test.predicted_price / test.price)).median()
    baseline = np.abs(
        np.log(rows.query("split == 'train'").price.median() / test.price)
    ).median()
    assert error < 0.5 * baseline
    assert read_json(spark, f"{tmp_path}/test_report") == pytest.approx(
        {"n_test": len(test), "model_error": error, "baseline_error": baseline}
    )

    saved_model = PriceModel.load(
        spark, f"{tmp_path}/price_model", Locations.read(spark, sample)
    )
    rescored = saved_model.score(read_inputs(spark, sample).listings)
    assert_same_rows(
        *(df["listing_id", "predicted_price"].collect() for df in (rescored, result))
    )


def test_holdout_prices_do_not_leak_into_model(spark, awkward, tmp_path, either_plan):
    split_rows = query_statement_rows(awkward, "split_exact")
    test_ids = {row["listing_id"] for row in split_rows if row["split"] == "test"}
    rows = tables.make_edge_case_tables()
    for listing in rows["listings"]:
        if listing["listing_id"] in test_ids:
            listing["price"] = "99000000"
    modified_source = tables.write_source(tmp_path, **rows)
    before, after = run_in_parallel(
        spark,
        lambda: predictions.price_model_holdout(spark, awkward).collect(),
        lambda: predictions.price_model_holdout(spark, modified_source).collect(),
    )
    assert all(0 < row.predicted_price < np.inf for row in after)
    assert_same_rows(
        *([(r.listing_id, r.predicted_price) for r in rs] for rs in (before, after))
    )


@pytest.mark.parametrize("donor_price", [None, "250000"])
def test_training_falls_back_to_imputed_prices(spark, tmp_path, donor_price):
    unpriced = [
        {"listing_id": key, "zip_code": 601, "house_size": 900.0} for key in range(5)
    ]
    source = tables.write_source(
        tmp_path,
        listings=[*unpriced, {"listing_id": 9, "price": donor_price}],
        zip_coords=[{"zip": 601, "lat": 18.25, "lng": -66.75}],
    )
    actual = predictions.price_model_holdout(spark, source).collect()
    expected = donor_price and pytest.approx(float(donor_price))
    assert [row.predicted_price for row in actual] == [expected] * 5


def test_suspect_prices_flags_injected_outliers(spark, tmp_path):
    outliers = dict.fromkeys(range(7, 1000, 20), 1) | {500: 20_000_000}
    listings = [
        {"listing_id": key, "zip_code": 601, "house_size": 1000.0 + key}
        for key in range(1000)
    ]
    for row in listings:
        row["price"] = str(outliers.get(row["listing_id"], 150 * row["house_size"]))
    zip_coords = [{"zip": 601, "lat": 18.25, "lng": -66.75}]
    source = tables.write_source(tmp_path, listings=listings, zip_coords=zip_coords)
    flagged = predictions.suspect_prices(spark, source, factor=1.2)[
        "listing_id", "asking_price"
    ]
    assert dict(flagged.collect()) == outliers


def test_feature_contributions_sum_to_prediction(spark, source):
    rows = predictions.price_explanations(spark, source).toPandas()
    cleaned = pd.DataFrame(query_statement_rows(source, "clean_listings"))
    assert sorted(rows.listing_id) == sorted(cleaned.listing_id)
    contribs = rows[[f"from_{name}" for name in PREDICTORS]]
    assert np.allclose(
        rows.base_price + contribs.sum(axis=1, skipna=False), rows.predicted_price
    )
    assert contribs.abs().mean().idxmax() == "from_house_size"
    not_near = rows.query("is_near_store == 0")
    assert not not_near.from_is_near_store.any() and not not_near.store_premium.any()
    price_without_store = rows.predicted_price - rows.store_premium
    assert np.allclose(
        rows.store_premium_share, rows.store_premium / price_without_store
    )

    totals = predictions.store_premium_by_zip(spark, source)[
        "zip_code", "total_premium"
    ].collect()
    near = rows.query("is_near_store == 1")
    assert dict(totals) == pytest.approx(
        near.groupby("zip_code").store_premium.sum().to_dict()
    )


def test_cross_validation_beats_constant_baseline_on_unseen_zips(
    spark, sample, tmp_path
):
    rows = predictions.price_cross_validation(spark, sample, str(tmp_path)).toPandas()
    priced = [
        row
        for row in query_statement_rows(sample, "clean_listings")
        if not row["price_imputed"]
    ]
    assert sorted(rows.listing_id) == sorted(row["listing_id"] for row in priced)
    zip_folds = rows.drop_duplicates(["zip_code", "fold"])
    assert zip_folds.zip_code.is_unique
    fold_sizes = list(zip_folds.fold.value_counts()[[1, 2, 3, 4, 5]])
    assert fold_sizes == pytest.approx(
        [len(zip_folds) / 5] * 5, abs=2 * len(zip_folds) ** 0.5
    )
    errors = np.abs(np.log(rows.predicted_price / rows.price))
    assert (
        errors.median()
        < 0.6 * np.abs(np.log(rows.price.median() / rows.price)).median()
    )
    report = spark.read.parquet(f"{tmp_path}/fold_report").orderBy("fold").toPandas()
    assert list(report.model_error) == pytest.approx(
        list(errors.groupby(rows.fold).median())
    )
    assert (report.model_error < report.baseline_error).all()


def test_validation_fold_prices_do_not_leak_into_predictions(spark, awkward, tmp_path):
    before = predictions.price_cross_validation(spark, awkward).where("fold = 2")
    prices = dict(before["listing_id", "price"].collect())
    rows = tables.make_edge_case_tables()
    for listing in rows["listings"]:
        if listing["listing_id"] in prices:
            listing["price"] = str(2 * prices[listing["listing_id"]])
    after = predictions.price_cross_validation(
        spark, tables.write_source(tmp_path, **rows)
    )
    fold_dfs = (
        df.where("fold = 2")["listing_id", "predicted_price"] for df in (before, after)
    )
    assert prices
    assert_same_rows(*(df.collect() for df in fold_dfs))


def test_single_zip_has_no_prediction_or_interval(spark, tmp_path):
    source = tables.write_source(
        tmp_path,
        listings=[
            {"listing_id": 1, "price": "9", "zip_code": 601, "house_size": 900.0}
        ],
        zip_coords=[{"zip": 601, "lat": 18.25, "lng": -66.75}],
    )
    assert predictions.price_cross_validation(spark, source).first()[3:] == (9.0, None)
    assert store_premium_interval(spark, source).collect() == [(0, 1, None, None, None)]


def test_premium_interval_matches_cluster_bootstrap(spark, source):
    homes = pd.DataFrame(query_statement_rows(source, "located_listings"))
    homes = homes.dropna(subset=["zip_code", "price"])
    rng = np.random.default_rng(0)
    n_zips = []
    medians = []
    resampled = []
    for _, group in sorted(
        homes.sort_values("price").groupby("is_near_store"), reverse=True
    ):
        zip_indices, prices = (
            group.groupby("zip_code").ngroup().to_numpy(),
            group.price.to_numpy(),
        )
        n_zips.append(n := zip_indices.max() + 1)
        medians.append(np.median(prices))
        weights = (
            np.bincount(rng.integers(n, size=n), minlength=n) for _ in range(5000)
        )
        resampled.append(
            [np.median(prices.repeat(weight[zip_indices])) for weight in weights]
        )
    bounds = np.quantile(np.divide(*resampled), [0.01, 0.04, 0.96, 0.99]) * (
        [0.998, 1.002] * 2
    )
    row = store_premium_interval(spark, source).first()
    assert row[:3] == (*n_zips, pytest.approx(medians[0] / medians[1]))
    assert (
        bounds[0] <= row.ratio_low <= bounds[1]
        and bounds[2] <= row.ratio_high <= bounds[3]
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert store_premium_interval(spark, source).first() == row
