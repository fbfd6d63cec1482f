"""Test cleaning and imputation on twelve synthetic listings with hand-computed expected results."""

import math
import statistics

import pytest

from lotline.operators.impute import Imputer, ImputeStrategy
from lotline.plans.cleaning.cleaner import Cleaner
from lotline.plans.imputation.rules import impute_rule_backtest
from lotline.plans.inputs import read_inputs
from lotline.workspace import small_table
from tests import tables
from tests.support import assert_same_rows, query_statement_rows

COLUMNS = (
    "price",
    "bed",
    "bath",
    "acre_lot",
    "zip_code",
    "house_size",
    "prev_sold_date",
)
LISTINGS = {
    1: ("$100,000", 2, 1, 0.25, 601, 1000, "2020-02-29"),
    2: ("200000", 2, 1, 0.5, 601, 1200, "2019-07-04"),
    3: (None, 2, 1, None, 10001, 1400, None),
    4: ("0", 2, 1, 9.0, 10001, 1600, None),
    5: ("900000", 4, 3, 1.0, 94110, 3000, "unknown"),
    6: ("-5", 4, 3, math.nan, 94110, 2800, "2021-02-30"),
    7: (None, 9, 9, 2.0, 94110, 5000, "2001-12-31"),
    8: ("500000", None, 2, 0.75, 10001, 1800, "2010-01-15"),
    9: ("call us", None, 2, 7.0, 601, 2000, None),
    10: ("700000", 4, 3, 50.0, 99999, 2500, "2015-05-05"),
    11: ("16777217", 5, 4, 60.0, None, 4000, "2016-06-06"),
    12: ("600000", 3, 2, 70.0, 601, None, "2017-08-08"),
}
ZIP_DIRECTORY = {601: (18.25, -66.75), 10001: (40.75, -74.0), 94110: (37.75, -122.5)}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    source = tables.write_source(
        tmp_path_factory.mktemp("twelve"),
        listings=[
            {"listing_id": listing_id, **dict(zip(COLUMNS, values, strict=True))}
            for listing_id, values in LISTINGS.items()
        ],
        stores=[{"zip": zip_code} for zip_code in (601, 601, 94110, None)],
        zip_coords=[
            {"zip": zip_code, "lat": lat, "lng": lng}
            for zip_code, (lat, lng) in ZIP_DIRECTORY.items()
        ],
    )
    return read_inputs(spark, source)


def columns_by_id(df) -> dict[str, list]:
    return df.orderBy("listing_id").toArrow().to_pydict()


def test_derives_flags_parses_dates_and_imputes_lot_size(inputs):
    cleaned = columns_by_id(Cleaner.fit(inputs).transform(inputs.listings))
    assert cleaned["listing_id"] == list(range(1, 10))
    assert cleaned["is_near_store"] == [1, 1, 0, 0, 1, 1, 1, 0, 1]
    assert cleaned["is_sold"] == [1, 1, 0, 0, 1, 1, 1, 1, 0]
    assert cleaned["year_sold"] == [2020, 2019, 0, 0, 0, 0, 2001, 2010, 0]
    assert cleaned["month_sold"] == [2, 7, 0, 0, 0, 0, 12, 1, 0]
    assert cleaned["acre_lot"] == [0.25, 0.5, 0.75, 9.0, 1.0, 0.75, 2.0, 0.75, 7.0]
    assert cleaned["bed"][7:] == [None, None]


@pytest.mark.parametrize(
    ("rule", "thousands"),
    [
        (ImputeStrategy.GROUP_MEDIAN, [100, 200, 150, 150, 900, 800, 600, 500, 600]),
        (ImputeStrategy.GLOBAL_MEDIAN, [100, 200, 600, 600, 900, 600, 600, 500, 600]),
        (ImputeStrategy.GROUP_FIRST, [100, 200, 100, 100, 900, 900, 600, 500, 600]),
        (None, [100, 200, None, None, 900, None, None, 500, None]),
    ],
)
def test_price_imputation_before_and_after_save_load(
    spark, inputs, tmp_path, rule, thousands
):
    fitted = Cleaner.fit(inputs, rule)
    fitted.save(spark, str(tmp_path))
    loaded = Cleaner.load(spark, str(tmp_path), fitted.locations)
    cleaned = columns_by_id(fitted.transform(inputs.listings))
    assert cleaned["price"] == [price and 1000.0 * price for price in thousands]
    assert columns_by_id(loaded.transform(inputs.listings)) == cleaned


def test_imputes_fractional_median_in_integer_column(spark):
    df = small_table(spark, [[2], [3], [None]], "rooms int")
    imputed_df = Imputer.fit(df, "rooms").transform(df)
    assert_same_rows(
        imputed_df.collect(),
        [(2.0, "own", None), (3.0, "own", None), (2.5, "global", 2)],
    )


def test_missing_values_are_not_imputed_without_donors(spark):
    df = small_table(spark, [(1, None), (1, math.nan)], "kind int, x double")
    imputed_df = Imputer.fit(df, "x", ["kind"]).transform(df)
    assert imputed_df.collect() == [(1, None, "none", 0)] * 2


def test_group_first_strategy_requires_order_by(spark):
    with pytest.raises(ValueError, match="order_by"):
        Imputer.fit(spark.range(1), "id", ["id"], rule=ImputeStrategy.GROUP_FIRST)


def backtest_by_brute_force(donors: list[dict]) -> list[tuple]:
    errors = {strategy.value: [] for strategy in ImputeStrategy}
    donors = sorted(donors, key=lambda row: row["listing_id"])
    for row in donors if len(donors) > 1 else []:
        others = [other for other in donors if other is not row]
        group_key = (row["bed"], row["bath"])
        group_prices = [
            o["price"]
            for o in others
            if (o["bed"], o["bath"]) == group_key and None not in group_key
        ]
        global_median = statistics.median(other["price"] for other in others)
        errors["global_median"].append(abs(global_median - row["price"]))
        errors["group_median"].append(
            abs(statistics.median(group_prices or [global_median]) - row["price"])
        )
        errors["group_first"].append(
            abs((group_prices or [global_median])[0] - row["price"])
        )
    return [
        (
            strategy,
            len(e),
            statistics.fmean(e) if e else None,
            statistics.median(e) if e else None,
        )
        for strategy, e in errors.items()
    ]


def test_backtest_matches_brute_force_leave_one_out(spark, awkward, either_plan):
    expected = backtest_by_brute_force(query_statement_rows(awkward, "price_donors"))
    assert_same_rows(impute_rule_backtest(spark, awkward).collect(), expected)


@pytest.mark.parametrize("prices", [[], [5], [5, 8], [5, 8, 20], [5, 5, 5, 9, 30]])
def test_backtest_handles_empty_and_small_groups(spark, tmp_path, prices):
    listings = [
        {"listing_id": -i, "bed": 1.0, "bath": 1.0, "price": str(price)}
        for i, price in enumerate(prices)
    ]
    source = tables.write_source(tmp_path, listings=listings)
    expected = backtest_by_brute_force(query_statement_rows(source, "price_donors"))
    assert_same_rows(impute_rule_backtest(spark, source).collect(), expected)
