"""Test reports against hand-computed results for the 12 synthetic listings in ``test_cleaning``."""

import math
import statistics
from datetime import date

import pytest

from lotline.catalog import JOBS
from tests import tables
from tests.support import assert_same_rows
from tests.test_cleaning import COLUMNS, ZIP_DIRECTORY, LISTINGS

PLACES = {601: "East", 10001: " EAST ", 94110: "West", 99999: "west", None: None}
REVISIONS = [
    (1, 601, 18.0, -66.0),
    (2, 601, 18.5, None),
    (3, 99999, 1.0, 2.0),
    (4, None, 3.0, 4.0),
]
CLEAN_PRICES = dict(
    enumerate([1e5, 2e5, 1.5e5, 1.5e5, 9e5, 8e5, 6e5, 5e5, 6e5], start=1)
)

EXPECTED = {
    "run_counts": [(12, 9, 5, True, 9, 7, 2)],
    "stage_row_counts": [("loaded", 12), ("kept", 9), ("train", 7), ("test", 2)],
    "sold_count": [(12, 9)],
    "invalid_price_count": [(12, 5)],
    "listed_zips": [(601, 1), (10001, 0), (94110, 1), (99999, 0), (None, 0)],
    "dropped_listings": [
        (10, 99999, False, "unknown_zip"),
        (11, None, False, "no_zip"),
        (12, 601, True, None),
    ],
    "unmatched_zips": [(99999, False, 1, 1)],
    "store_zip_coverage": [(601, 2, 4, 3), (94110, 1, 3, 3), (None, 1, 0, 0)],
    "cleaning_loss_by_state": [
        ("east", 7, 6, 3, 1, 2e5, 6e5),
        ("west", 4, 3, 2, 1, 9e5, 7e5),
        (None, 1, 0, 0, 0, None, 16777217.0),
    ],
    "unreadable_values": [
        ("price", "call us", 1, 9),
        ("prev_sold_date", "unknown", 1, 5),
        ("prev_sold_date", "2021-02-30", 1, 6),
    ],
    "enrich_repeated_zips": [
        *((key, 1, 18.0, -66.0, 2) for key in (1, 2, 9, 12)),
        *((key, 2, 18.5, None, 2) for key in (1, 2, 9, 12)),
        (10, 3, 1.0, 2.0, 1),
        *((key, None, None, None, 0) for key in (3, 4, 5, 6, 7, 8, 11)),
    ],
    "locate_by_city": [
        *((key, 18.25, -66.75, "zip") for key in (1, 2, 9, 12)),
        *((key, 40.75, -74.0, "zip") for key in (3, 4, 8)),
        *((key, 37.75, -122.5, "zip") for key in (5, 6, 7)),
        (10, 37.75, -122.5, "city"),
        (11, None, None, "none"),
    ],
    "exact_median": [("price", 7, 6e5), ("acre_lot", 5, 0.75)],
    "price_group_stats": [
        (2.0, 1.0, 4, 2, 1.5e5, 1e5),
        (3.0, 2.0, 1, 0, 6e5, 6e5),
        (4.0, 3.0, 3, 1, 8e5, 9e5),
        (5.0, 4.0, 1, 0, 16777217.0, 16777217.0),
        (9.0, 9.0, 1, 1, None, None),
    ],
    "impute_rule_comparison": [
        *((key, 6e5, 1.5e5, 1e5) for key in (3, 4)),
        (6, 6e5, 8e5, 9e5),
        *((key, 6e5, 6e5, 6e5) for key in (7, 9)),
    ],
    "store_price_premium": [
        (1, 7, 6e5, 3.8e6 / 7, 4e5),
        (0, 5, 5e5, 18277217 / 5, 7e5),
    ],
    "store_premium_by_state": [
        ("east", 3, 1, 2e5, 5e5, 0.4),
        ("west", 1, 1, 9e5, 7e5, 9 / 7),
        (None, 0, 1, None, 16777217.0, None),
    ],
    "store_premium_like_for_like": [
        ("west", "avon", 4.0, 3.0, 1, 1, 300.0, 280.0, 300 / 280)
    ],
    "zip_market_summary": [
        (601, 18.25, -66.75, 1, 3, 2, 1, 2e5, 1200.0, 0.5),
        (10001, 40.75, -74.0, 0, 3, 1, 2, 1.5e5, 1600.0, 0.75),
        (94110, 37.75, -122.5, 1, 3, 3, 2, 8e5, 3000.0, 1.0),
    ],
    "split_by_sale_date": [
        (1, date(2020, 2, 29), "test"),
        (2, date(2019, 7, 4), "test"),
        (7, date(2001, 12, 31), "train"),
        (8, date(2010, 1, 15), "train"),
        *((key, None, "train") for key in (3, 4, 5, 6, 9)),
    ],
}


@pytest.fixture(scope="module")
def twelve(tmp_path_factory) -> str:
    listings = [
        {"listing_id": key, **dict(zip(COLUMNS, row))} for key, row in LISTINGS.items()
    ]
    return tables.write_source(
        tmp_path_factory.mktemp("twelve"),
        listings=[
            {**home, "state": PLACES[home["zip_code"]], "city": "Avon"}
            for home in listings
        ],
        stores=[{"zip": key} for key in (601, 601, 94110, None)],
        zip_coords=[
            {"zip": key, "lat": lat, "lng": lng}
            for key, (lat, lng) in ZIP_DIRECTORY.items()
        ],
        zip_revisions=[
            dict(zip(("revision_id", "zip", "lat", "lng"), row)) for row in REVISIONS
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, twelve, name):
    assert_same_rows(JOBS[name](spark, twelve).collect(), EXPECTED[name])


def test_missing_value_profile(spark, twelve):
    rows = JOBS["missing_value_profile"](spark, twelve).collect()
    assert len(rows) == 3 * 7 and all(
        row.any_missing == (row.n_missing > 0) for row in rows
    )
    assert {row[:2]: row[2:5] for row in rows if row.n_missing or row.n_unusable} == {
        ("east", "price"): (7, 1, 2),
        ("east", "bed"): (7, 2, 0),
        ("east", "acre_lot"): (7, 1, 0),
        ("east", "house_size"): (7, 1, 0),
        ("east", "prev_sold_date"): (7, 3, 0),
        ("west", "price"): (4, 1, 1),
        ("west", "acre_lot"): (4, 1, 0),
        ("west", "prev_sold_date"): (4, 0, 2),
        (None, "zip_code"): (1, 1, 0),
    }


def test_split_balance(spark, twelve):
    split_by_id = dict(JOBS["split_exact"](spark, twelve).collect())
    actual = {
        row[:2]: row[2:] for row in JOBS["split_balance"](spark, twelve).collect()
    }
    assert (
        len(actual) == 2 * 11
        and actual["train", "bed"][1] + actual["test", "bed"][1] == 7
    )
    for split, size in (("train", 7), ("test", 2)):
        prices = [
            price for key, price in CLEAN_PRICES.items() if split_by_id[key] == split
        ]
        stats = (agg(prices) for agg in (statistics.mean, min, statistics.median, max))
        assert actual[split, "price"] == pytest.approx((size, size, *stats))


def test_drift_detects_full_distribution_shift_in_either_direction(spark, tmp_path):
    listing = dict(zip(COLUMNS, ("300000", 3.0, 2.0, 0.5, 601, 1500.0, "2019-07-04")))
    shifted = listing | {
        "bed": 1.0,
        "bath": 4.0,
        "acre_lot": None,
        "prev_sold_date": None,
    }
    baseline = [listing] * 95 + [listing | {"prev_sold_date": None}] * 5
    source = tables.write_source(
        tmp_path,
        listings=[{"listing_id": key, **row} for key, row in enumerate(baseline)],
        listing_changes=[
            {"change_id": n, "listing_id": 100 + n, **shifted} for n in range(100)
        ],
        zip_coords=[{"zip": 601, "lat": 18.25, "lng": -66.75}],
    )
    drift = JOBS["new_listing_drift"](spark, source)
    actual = dict(drift["column_name", "stability_index"].collect())
    # With additive smoothing of 0.5 per bin, the two bins swap counts of 100.5 and 0.5 out of 101.
    full_shift_psi = pytest.approx(2 * 100 / 101 * math.log(201))
    unsold_psi = pytest.approx(
        95 / 101 * (math.log(95.5 / 0.5) + math.log(100.5 / 5.5))
    )
    assert actual == {
        **dict.fromkeys(["bed", "bath", "acre_lot"], full_shift_psi),
        **dict.fromkeys(["is_sold", "year_sold", "month_sold"], unsold_psi),
        **dict.fromkeys(
            ["house_size", "latitude", "longitude", "is_near_store", "price"], 0
        ),
    }
