"""Test that approximate quantile jobs return observed values within the rank error bound."""

from collections import defaultdict

import pytest

from lotline.plans.features.scaling import robust_fit_approx
from lotline.plans.imputation.jobs import approx_median, impute_group_median_approx
from lotline.plans.market.zips import zip_price_quartiles_approx
from tests.support import assert_near_rank, query_statement_rows


@pytest.fixture(params=["awkward", "sample", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def non_null_values(rows, column) -> list[float]:
    return [row[column] for row in rows if row[column] is not None]


def assert_quartiles(row, values):
    for value, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
        assert_near_rank(value, values, quantile)


def test_global_medians(spark, source):
    rows = query_statement_rows(source, "located_listings")
    sold_rows = [row for row in rows if row["is_kept"] and row["is_sold"]]
    donors = {
        "price": non_null_values(rows, "price"),
        "acre_lot": non_null_values(sold_rows, "acre_lot"),
    }
    actual = approx_median(spark, source).collect()
    assert [(row.column_name, row.n_donors) for row in actual] == [
        (name, len(values)) for name, values in donors.items()
    ]
    for name, _, value in actual:
        assert_near_rank(value, donors[name], 0.5)


def test_imputed_group_medians(spark, source):
    rows = {
        row["listing_id"]: row
        for row in query_statement_rows(source, "parsed_listings")
    }
    prices_by_group = defaultdict(list)
    for row in rows.values():
        if None not in (row["price"], row["bed"], row["bath"]):
            prices_by_group[row["bed"], row["bath"]].append(row["price"])

    actual = impute_group_median_approx(spark, source).collect()
    missing_price_ids = [key for key, row in rows.items() if row["price"] is None]
    assert sorted(row.listing_id for row in actual) == sorted(missing_price_ids)
    imputations = {
        (rows[key]["bed"], rows[key]["bath"], *imputed) for key, *imputed in actual
    }
    assert len(imputations) == len({imputation[:2] for imputation in imputations})
    all_prices = non_null_values(rows.values(), "price")
    for bed, bath, price, price_source, n_donors in imputations:
        donors = prices_by_group.get((bed, bath), all_prices)
        assert price_source == ("global" if donors is all_prices else "group")
        assert n_donors == len(donors)
        assert_near_rank(price, donors, 0.5)


def test_scaler_quartiles(spark, source):
    cleaned = query_statement_rows(source, "clean_listings")
    actual = robust_fit_approx(spark, source).collect()
    assert len(actual) == 6
    for row in actual:
        values = non_null_values(cleaned, row.feature)
        assert row.n_values == len(values)
        assert_quartiles(row, values)
        assert row.divisor == ((row.q75 - row.q25 or 1.0) if values else None)


def test_zip_quartiles(spark, source):
    prices_by_zip = defaultdict(list)
    for row in query_statement_rows(source, "parsed_listings"):
        if None not in (row["zip_code"], row["price"]):
            prices_by_zip[row["zip_code"]].append(row["price"])
    actual = zip_price_quartiles_approx(spark, source).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (key, len(v)) for key, v in prices_by_zip.items()
    )
    for row in actual:
        assert_quartiles(row, prices_by_zip[row.zip_code])
