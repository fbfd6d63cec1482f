"""Test that splits are complete, correctly sized, balanced across groups and deterministic."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from lotline import settings
from lotline.operators.split import (
    TEST,
    filter_split,
    split_exact,
    split_latest,
    split_weighted,
)
from lotline.plans.features import splits
from tests.support import configured, physical_plan


def held_out(df) -> set[int]:
    return {row.id for row in filter_split(df, TEST).collect()}


@pytest.mark.parametrize("n", [0, 1, 5, 6, 15, 1001])
def test_exact_split_holds_out_20_percent_rounded_up(spark, n):
    split_df = split_exact(spark.range(n), ["id"])
    assert (split_df.count(), len(held_out(split_df))) == (n, -(-n // 5))


def test_exact_split_size_avoids_float_rounding_error(spark):
    assert len(held_out(split_exact(spark.range(100), ["id"], 0.07))) == 7


def test_extra_counting_passes_select_same_rows(spark):
    df = spark.range(50_000)
    expected = held_out(split_exact(df, ["id"]))
    with configured(spark, {settings.GROUP_ROWS: "1"}):
        assert held_out(split_exact(df, ["id"])) == expected


def test_exact_split_supports_composite_keys_with_nulls(spark):
    df = spark.range(103).selectExpr(
        "id", "string(id DIV 10) AS file", "nullif(id % 10, 0) AS n"
    )
    assert len(held_out(split_exact(df, ["file", "n"]))) == 21


def test_exact_split_rejects_duplicate_keys_at_boundary(spark, either_plan):
    with pytest.raises(ValueError, match="unique keys"):
        split_exact(spark.range(100).selectExpr("1 AS id"), ["id"])


@pytest.mark.parametrize("split", [split_exact, split_weighted])
def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, split):
    df = spark.range(-(2**63), -(2**63) + 2000)
    test_ids = held_out(split(df, ["id"]))
    assert held_out(split(df.orderBy(desc("id")).repartition(7), ["id"])) == test_ids
    assert len(held_out(split(df, ["id"], seed=43)) & test_ids) < len(test_ids) / 3


@pytest.mark.parametrize("split", [split_exact, split_weighted])
def test_split_does_not_shuffle(spark, split):
    assert "Exchange" not in physical_plan(split(spark.range(1000), ["id"]))


@pytest.mark.parametrize("fraction", [0, 1, -0.1])
def test_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_weighted(spark.range(10), ["id"], fraction)


def test_weighted_split_is_stable_when_rows_are_added(spark):
    before, after = (
        held_out(split_weighted(spark.range(n), ["id"])) for n in (1000, 3000)
    )
    assert before == {key for key in after if key < 1000}


@pytest.mark.parametrize("job", [splits.split_exact, splits.split_weighted])
def test_split_is_balanced_across_listing_groups(spark, sample, job):
    df = job(spark, sample).join(
        spark.read.parquet(f"{sample}/listings.parquet"), "listing_id"
    )
    for expr in (
        "0",
        "ntile(10) OVER (ORDER BY listing_id)",
        "listing_id % 10",
        "bed",
        "zip_code",
    ):
        groups = df.withColumn("kind", F.expr(expr)).groupBy("kind")
        for _, n, n_test in groups.agg(
            count("*"), F.expr("count_if(split = 'test')")
        ).collect():
            assert n < 100 or abs(n_test - n / 5) <= 2 * math.sqrt(n)


@pytest.mark.parametrize("n_dated", [0, 20, 21, 22, 101])
def test_latest_split_breaks_date_ties_by_key(spark, either_plan, n_dated):
    date_expr = (
        f"if(id < {n_dated}, date_add(DATE '2020-01-01', int(id = 0)), NULL) AS sold"
    )
    rows = split_latest(
        spark.range(101).selectExpr("id", date_expr), "sold", "id"
    ).collect()
    latest_first = [0, *range(n_dated - 1, 0, -1)][:n_dated]
    assert {row.id for row in rows if row.split == "test"} == set(latest_first[:21])
