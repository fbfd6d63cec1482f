"""Test exact and approximate quantiles against NumPy, including groups too large for one task."""

import math
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count_if, exp, isnull, randn

from lotline import settings
from lotline.operators.quantiles import (
    Count,
    OrderStatistic,
    Quantile,
    median,
    summarize,
    with_overall_group,
)
from lotline.workspace import small_table
from tests.support import assert_near_rank, assert_same_rows, configured, physical_plan

FRACTIONS = (0.0, 0.25, 0.5, 0.9, 1.0)
QUANTILES = {
    f"q{index}": Quantile("x", fraction) for index, fraction in enumerate(FRACTIONS)
}


def make_edge_case_groups() -> dict[str | None, list[float]]:
    rng = random.Random(0)
    return {
        None: [rng.gauss(0, 1) for _ in range(200)],
        "one": [7.0],
        "constant": [0.1] * 100,
        "two far apart": [-1e300] * 50 + [1e300] * 50,
        "mostly tied": [3.0] * 150 + [rng.uniform(2.999, 3.001) for _ in range(100)],
        "adjacent doubles": [1 + step * 2**-52 for step in range(300)],
        "narrow": [37 + rng.random() * 1e-6 for _ in range(300)],
        "all magnitudes": [
            rng.choice([-1, 1]) * 10.0**power for power in range(-320, 300, 3)
        ],
        "zeros": [0.0, -0.0, 5e-324, -5e-324] * 20,
    }


def make_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return small_table(spark, rows, "key string, x double").repartition(4)


def test_quantiles_match_numpy_on_edge_case_distributions(spark, either_plan):
    groups = make_edge_case_groups()
    actual = summarize(make_df(spark, groups), ["key"], **QUANTILES)
    expected = [
        (key, *np.quantile(values, FRACTIONS).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(actual.collect(), expected)


def test_order_statistics_are_exact(spark, either_plan):
    groups = make_edge_case_groups()
    offsets = (-1, 0, 1)
    aggs = {f"at{offset + 1}": OrderStatistic("x", 0.5, offset) for offset in offsets}
    for key, *actual in summarize(make_df(spark, groups), ["key"], **aggs).collect():
        by_rank = dict(enumerate(sorted(groups[key])))
        assert actual == [
            by_rank.get((len(by_rank) - 1) // 2 + offset) for offset in offsets
        ]


def test_summarize_handles_missing_values_filters_and_builtin_aggregates(
    spark, either_plan
):
    groups = {
        "gaps": [None, math.nan, math.inf] * 10,
        "some": [None, *map(float, range(1, 41))],
    }
    actual = summarize(
        make_df(spark, groups),
        ["key"],
        n_rows=Count(),
        n_finite=Count("x"),
        n_high=Count("x", where="x > 30"),
        n_null=count_if(isnull("x")),
        middle=median("x"),
        low_middle=median("x", where="x <= 4"),
        rough_middle=median("x", exact=False),
    )
    expected = [
        ("gaps", 30, 0, 0, 10, None, None, None),
        ("some", 41, 40, 10, 1, 20.5, 2.5, 20.0),
    ]
    assert_same_rows(actual.collect(), expected)


def test_empty_input_returns_one_global_row_and_no_grouped_rows(spark, either_plan):
    empty_df = make_df(spark, {})
    assert summarize(empty_df, [], n=Count("x"), middle=median("x")).collect() == [
        (0, None)
    ]
    assert summarize(empty_df, ["key"], middle=median("x")).collect() == []


@given(st.lists(st.floats(-1e12, 1e12), min_size=25, max_size=80))
def test_global_quantiles_match_numpy_on_arbitrary_values(spark, values):
    with configured(spark, {settings.GROUP_ROWS: "3"}):
        actual = summarize(make_df(spark, {"all": values}), [], **QUANTILES)
        assert_same_rows(actual.collect(), [np.quantile(values, FRACTIONS).tolist()])


def test_large_group_avoids_collect_list(spark):
    n = 2 * settings.group_rows(spark)
    actual = summarize(spark.range(n), [], middle=median("id"))
    assert "collect_list" not in physical_plan(actual)
    assert actual.first().middle == (n - 1) / 2


def test_merged_sketches_stay_within_rank_error_bound(spark):
    df = spark.range(0, 300_000, numPartitions=16).select(exp(randn(1)).alias("x"))
    fractions = (0.25, 0.5, 0.75)
    aggs = {f"q{i}": Quantile("x", q, exact=False) for i, q in enumerate(fractions)}
    all_values = df.toArrow()["x"].to_pylist()
    for value, fraction in zip(
        summarize(df, [], **aggs).first(), fractions, strict=True
    ):
        assert_near_rank(value, all_values, fraction)


def test_null_key_rows_are_counted_once_in_overall_group(spark):
    df = small_table(spark, [(1, 1), (1, 1), (1, None), (None, None)], "a int, b int")
    counts = with_overall_group(df, ["a", "b"]).groupBy("a", "b").count()
    assert_same_rows(counts.collect(), [(1, 1, 2), (None, None, 4)])
