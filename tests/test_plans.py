"""Tests for the physical plans that most affect performance on large tables."""

import re

import pytest

from lotline.catalog import JOBS
from lotline.plans.cleaning.cleaner import read_cleaned
from lotline.plans.updates.jobs import listings_merge
from tests.support import physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def test_cleaning_uses_one_pruned_scan_without_shuffles_or_python_udfs(spark, awkward):
    plan = physical_plan(read_cleaned(spark, awkward))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 0)
    assert not re.search("remarks|street|Python|Arrow", plan)


def test_merging_small_feed_does_not_shuffle_existing_listings(spark, awkward):
    assert count_shuffles(physical_plan(listings_merge(spark, awkward))) == 0


def test_comparable_homes_uses_one_shuffle_and_no_join(spark, awkward):
    plan = physical_plan(JOBS["comparable_homes_price"](spark, awkward))
    assert (count_shuffles(plan), plan.count("Join")) == (1, 0)


@pytest.mark.parametrize(
    "name",
    ["impute_rule_comparison", "group_median_transform", "price_by_store_distance"],
)
def test_statistics_and_search_jobs_avoid_cross_joins(
    spark, awkward, either_plan, name
):
    assert not re.search(
        "Cartesian|NestedLoop", physical_plan(JOBS[name](spark, awkward))
    )
