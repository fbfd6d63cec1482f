"""Tests for stored tables: idempotent merges, out-of-order merges, and failed writes."""

from pathlib import Path

import pytest

from lotline.plans.updates import jobs
from lotline.sources.keyed_table import DELETED, KeyedTable
from lotline.workspace import small_table
from tests import tables
from tests.support import assert_matches_statement, query_statement_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, f"{tmp_path}/table", ["key"], compact_after=2)


def make_changes_df(spark, changes: dict):
    """Build a DataFrame of rows to upsert; a value of None marks its key for deletion."""
    rows = [(key, value, value is None) for key, value in changes.items()]
    return small_table(spark, rows, f"key int, value string, {DELETED} boolean")


def test_upserts_and_deletes_survive_compaction(spark, table, either_plan):
    expected = {}
    batches = [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {1: None, 9: None},
        {3: None},
        {1: "c"},
        {},
    ]
    for changes in batches:
        table.upsert(make_changes_df(spark, changes))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(table.read().collect()) == sorted(expected.items())
        matched_rows = table.read_touched(
            make_changes_df(spark, {1: "", 3: ""})
        ).collect()
        assert sorted(matched_rows) == [
            (key, expected[key]) for key in (1, 3) if key in expected
        ]
    versions = table.versions()
    assert [version.is_full for version in versions] == [True, False, False] * 2
    assert table.superseded() == [version.path for version in versions[:3]]
    assert dict(table.read(up_to=1).collect()) == {1: "a", 2: "b", 3: "b"}


def test_small_batch_reads_and_compacts_only_affected_partition(
    spark, table, large_data_plans
):
    expected = dict.fromkeys(range(400), "old")
    table.upsert(make_changes_df(spark, expected))
    for value in ("a", "b", "c", None):
        table.upsert(make_changes_df(spark, {7: value}))
    row_counts = [
        spark.read.parquet(version.path).count() for version in table.versions()
    ]
    assert row_counts[:3] + row_counts[4:] == [400, 1, 1, 1] and 1 < row_counts[3] < 40
    files = table.read_touched(make_changes_df(spark, {7: ""})).inputFiles()
    assert len({Path(file).parent.name for file in files}) == 1
    assert dict(table.read().collect()) == {key: "old" for key in expected if key != 7}


def test_write_skips_duplicate_or_stale_version(spark, table):
    assert table.upsert(make_changes_df(spark, {1: "first"}), 4)
    assert not table.upsert(make_changes_df(spark, {1: "again"}), 4)
    assert not table.replace(make_changes_df(spark, {1: "older"}), 3)
    assert table.read().collect() == [(1, "first")]


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_changes_df(spark, {1: "old"}))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id < 3, 'x', raise_error('stop'))"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("key", "value"))
    assert table.read().collect() == [(1, "old")]
    table.upsert(make_changes_df(spark, {1: "new"}))
    assert table.read().collect() == [(1, "new")]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (jobs.listings_merge, "listing_changes"),
        (jobs.zip_coords_merge, "zip_revisions"),
    ],
)
def test_incremental_merge_with_replay_matches_single_merge(
    spark, awkward, tmp_path, job, feed
):
    table_rows = tables.make_edge_case_tables()
    for index, batch in enumerate(
        [table_rows[feed][::2], table_rows[feed][1::2], table_rows[feed][::2]]
    ):
        source = tables.write_source(
            tmp_path / f"part{index}", **table_rows | {feed: batch}
        )
        merged_df = job(spark, source, f"{tmp_path}/stored")
    assert_matches_statement(merged_df, awkward, job.__name__)
    *_, second_merge_dir, replay_dir = sorted(tmp_path.glob("stored/*/*"))
    assert list(second_merge_dir.rglob("*.parquet")) and not list(
        replay_dir.rglob("*.parquet")
    )


def test_incremental_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    merged_tables = {
        name: query_statement_rows(awkward, f"{name}_merge")
        for name in ("listings", "zip_coords")
    }
    rebuild_source = tables.write_source(
        tmp_path / "merged", **tables.make_edge_case_tables() | merged_tables
    )
    clean_table = KeyedTable(spark, f"{tmp_path}/clean_table", ["listing_id"])

    assert jobs.clean_listings_refresh(spark, awkward, str(tmp_path)).count() > 0
    assert_matches_statement(clean_table.read(), rebuild_source, "clean_listings")
    assert jobs.clean_listings_refresh(spark, awkward, str(tmp_path)).count() == 0
    assert_matches_statement(clean_table.read(), rebuild_source, "clean_listings")
