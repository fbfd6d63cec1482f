"""Test that streaming output is independent of input order, batching, restarts and replays."""

import math
import statistics
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lotline import settings
from lotline.sources.keyed_table import KeyedTable
from lotline.streaming.feed import stream_daily_counts, stream_listings_upsert
from lotline.streaming.ingest import stream_csv_ingest
from lotline.streaming.medians import stream_group_medians
from lotline.streaming.scoring import stream_prepare_listings, stream_price_scoring
from tests import tables
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    configured,
    query_statement_rows,
)


def delete_last_commit(destination: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash just after writing a batch's output."""
    commits_dir = destination / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(spark, job, root: Path, feed: str = "listing_changes"):
    """Run a job on the edge-case tables in four micro-batches, replaying the second on restart."""
    rows = tables.make_edge_case_tables()
    source = root / "source"
    destination = root / "out"
    with configured(spark, {settings.BATCH_BYTES: "1"}):
        for offset in (3, 1):
            tables.add_part(source, feed, rows[feed][offset::4])
        job(spark, tables.write_source(source, **rows), str(destination))
        delete_last_commit(destination)
        for offset in (0, 2):
            tables.add_part(source, feed, rows[feed][offset::4])
        # Restart with no listings to verify that the state fitted in the first run is reused.
        return job(
            spark,
            tables.write_source(source, **rows | {"listings": []}),
            str(destination),
        )


def assert_medians_are_current(actual, source: str, root: Path) -> None:
    merged = tables.write_source(
        root / "merged", listings=query_statement_rows(source, "listings_merge")
    )
    expected = {
        (row["bed"], row["bath"]): (
            row["n_listings"] - row["n_invalid"],
            pytest.approx(row["median_price"], rel=0.0051),
        )
        for row in query_statement_rows(merged, "price_group_stats")
        if row["median_price"]
    }
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


@pytest.mark.parametrize("job", [stream_daily_counts, stream_listings_upsert])
def test_aggregates_resume_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, job
):
    assert_matches_statement(
        run_with_restart(spark, job, tmp_path), awkward, job.__name__
    )
    assert len(list((tmp_path / "out" / "checkpoint" / "commits").glob("[0-9]"))) == 4


def test_prepared_rows_are_appended_once_to_split_partitions(spark, awkward, tmp_path):
    result = run_with_restart(spark, stream_prepare_listings, tmp_path)
    assert_matches_statement(result, awkward, "stream_prepare_listings")
    partitions = {path.name for path in (tmp_path / "out" / "prepared").glob("split=*")}
    assert partitions == {"split=train", "split=test"}


def test_csv_ingest_loads_quarantines_and_logs_exactly_once(spark, awkward, tmp_path):
    log = run_with_restart(spark, stream_csv_ingest, tmp_path, "listing_files")
    assert_matches_statement(log, awkward, "stream_csv_ingest")
    for table, name in (("records", "csv_scan"), ("quarantine", "csv_quarantine")):
        stored_df = spark.read.parquet(f"{tmp_path}/out/{table}").drop(
            "batch", "line_number"
        )
        assert_matches_statement(stored_df, awkward, name)


def test_ingest_log_matches_for_directory_and_table_sources(
    spark, awkward, awkward_folder
):
    log = stream_csv_ingest(spark, awkward_folder).drop("file_id")
    expected = [
        [*row.values()][1:]
        for row in query_statement_rows(awkward, "stream_csv_ingest")
    ]
    assert_same_rows(log.collect(), expected)


def test_nested_files_are_logged_once_across_runs(spark, tmp_path):
    source = tables.write_deliveries(tmp_path / "source", {})
    destination = tmp_path / "out"
    assert stream_csv_ingest(spark, source, str(destination)).collect() == []
    files = list(tables.NESTED_DELIVERIES.items())
    runs = [(files[:1], False), (files[2:3], True), (files, False), ([], False)]
    for incoming_files, simulate_crash in runs:
        tables.write_deliveries(Path(source), dict(incoming_files))
        log = stream_csv_ingest(spark, source, str(destination)).collect()
        if simulate_crash:
            delete_last_commit(destination)
    expected = [
        (name, int(bool(content)), int(name == "_b.csv"), 0) for name, content in files
    ]
    assert_same_rows([row[1:] for row in log], expected)
    assert len({row.file_id for row in log}) == len(files)
    records = spark.read.parquet(f"{destination}/records").collect()
    assert sorted(row.listing_id for row in records) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    "job",
    [
        stream_csv_ingest,
        stream_daily_counts,
        stream_listings_upsert,
        stream_prepare_listings,
    ],
)
def test_stream_starts_with_empty_source_directory(spark, awkward, tmp_path, job):
    rows = tables.make_edge_case_tables()
    source = tmp_path / "source"
    feeds = ("listing_changes", "listing_files")
    for feed in feeds:
        (source / f"{feed}.parquet").mkdir(parents=True)
    before = job(spark, tables.write_source(source, **rows), f"{tmp_path}/out")
    assert before.collect() == []
    for feed in feeds:
        tables.add_part(source, feed, rows[feed])
    after = job(spark, str(source), f"{tmp_path}/out")
    assert after.dtypes == before.dtypes
    assert_matches_statement(after, awkward, job.__name__)


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    changes = tables.make_edge_case_tables()["listing_changes"]
    source = tmp_path / "source"
    target_table = KeyedTable(spark, f"{tmp_path}/current_listings", ["listing_id"])
    tables.add_part(source, "listing_changes", changes[::2])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_listings_upsert, spark, source, tmp_path, every="1 second"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            tables.add_part(source, "listing_changes", changes[1::2])
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert_matches_statement(target_table.read(), awkward, "stream_listings_upsert")


def test_medians_exclude_deleted_and_superseded_prices(
    spark, awkward, tmp_path, either_plan
):
    actual = run_with_restart(spark, stream_group_medians, tmp_path).collect()
    assert_medians_are_current(actual, awkward, tmp_path)


@pytest.mark.parametrize("name", ["sample", "empty"])
def test_medians_after_a_single_batch(spark, request, tmp_path, name):
    source = request.getfixturevalue(name)
    assert_medians_are_current(
        stream_group_medians(spark, source).collect(), source, tmp_path
    )


def test_predictions_do_not_depend_on_batching(spark, awkward, tmp_path):
    batched_rows = run_with_restart(spark, stream_price_scoring, tmp_path).collect()
    assert_same_rows(batched_rows, stream_price_scoring(spark, awkward).collect())
    expected = [
        (row["listing_id"], row["changed_listing"], row["price"])
        for row in query_statement_rows(awkward, "located_changes")
        if row["is_kept"] and not row["is_removed"]
    ]
    assert_same_rows([row[:3] for row in batched_rows], expected)
    assert all(0 < row.predicted_price < math.inf for row in batched_rows)


def test_predictions_beat_constant_baseline_on_change_feed(spark, sample):
    rows = (
        stream_price_scoring(spark, sample).filter("asking_price IS NOT NULL").collect()
    )
    baseline = statistics.median(
        row["price"] for row in query_statement_rows(sample, "clean_listings")
    )
    error = statistics.median(
        abs(math.log(r.predicted_price / r.asking_price)) for r in rows
    )
    assert error < 0.5 * statistics.median(
        abs(math.log(baseline / r.asking_price)) for r in rows
    )


def test_predictions_are_null_without_training_prices(spark, tmp_path):
    source = tables.write_source(
        tmp_path, **tables.make_edge_case_tables() | {"listings": []}
    )
    assert {
        row.predicted_price for row in stream_price_scoring(spark, source).collect()
    } == {None}


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, awkward):
    original_conf = spark.conf.getAll
    stream_listings_upsert(spark, awkward)
    assert (spark.conf.getAll, spark.streams.active) == (original_conf, [])
