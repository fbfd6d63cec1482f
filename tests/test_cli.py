"""Tests for the command-line interface and the shared workspace."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from lotline import cli, workspace
from lotline.catalog import JOBS
from lotline.sources.reports import read_json
from tests.support import assert_matches_statement


def run(spark, *argv) -> int:
    return cli.run(spark, cli.parse_arguments([str(argument) for argument in argv]))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_passes_options_to_job_and_removes_staged_tables(spark, awkward, tmp_path):
    scratch_dir = Path(workspace.shared_root(spark), "lotline")
    staged_before = set(scratch_dir.glob("staged*/*"))
    options = ("--option", "test_fraction=0.5", "--option", "price_rule=global_median")
    assert run(spark, "prepare_flat", awkward, tmp_path, *options) == 0
    report = read_json(spark, f"{tmp_path}/run_report")
    assert report["n_test"] - report["n_train"] in (0, 1)
    assert set(scratch_dir.glob("staged*/*")) == staged_before


def test_result_option_writes_report_to_parquet(spark, awkward, tmp_path):
    assert run(spark, "unmatched_zips", awkward, "--result", tmp_path / "zips") == 0
    assert_matches_statement(
        spark.read.parquet(f"{tmp_path}/zips"), awkward, "unmatched_zips"
    )


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert run(spark, "run_counts", tmp_path) == 1
    assert "Input 'listings' is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "line",
    [
        "prepare_flat in",
        "run_counts in out",
        "no_job in",
        "run_counts in --option seed=1",
    ],
)
def test_invalid_arguments_are_rejected(line):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_arguments(line.split())


def test_accepts_custom_input_paths_and_read_options(spark, tmp_path):
    (tmp_path / "homes.txt").write_text(
        "prev_sold_date\n07/04/2019\nnone,too long\n2019-07-04\n"
    )
    input_args = (
        "--input",
        f"listings={tmp_path}/homes.txt",
        "--number-rows",
        "--date-format",
    )
    output_args = ("--quarantine", tmp_path / "aside", "--result", tmp_path / "dates")
    assert (
        run(spark, "sale_date_parts", tmp_path, *input_args, "MM/dd/yyyy", *output_args)
        == 0
    )
    dates = spark.read.parquet(f"{tmp_path}/dates").collect()
    assert sorted(dates) == [(0, 1, 2019, 7), (2, 1, 0, 0)]


def test_job_removes_only_its_own_staged_tables(spark):
    def stage_file() -> Path:
        return Path(
            workspace.stage(spark.range(1), "one")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    with ThreadPoolExecutor(1) as pool, workspace.staging_scope(spark):
        own_file = workspace.run_in_parallel(spark, stage_file)[0]
        other_job = pool.submit(stage_file)
        assert own_file.exists() and other_job.result().exists()
    assert not own_file.exists() and other_job.result().exists()


def test_shared_root_falls_back_to_local_disk_only_in_local_mode(spark):
    def resolve_root(master: str, checkpoint_dir: str | None) -> str:
        context = Mock(master=master, getCheckpointDir=lambda: None)
        conf = {workspace.CHECKPOINT_DIR: checkpoint_dir}
        session = Mock(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )
        return workspace.shared_root(session)

    assert resolve_root("yarn", "hdfs:///scratch/") == "hdfs:///scratch"
    assert Path(resolve_root("local[2]", None).removeprefix("file:")).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            resolve_root(master, None)
