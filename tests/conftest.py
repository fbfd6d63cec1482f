"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from lotline.session import build_session
from tests import tables
from tests.support import LARGE_DATA_CONF, configured

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(work_dir),
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Start outside the repository so that workers cannot import the package, as on a cluster.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session(4, conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the sample dataset of 20,000 listings."""
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set."
    )
    return str(Path(data_dir) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case tables: nulls, malformed values, ties, duplicates and extreme keys."""
    return tables.write_source(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    """Path to a source with the ``listing_files`` of ``awkward`` as a directory of CSV files."""
    source = tmp_path_factory.mktemp("awkward_folder")
    (source / "listing_files").mkdir()
    for file in tables.make_edge_case_tables()["listing_files"]:
        (source / "listing_files" / file["file_name"]).write_bytes(
            (file["content"] or "").encode()
        )
    return str(source)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a source in which every input table is empty."""
    return tables.write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_data_plans(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small_data", "large_data"])
def either_plan(request):
    """Run a test with the default size thresholds, and again with ``large_data_plans``."""
    if request.param == "large_data":
        request.getfixturevalue("large_data_plans")
