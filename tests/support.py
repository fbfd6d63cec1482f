"""Helpers for comparing Spark results with SQL and Python reference implementations."""

import bisect
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lotline import settings
from lotline.statements import load_statement

# Low size thresholds force large-data query plans on small test tables.
LARGE_DATA_CONF = {
    settings.GROUP_ROWS: "20",
    settings.BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "DOUBLE[]": "array<double>"}


@contextmanager
def configured(spark, values):
    """Temporarily override Spark session settings within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in ``source`` as views."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(f"{path}/*" if path.is_dir() else str(path)).to_view(
            path.stem
        )
    return connection


def query_statement_rows(source: str, name: str) -> list[dict]:
    """Run the SQL statement ``name`` on the tables in ``source`` and return its rows as dicts."""
    with connect(source) as connection:
        result = connection.sql(load_statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_statement(df: DataFrame, source: str, name: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL statement ``name``."""
    with connect(source) as connection:
        result = connection.sql(load_statement(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, types, strict=True))
        assert_same_rows(df.collect(), result.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_near_rank(value: float | None, values: list[float], quantile: float) -> None:
    """Assert that ``value`` is in ``values`` and within 1 + n/10,000 ranks of ``quantile``."""
    if not values:
        assert value is None
        return
    ordered = sorted(values)
    min_rank = bisect.bisect_left(ordered, value) + 1
    max_rank = bisect.bisect_right(ordered, value)
    tolerance = 1 + len(ordered) / 10_000
    assert min_rank <= max_rank, f"{value} is not an observed value"
    assert min_rank - tolerance <= quantile * len(ordered) <= max_rank + tolerance


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, f"{value + 0.0:.6e}"
    return (0, "") if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple | list) and isinstance(b, tuple | list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
