"""Shared fixtures: one local Spark session and the folder of staged test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="melodata-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("melodata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the staged tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in ("users", "songs", "listens", "landing_files"):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _value(v, digits: int):
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9):
    """Rows as sortable tuples: floats rounded, instants as naive UTC, order ignored."""
    return sorted((tuple(_value(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 9):
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
