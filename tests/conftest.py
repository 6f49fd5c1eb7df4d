"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "zone_hour_counts", "weather_daily", "weather_hourly")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("demandgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="demandgrid-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _text(v) -> str:
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([int(x) for x in v])
    return str(v)


def normalise(df, digits: int = 6):
    """Sort rows, round floats and turn values into comparable text."""
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(digits)
        df[c] = df[c].map(_text)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(actual, expected, digits: int = 6):
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, b = normalise(actual, digits), normalise(expected, digits)
    diff = (a.values != b.values).any(axis=1)
    assert not diff.any(), f"{diff.sum()} rows differ, e.g.\n{a[diff].head()}\n{b[diff].head()}"
