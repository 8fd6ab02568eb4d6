"""Shared Spark session and table folders for the tests.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("bourse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


LINE_SCHEMA = (
    "line_id bigint, src_file string, ingested_at timestamp, date string, open string, high string, "
    "low string, close string, adj_close string, volume string, ticker string"
)


def make_lines(spark, rows, src_file="test.csv", start_id=0):
    """Landed lines from (date, open, high, low, close, adj_close, volume, ticker) tuples."""
    t0 = dt.datetime(2021, 1, 1)
    data = [
        (start_id + i, src_file, t0 + dt.timedelta(milliseconds=start_id + i), *r)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, LINE_SCHEMA)


def make_bars(spark, series: dict, start=dt.date(2020, 3, 24), dates=None):
    """Typed bars: ticker -> closes (high = close + 0.5, low = close - 0.5)."""
    rows = []
    i = 0
    for ticker, closes in series.items():
        ds = dates or [start + dt.timedelta(days=k) for k in range(len(closes))]
        ds = ds[len(ds) - len(closes):]
        for d, c in zip(ds, closes):
            rows.append((i, ticker, d, c, c + 0.5, c - 0.5, c, c, 100.0))
            i += 1
    schema = (
        "line_id bigint, ticker string, date date, open double, high double, low double, "
        "close double, adj_close double, volume double"
    )
    return spark.createDataFrame(rows, schema)
