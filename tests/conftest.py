"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sample_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hostlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hostlens-chk-", dir="/tmp"))
    yield session


DELIVERY_SCHEMA = "file_id bigint, line_no bigint, value string, received_at timestamp"
COUNTRY_SCHEMA = "country string, suffix string, remainder_word string"
# The three countries of the sample map.
COUNTRIES = [("Germany", ".de", "German"), ("Canada", ".ca", "Canada"), ("Singapore", ".sg", "Singapore")]
ARRIVAL = dt.datetime(2025, 7, 20, 12, 0, 0)


def clf_line(host: str, day: int = 1, hour: int = 0, request: str = "GET / HTTP/1.0", status="200", size="1") -> str:
    """A strict Common Log Format line (invented for tests)."""
    return f'{host} - - [{day:02d}/Jul/2025:{hour:02d}:00:00 -0400] "{request}" {status} {size}'


def deliveries(spark, values, file_id: int = 1, received_at=ARRIVAL):
    """One delivery of the given line texts as ``access_log`` rows."""
    rows = [(file_id, i + 1, v, received_at) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def countries_df(spark, rows=COUNTRIES):
    return spark.createDataFrame(rows, COUNTRY_SCHEMA)
