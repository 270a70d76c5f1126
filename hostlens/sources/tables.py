"""Loading the three input tables and checking their shape.

The log arrives as three Parquet tables in one folder:

* ``access_log``: delivered lines, one row per delivered line (the big one);
* ``log_files``: the manifest, one row per shipped log file;
* ``country_suffixes``: the small fixed map from host suffix to country.

Reads are lazy and typed, so Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

ACCESS_LOG_COLUMNS = {
    "file_id": "bigint",
    "line_no": "bigint",
    "value": "string",
    "received_at": "timestamp",
}

LOG_FILES_COLUMNS = {
    "file_id": "bigint",
    "server": "string",
    "file_name": "string",
    "period_start": "timestamp_ntz",
    "period_end": "timestamp_ntz",
    "tz_offset": "string",
    "shipped_at": "timestamp",
}

COUNTRY_SUFFIXES_COLUMNS = {
    "country": "string",
    "suffix": "string",
    "remainder_word": "string",
}


class SchemaMismatch(ValueError):
    """An input table lacks a column or carries it with the wrong type."""


def require_columns(df: DataFrame, expected: dict[str, str], table: str) -> DataFrame:
    """Check that ``df`` has every expected column with its type.

    Extra columns are allowed. Raises :class:`SchemaMismatch` naming every
    problem at once, before any data is read.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for name, type_name in expected.items():
        if name not in actual:
            problems.append(f"missing column {name} ({type_name})")
        elif actual[name] != type_name:
            problems.append(f"column {name} is {actual[name]}, expected {type_name}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@dataclass(frozen=True)
class LogTables:
    """The input tables of one log folder, checked and ready to query."""

    access_log: DataFrame
    log_files: DataFrame
    country_suffixes: DataFrame


def load_tables(spark: SparkSession, folder: str, spread: int | None = None) -> LogTables:
    """Read and check the three input tables of ``folder``.

    ``spread`` deals the log's raw rows out to that many tasks before anything
    else. Set it for a log in a few files that Spark cannot split, which would
    otherwise be parsed by as few tasks; it costs a shuffle of the text.
    """
    access_log = require_columns(read_table(spark, folder, "access_log"), ACCESS_LOG_COLUMNS, "access_log")
    return LogTables(
        access_log=access_log.repartition(spread) if spread else access_log,
        log_files=require_columns(
            read_table(spark, folder, "log_files"), LOG_FILES_COLUMNS, "log_files"
        ),
        country_suffixes=require_columns(
            read_table(spark, folder, "country_suffixes"),
            COUNTRY_SUFFIXES_COLUMNS,
            "country_suffixes",
        ),
    )
