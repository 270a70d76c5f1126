"""Plans for a parsed log that several readers use: kept for a run, or fit to hand out."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import parse as parse_ops
from hostlens.operators import pseudonyms
from hostlens.plans import common, parsing, report
from hostlens.sources import storage


def shareable_log(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The request table with pseudonyms for hosts.

    Without a ``secret`` each call draws a new one that nobody learns, so its pseudonyms
    can't be linked to those of another call."""
    t = common.tables(spark, folder)
    return pseudonyms.with_pseudonyms(parse_ops.parse_log(t.access_log), t.country_suffixes, secret or secrets.token_hex(32))


def cached_log(spark: SparkSession, folder: str) -> DataFrame:
    """The request table, parsed once for the country reports and for the caller.

    The reports are written under the session's shared folder. The caller reads the
    kept rows too, so here their files are deleted when the application ends."""
    t = common.tables(spark, folder)
    kept = parse_ops.cached_log(t.access_log)
    report.write_country_reports(kept.rows, t.country_suffixes, storage.job_folder(spark, "kept_log_reports", folder))
    return kept.rows


CACHED_LOG_SQL = parsing.PARSE_LOG_SQL
