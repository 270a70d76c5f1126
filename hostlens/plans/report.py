"""The country activity report: all four questions in one job.

The raw log is read, deduplicated and counted exactly once, into cells of
(country, host, day, hour). Requests of hosts outside every country are
counted with the host left out, so they still set the log's day range but do
not multiply the cells. Every report (question A to D) is then derived from
those cells, which are at most one row per host and active hour, and the
cells are materialised once in the shared checkpoint folder.

Each report table is written with overwrite, so a rerun replaces the
reports instead of appending to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import activity, ranking
from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.plans import common, rankings
from hostlens.sources import storage
from hostlens.sources.tables import LogTables, load_tables

SUMMARY_COLUMNS = (
    "country",
    "requests",
    "unique_hosts",
    "top_hosts",
    "busiest_host",
    "busiest_requests",
    "remainder_requests",
    "grid_days",
)


def activity_cells(access_log: DataFrame, countries: DataFrame) -> DataFrame:
    """:func:`request_cells` of the log."""
    return request_cells(parse_ops.parse_deliveries(access_log), countries)


def request_cells(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Requests per (country, host, day, hour); country and host are NULL
    for requests from no country."""
    keyed = country_ops.with_country(requests.select("host", "day_of_month", "hour_of_day"), countries).select(
        "country",
        F.when(F.col("country").isNotNull(), F.col("host")).alias("host"),
        "day_of_month",
        "hour_of_day",
    )
    return keyed.groupBy("country", "host", "day_of_month", "hour_of_day").agg(
        F.count(F.lit(1)).alias("requests")
    )


def report_tables(cells: DataFrame, countries: DataFrame, k: int = ranking.DEFAULT_K) -> dict[str, DataFrame]:
    """Every report of the four questions, from the activity cells."""
    in_country = cells.where(F.col("country").isNotNull())
    host_counts = in_country.groupBy("country", "host").agg(F.sum("requests").alias("requests"))
    totals = in_country.groupBy("country").agg(F.sum("requests").alias("requests"))
    by_country = country_ops.per_country(countries, totals, "requests")
    unique = country_ops.unique_hosts_by_country(host_counts, countries)
    top = ranking.top_hosts(host_counts, k)
    hosts = unique.join(ranking.top_host_list(top), "country", "left").select(
        "country",
        "unique_hosts",
        F.coalesce(F.col("hosts"), F.array().cast("array<string>")).alias("top_hosts"),
    )
    breakdown = ranking.share_breakdown(host_counts, countries, k)
    shares = ranking.share_order(ranking.share_labels(breakdown))
    days = cells.agg(F.min("day_of_month").alias("min_day"), F.max("day_of_month").alias("max_day"))
    busiest = ranking.top_host(host_counts)
    key = ["country", "host", "day_of_month", "hour_of_day"]
    grid = activity.cell_grid(in_country, busiest.select("country", "host"), days).select(*key, "requests")
    return {
        "requests_by_country": by_country,
        "unique_hosts_by_country": unique,
        "hosts_by_country": hosts,
        "share_breakdown": shares,
        "activity_grid": grid,
        "_busiest": busiest,
        "_top": top,
        "_cells": in_country,
        "_breakdown": breakdown,
        "_days": days,
    }


def summary(reports: dict[str, DataFrame], k: int = ranking.DEFAULT_K) -> DataFrame:
    """One row per country: totals, top hosts, busiest host, remainder and
    the number of days on the grid's axis."""
    days = reports["_days"]
    grid_days = F.coalesce(
        (days.select("max_day").scalar() - days.select("min_day").scalar() + F.lit(1)), F.lit(0)
    ).cast("int")
    remainder = reports["_breakdown"].where(F.col("host_rank") == k + 1).select(
        "country", F.col("requests").alias("remainder_requests")
    )
    busiest = reports["_busiest"].select(
        "country", F.col("host").alias("busiest_host"), F.col("requests").alias("busiest_requests")
    )
    return (
        reports["requests_by_country"]
        .join(reports["hosts_by_country"], "country", "left")
        .join(busiest, "country", "left")
        .join(remainder, "country", "left")
        .withColumn("grid_days", grid_days)
        .select(*SUMMARY_COLUMNS)
    )


def run_country_report(tables: LogTables, out: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Answer the four country questions, write each report under ``out``
    and return the summary (one row per country, read back as written)."""
    return write_country_reports(parse_ops.parse_deliveries(tables.access_log), tables.country_suffixes, out, k)


def write_country_reports(requests: DataFrame, countries: DataFrame, out: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """:func:`run_country_report` from parsed requests, such as those of a kept table."""
    spark = requests.sparkSession
    cells = storage.materialize(request_cells(requests, countries))
    try:
        reports = report_tables(cells, countries, k)
        for name in ("requests_by_country", "unique_hosts_by_country", "hosts_by_country", "share_breakdown", "activity_grid"):
            storage.write_table(reports[name], os.path.join(out, name))
        storage.write_table(summary(reports, k), os.path.join(out, "summary"))
    finally:
        cells.unpersist()
    return spark.read.parquet(os.path.join(out, "summary")).select(*SUMMARY_COLUMNS)


def country_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four country questions over the folder's log, reports written
    under the session's shared folder."""
    return run_country_report(load_tables(spark, folder), storage.job_folder(spark, "country_report", folder))


# --- writing a report partitioned by country -------------------------------------

SHARE_REPORT_SCHEMA = (
    "host_rank int, host string, requests bigint, pct double, label string, position int, country string"
)
SHARE_REPORT_COLUMNS = ("country", "host_rank", "host", "requests", "pct", "label", "position")


def write_share_report(report: DataFrame, out: str, fmt: str = "parquet") -> DataFrame:
    """Write the labelled, ordered share breakdown to ``out`` with one
    subfolder per country (``country=<name>``), replacing earlier contents,
    and return it read back with the report's column types."""
    storage.write_report(report.select(*SHARE_REPORT_COLUMNS), out, fmt)
    reader = report.sparkSession.read.schema(SHARE_REPORT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.options(**storage.CSV_OPTIONS)
    return reader.load(out).select(*SHARE_REPORT_COLUMNS)


def write_report(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The share breakdown with labels and legend order, written partitioned
    by country under the session's shared folder and read back."""
    t = common.tables(spark, folder)
    breakdown = ranking.share_breakdown(common.host_counts(t), t.country_suffixes)
    report = ranking.share_order(ranking.share_labels(breakdown))
    return write_share_report(report, os.path.join(storage.job_folder(spark, "share_report", folder), fmt), fmt)


P = common.PARSED_CTE

COUNTRY_ACTIVITY_REPORT_SQL = P + """
, top AS (SELECT country, list(host ORDER BY host_rank) AS hosts, sum(requests) AS top_requests
          FROM ranked_hosts WHERE host_rank <= 9 GROUP BY country)
SELECT c.country,
       coalesce(t.total, 0) AS requests,
       (SELECT count(*) FROM host_counts h WHERE h.country = c.country) AS unique_hosts,
       coalesce(top.hosts, []) AS top_hosts,
       b.host AS busiest_host, b.requests AS busiest_requests,
       CAST(t.total - top.top_requests AS BIGINT) AS remainder_requests,
       CAST(coalesce((SELECT max_day - min_day + 1 FROM day_bounds), 0) AS INTEGER) AS grid_days
FROM country_suffixes c
LEFT JOIN country_totals t USING (country)
LEFT JOIN top USING (country)
LEFT JOIN (SELECT country, host, requests FROM ranked_hosts WHERE host_rank = 1) b USING (country)
"""

WRITE_REPORT_SQL = P + rankings.SHARE_BREAKDOWN_CTE + """
SELECT country, host_rank, host, requests, pct, host || ' - ' || printf('%.2f', pct) || ' %' AS label,
       CAST(row_number() OVER (PARTITION BY country ORDER BY requests DESC, host_rank) AS INTEGER) AS position
FROM breakdown
"""
