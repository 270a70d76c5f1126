"""Plans that read the log and its parsed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.plans import common
from hostlens.sources import deliveries


def current_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log: one row per file line from its latest delivery."""
    return deliveries.current_log_lines(common.tables(spark, folder).access_log)


def _field(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    parsed = common.requests(common.tables(spark, folder))
    return parsed.select("file_id", "line_no", *names)


def extract_host(spark: SparkSession, folder: str) -> DataFrame:
    """Client host of each line."""
    return _field(spark, folder, "host")


def extract_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Bracketed time text of each line."""
    return _field(spark, folder, "ts_text")


def extract_request(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted request line of each line."""
    return _field(spark, folder, "request")


def extract_status(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP status of each line."""
    return _field(spark, folder, "status")


def extract_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Reply size of each line."""
    return _field(spark, folder, "bytes")


def day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month of each line."""
    return _field(spark, folder, "day_of_month")


def hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock hour of each line."""
    return _field(spark, folder, "hour_of_day")


def parse_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed request table."""
    return parse_ops.parse_log(common.tables(spark, folder).access_log)


def host_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Host, day and hour of every request."""
    return parse_ops.host_visits(parse_log(spark, folder))


def head_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n requests in file and line order."""
    return parse_ops.head_rows(common.tables(spark, folder).access_log, n)


def log_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of a load: deliveries, lines, empty and unparsed
    fields, distinct hosts, country coverage and day range.

    Every figure but the distinct hosts comes from one aggregate over the
    parsed lines; the distinct hosts are counted by a grouped aggregate
    (scalar subquery) so no single task gathers a set of hosts. The raw text
    is reduced to two flags before the latest-delivery shuffle.
    """
    t = common.tables(spark, folder)
    rows_received = t.access_log.agg(F.count(F.lit(1))).scalar()
    flagged = t.access_log.select(
        "file_id",
        "line_no",
        "received_at",
        "value",
        F.col("value").isNull().alias("null_value"),
        (F.col("value") == F.lit("")).alias("empty_value"),
    )
    lines = deliveries.latest_per_line(parse_ops.parse_lines(flagged))
    parsed = country_ops.with_country(lines, t.country_suffixes)
    hosts = (
        parsed.where(F.col("host") != F.lit(""))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count(F.lit(1)))
        .scalar()
    )

    def count_if(cond):
        return F.count_if(cond).cast("bigint")

    return parsed.agg(
        rows_received.cast("bigint").alias("rows_received"),
        F.count(F.lit(1)).alias("lines"),
        count_if(F.col("null_value")).alias("null_values"),
        count_if(F.col("empty_value")).alias("empty_values"),
        count_if(F.col("host") == F.lit("")).alias("empty_hosts"),
        count_if(F.col("status").isNull()).alias("null_status"),
        count_if(F.col("bytes").isNull()).alias("null_bytes"),
        count_if(F.col("day_of_month").isNull()).alias("null_days"),
        hosts.cast("bigint").alias("distinct_hosts"),
        count_if(F.col("country").isNotNull()).alias("country_requests"),
        F.min("day_of_month").alias("min_day"),
        F.max("day_of_month").alias("max_day"),
    )


P = common.PARSED_CTE

CURRENT_LOG_LINES_SQL = P + "SELECT file_id, line_no, value, received_at FROM current_lines"
EXTRACT_HOST_SQL = P + "SELECT file_id, line_no, host FROM parsed"
EXTRACT_TIMESTAMP_SQL = P + "SELECT file_id, line_no, ts_text FROM parsed"
EXTRACT_REQUEST_SQL = P + "SELECT file_id, line_no, request FROM parsed"
EXTRACT_STATUS_SQL = P + "SELECT file_id, line_no, status FROM parsed"
EXTRACT_BYTES_SQL = P + "SELECT file_id, line_no, bytes FROM parsed"
DAY_OF_MONTH_SQL = P + "SELECT file_id, line_no, day_of_month FROM parsed"
HOUR_OF_DAY_SQL = P + "SELECT file_id, line_no, hour_of_day FROM parsed"
PARSE_LOG_SQL = P + (
    "SELECT file_id, line_no, host, ts_text, request, status, bytes, day_of_month, hour_of_day FROM parsed"
)
HOST_VISITS_SQL = P + "SELECT file_id, line_no, host, day_of_month, hour_of_day FROM parsed"
HEAD_ROWS_SQL = P + (
    "SELECT file_id, line_no, host, ts_text, request, status, bytes, day_of_month, hour_of_day "
    "FROM parsed ORDER BY file_id, line_no LIMIT 20"
)
LOG_PROFILE_SQL = P + """
SELECT (SELECT count(*) FROM access_log) AS rows_received,
       count(*) AS lines,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty_values,
       count(*) FILTER (WHERE host = '') AS empty_hosts,
       count(*) FILTER (WHERE status IS NULL) AS null_status,
       count(*) FILTER (WHERE bytes IS NULL) AS null_bytes,
       count(*) FILTER (WHERE day_of_month IS NULL) AS null_days,
       count(DISTINCT host) FILTER (WHERE host <> '') AS distinct_hosts,
       (SELECT count(*) FROM tagged) AS country_requests,
       min(day_of_month) AS min_day,
       max(day_of_month) AS max_day
FROM parsed
"""
