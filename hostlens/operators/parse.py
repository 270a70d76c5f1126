"""The typed request table: one row per log line with its parsed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.sources import storage
from hostlens.sources.deliveries import LINE_KEY, latest_per_line

REQUEST_FIELDS = (
    "host",
    "ts_text",
    "request",
    "status",
    "bytes",
    "day_of_month",
    "hour_of_day",
)


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Replace the raw line ``value`` with the seven parsed fields.

    Keeps every other column and every row: parsing never drops, adds or
    fails on a line. Catalyst keeps only the fields a query reads. What several
    expressions read is cut out in a projection of its own, so that it is cut
    out once: first the line up to the end of its time and of its request,
    then both texts, then day and hour from the short time text.
    """
    raw = F.col(value)
    keep = [c for c in lines.columns if c != value]
    ends = lines.select(
        *keep,
        fields.extract_host(raw).alias("host"),
        fields.up_to_time_end(raw).alias("_to_time_end"),
        fields.up_to_last_quote(raw).alias("_to_last_quote"),
        fields.extract_status(raw).alias("status"),
        fields.extract_bytes(raw).alias("bytes"),
    )
    cut = ends.select(
        *keep,
        "host",
        fields.timestamp_of(F.col("_to_time_end")).alias("ts_text"),
        fields.request_of(F.col("_to_last_quote")).alias("request"),
        "status",
        "bytes",
    )
    ts_text = F.col("ts_text")
    return cut.select(
        *keep,
        "host",
        "ts_text",
        "request",
        "status",
        "bytes",
        fields.day_of_month(ts_text).alias("day_of_month"),
        fields.hour_of_day(ts_text).alias("hour_of_day"),
    )


def parse_deliveries(access_log: DataFrame) -> DataFrame:
    """Parse every delivered row, then keep each line's latest delivery.

    Equal to parsing the deduplicated log, because parsing is a function of
    the line text. Parsing first means the shuffle that picks the latest
    delivery carries the few parsed fields a query needs instead of the raw
    text, which can run to thousands of characters.

    Columns ``file_id, line_no, received_at`` and the request fields.
    """
    rows = access_log.select("file_id", "line_no", "received_at", "value")
    return latest_per_line(parse_lines(rows))


def parse_log(access_log: DataFrame) -> DataFrame:
    """The request table: ``file_id, line_no`` and the parsed fields of each
    line of the log, no line dropped or added."""
    return parse_deliveries(access_log).select("file_id", "line_no", *REQUEST_FIELDS)


def cached_log(access_log: DataFrame) -> storage.KeptTable:
    """The request table, parsed once for all reports of a run.

    Use it in a ``with`` block that makes the reports from the rows it gives; the
    kept files are deleted at its end."""
    return storage.KeptTable(parse_log(access_log), "requests")


def host_visits(requests: DataFrame) -> DataFrame:
    """Who visited and when: host, day and hour of every request, duplicates
    and NULLs kept."""
    return requests.select("file_id", "line_no", "host", "day_of_month", "hour_of_day")


def head_rows(access_log: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` requests in file and line order.

    The ``n`` lines are found by their keys alone; then only their deliveries are
    parsed, so no other text is read into the job or shuffled."""
    first = access_log.select(*LINE_KEY).distinct().orderBy(*LINE_KEY).limit(n)
    rows = access_log.join(F.broadcast(first), list(LINE_KEY), "left_semi")  # n rows
    return parse_log(rows).orderBy(*LINE_KEY)
