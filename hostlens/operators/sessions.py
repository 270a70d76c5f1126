"""Visits of each country host cut into sessions.

A new session starts when a host has been idle for more than a gap (30
minutes by default), measured in whole minutes of logged wall-clock time.
Requests are first counted per (host, minute) with a map-side combined
aggregate, so a host that sends a huge share of all requests still has at
most one row per minute of the log's span; the session cuts are then a
window over those minute rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.validation import line_time, wall_clock_micros


def minute_counts(tagged_with_ts: DataFrame) -> DataFrame:
    """Requests per (country, host, minute of logged time); requests whose
    time text is not a real time are left out."""
    minute = F.floor(wall_clock_micros(line_time(F.col("ts_text"))) / F.lit(60_000_000)).cast("bigint")
    timed = tagged_with_ts.select("country", "host", minute.alias("minute")).where(F.col("minute").isNotNull())
    return timed.groupBy("country", "host", "minute").agg(F.count(F.lit(1)).alias("requests"))


def sessions(tagged_with_ts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: country, host, session_no (from 1), start and
    end minute (minutes since 1970-01-01 00:00 wall clock), requests."""
    per_minute = minute_counts(tagged_with_ts)
    order = Window.partitionBy("country", "host").orderBy("minute")
    gap = F.col("minute") - F.lag("minute").over(order)
    starts = per_minute.withColumn("_new", F.when(gap.isNull() | (gap > gap_minutes), 1).otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("country", "host", "session_no").agg(
        F.min("minute").alias("start_minute"),
        F.max("minute").alias("end_minute"),
        F.sum("requests").alias("requests"),
    )


def host_sessions(tagged_with_ts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per country host: requests, sessions, mean session length in minutes
    (first to last minute, inclusive), mean requests per session and the
    longest session."""
    cut = sessions(tagged_with_ts, gap_minutes)
    length = F.col("end_minute") - F.col("start_minute") + F.lit(1)
    return cut.groupBy("country", "host").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length).alias("mean_session_minutes"),
        F.avg("requests").alias("mean_requests_per_session"),
        F.max(length).cast("bigint").alias("longest_session_minutes"),
    )
