"""Requests as points in time, and work on their order that no busy host can hold up.

Times are whole seconds, as the log writes them. Work on the order of a group's
requests runs in slices of time: a slice also sees the first rows of the next one, as
far as the job looks ahead, so that nothing is lost at the border while a host that
sends a third of all requests is spread over as many tasks as there are slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators.validation import line_time

DAY = 86_400
#: A space and the offset to UTC, such as `` -0400``.
ZONE_PATTERN = r"^ ([+-])([0-9]{2})([0-9]{2})\z"


def local_seconds(ts_text: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to the time that the server's clock showed.

    NULL unless the first 20 characters are a real ``dd/Mon/yyyy:HH:mm:ss`` of the year
    1 or later. No time zone takes part."""
    since = line_time(ts_text) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(F.substring(ts_text, 8, 4) != "0000", since.cast("interval second").cast("bigint"))


def zone_seconds(ts_text: Column) -> Column:
    """How far the zone written behind the time is ahead of UTC; NULL if unreadable."""
    zone = F.substring(ts_text, 21, 6)
    size = F.substring(zone, 3, 2).try_cast("int") * 3600 + F.substring(zone, 5, 2).try_cast("int") * 60
    return F.when(zone.rlike(ZONE_PATTERN), F.when(F.substring(zone, 2, 1) == "-", -size).otherwise(size))


def utc_seconds(ts_text: Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the instant of the request; NULL if its time or zone is unreadable."""
    return local_seconds(ts_text) - zone_seconds(ts_text)


def wall_clock(seconds: Column) -> Column:
    """The ``timestamp_ntz`` that :func:`local_seconds` stands for."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.floor(seconds / DAY).cast("int"), F.lit(0), F.lit(0), F.pmod(seconds, F.lit(DAY)))


def log_date(seconds: Column) -> Column:
    """The date of :func:`local_seconds`."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def request_time(requests: DataFrame) -> DataFrame:
    """``file_id, line_no, local_time, utc_time`` of every request: what the server's
    clock showed, and the instant, which can be compared between servers."""
    timed = requests.select("file_id", "line_no", local_seconds(F.col("ts_text")).alias("local"), zone_seconds(F.col("ts_text")).alias("zone"))
    return timed.select("file_id", "line_no", wall_clock(F.col("local")).alias("local_time"), F.timestamp_seconds(F.col("local") - F.col("zone")).alias("utc_time"))


def in_slices(rows: DataFrame, second: str, length: int, ahead: int) -> DataFrame:
    """Add ``slice`` and ``own``: each row in its own slice of ``length`` seconds, and
    once more (``own`` false) in the slice before if it lies in the first ``ahead`` seconds."""
    if not 0 <= ahead <= length:
        raise ValueError(f"a slice of {length} seconds can't look {ahead} seconds ahead")
    number = F.floor(F.col(second) / length)
    before = F.when(F.col(second) - number * length < ahead, F.array(number, number - 1)).otherwise(F.array(number))
    return rows.withColumn("slice", F.explode(before)).withColumn("own", F.col("slice") == number)


def followed(rows: DataFrame, group: Sequence[str], second: str, ties: Sequence[str], carry: str, within: int, length: int | None = None) -> DataFrame:
    """Rows that another of their ``group`` follows at most ``within`` seconds later,
    with its ``carry`` as ``next_<carry>``.

    Rows are in the order of ``second``, then ``ties``. ``length`` is that of a
    slice, by default four times the look ahead."""
    ahead = within + 1
    sliced = in_slices(rows, second, length or 4 * ahead, ahead)
    order = Window.partitionBy(*group, "slice").orderBy(second, *ties)
    found = sliced.withColumn("next", F.lead(F.struct(F.col(second).alias("second"), F.col(carry).alias("value"))).over(order))
    near = found.where(F.col("own") & (F.col("next.second") - F.col(second) <= within))
    return near.select(*rows.columns, F.col("next.value").alias(f"next_{carry}"))


def busiest_windows(counts: DataFrame, group: str, seconds: int, length: int = DAY) -> DataFrame:
    """``group, requests, peak_requests, peak_second`` from ``group, second, n``.

    The peak is the most requests from one request's second up to ``seconds`` later,
    exclusive, and the earliest such second. A slice of a group has at most a row per
    second, however many requests there are."""
    sliced = in_slices(counts, "second", max(length, seconds), seconds)
    ahead = Window.partitionBy(group, "slice").orderBy("second").rangeBetween(0, seconds - 1)
    windows = sliced.withColumn("held", F.sum("n").over(ahead)).where("own")
    peak = F.max(F.struct("held", (-F.col("second")).alias("earlier")))
    found = windows.groupBy(group).agg(F.sum("n").alias("requests"), peak.alias("peak"))
    return found.select(group, "requests", F.col("peak.held").alias("peak_requests"), (-F.col("peak.earlier")).alias("peak_second"))


def gaps(counts: DataFrame, group: str, length: int = DAY) -> DataFrame:
    """``group, since, until``: neighbouring seconds of each group in ``group, second``.

    Neighbours in one slice are found there. Those in different slices are the last
    second of one and the first of the next that has any, from one row per slice."""
    sliced = in_slices(counts, "second", length, 0)
    before = F.lag("second").over(Window.partitionBy(group, "slice").orderBy("second"))
    inside = sliced.select(group, before.alias("since"), F.col("second").alias("until"))
    edges = sliced.groupBy(group, "slice").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    last = F.lag("last").over(Window.partitionBy(group).orderBy("slice"))
    across = edges.select(group, last.alias("since"), F.col("first").alias("until"))
    return inside.union(across).where("since is not null")
