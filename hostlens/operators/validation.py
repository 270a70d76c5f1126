"""Checks on the delivered log: malformed lines, deliveries, lateness and
lines outside their file's period.

Every check is a filter or a staged aggregation: repeats are collapsed at the
line level first, so a file or line that holds a large share of all rows is
combined map-side and never gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.sources.deliveries import latest_per_line

# English month abbreviations, January to December.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Characters that count as white space inside a host.
_SPACE_CLASS = r" \t\n\x0B\f\r"

# The time text dd/Mon/yyyy:HH:mm:ss; groups day, month, year, hour, min, sec.
TIME_PATTERN = r"([0-9]{2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})"

# A strict Common Log Format line with both identity fields '-'. Group 1 is
# the time text without its zone.
STRICT_LINE_PATTERN = (
    r"^[^" + _SPACE_CLASS + r"]+ - - \[(" + TIME_PATTERN + r") [+-][0-9]{4}\] "
    r'"[^"]+" [0-9]{3} (?:[0-9]+|-)\z'
)


# Each month's abbreviation followed by its number.
MONTH_NUMBERS = "".join(f"{name}{number:02d}" for number, name in enumerate(MONTHS, 1))


def clock_time(text: Column) -> Column:
    """A ``dd/Mon/yyyy:HH:mm:ss`` text as a wall-clock ``timestamp_ntz``; NULL
    unless it has that shape and is a real date and time of day."""
    return F.when(text.rlike("^" + TIME_PATTERN + r"\z"), calendar_time(text))


def calendar_time(text: Column) -> Column:
    """:func:`clock_time` of a text that is known to have the shape.

    The shape is fixed-width, so the parts are sliced by position and put in the
    order that a cast reads. The cast checks the calendar, once for each line.
    """
    names = F.lit(MONTH_NUMBERS)
    month = F.substring(names, F.instr(names, F.substring(text, 4, 3)) + 3, F.lit(2))
    day, year, time = F.substring(text, 1, 2), F.substring(text, 8, 4), F.substring(text, 13, 8)
    written = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time)
    return written.try_cast("timestamp_ntz")


def with_line_problem(df: DataFrame, value: str = "value", name: str = "reason") -> DataFrame:
    """Add ``name``: why the line in ``value`` is not strict Common Log
    Format, or NULL if it is.

    ``null``, ``empty``, ``bad_time`` (right shape, impossible time) or
    ``malformed``. The line is matched once, in its own projection: the
    pattern's time group is never empty, so an empty extract means the shape
    did not match, and every later test reads the short extracted text.
    """
    timed = df.withColumn("_time", F.regexp_extract(F.col(value), STRICT_LINE_PATTERN, 1))
    line, time_text = F.col(value), F.col("_time")
    reason = (
        F.when(line.isNull(), "null")
        .when(line == F.lit(""), "empty")
        .when(time_text == F.lit(""), "malformed")
        .when(calendar_time(time_text).isNull(), "bad_time")
    )
    return timed.withColumn(name, reason).drop("_time")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The lines of the log that are not strict Common Log Format, with the
    reason; well-formed lines never appear."""
    judged = with_line_problem(lines.select("file_id", "line_no", "value"))
    return judged.where(F.col("reason").isNotNull())


def malformed_deliveries(access_log: DataFrame) -> DataFrame:
    """:func:`malformed_lines` of the log, judged before the latest-delivery
    shuffle: each delivered row carries its reason and, only when it has
    one, its text, so well-formed lines cross the shuffle as two NULLs."""
    judged = with_line_problem(access_log.select("file_id", "line_no", "received_at", "value")).withColumn(
        "value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    latest = latest_per_line(judged)
    return latest.where(F.col("reason").isNotNull()).select("file_id", "line_no", "value", "reason")


def delivery_audit(access_log: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per log file: deliveries, rows, exact repeats, distinct lines and
    lines whose text changed between deliveries.

    Three staged aggregates: per (file, line, delivery) collapses repeats,
    per (file, line) counts texts and deliveries of a line, per file adds up.
    Deliveries per file come from a (file, delivery) aggregate over the first
    stage; Catalyst plans that count from a second scan of only the three
    narrow key columns (no line text), which is cheaper than sharing the
    first stage's shuffle. Texts are compared by their SHA-256 digest (NULL
    stays NULL), so the shuffle carries 32 bytes per row instead of the line,
    and the first stage is a hash aggregate.
    """
    digest = F.unhex(F.sha2(F.col("value"), 256))
    per_copy = (
        access_log.select("file_id", "line_no", "received_at", digest.alias("digest"))
        .groupBy("file_id", "line_no", "received_at", "digest")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_line = per_copy.groupBy("file_id", "line_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        (F.count_distinct("digest") + F.max(F.col("digest").isNull().cast("int"))).alias("texts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_file = per_line.groupBy("file_id").agg(
        F.sum("rows").cast("bigint").alias("rows_received"),
        (F.sum("rows") - F.sum("pairs")).cast("bigint").alias("repeat_rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("texts") > 1).cast("bigint").alias("changed_lines"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    deliveries = (
        per_copy.select("file_id", "received_at")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )
    stats = per_file.join(deliveries, "file_id")
    listed = log_files.select("file_id", F.lit(True).alias("in_manifest")).distinct()
    joined = listed.join(stats, "file_id", "full_outer")

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    return joined.select(
        "file_id",
        F.coalesce(F.col("in_manifest"), F.lit(False)).alias("in_manifest"),
        zero("deliveries"),
        zero("rows_received"),
        zero("repeat_rows"),
        zero("lines"),
        zero("changed_lines"),
        "first_received",
        "last_received",
    )


def offset_seconds(tz_offset: Column) -> Column:
    """Seconds east of UTC of an offset such as ``-0400``; NULL if unreadable."""
    pattern = r"^([+-])([0-9]{2})([0-9]{2})\z"
    sign = F.when(F.regexp_extract(tz_offset, pattern, 1) == "-", -1).otherwise(1)
    hours = F.regexp_extract(tz_offset, pattern, 2).cast("int")
    minutes = F.regexp_extract(tz_offset, pattern, 3).cast("int")
    return F.when(tz_offset.rlike(pattern), sign * (hours * 3600 + minutes * 60))


def wall_clock_micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a wall-clock time, read as UTC.

    Independent of the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts_ntz)


def late_deliveries(access_log: DataFrame, log_files: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """How long after its period each file first arrived, and whether that
    is later than ``max_lag_hours``.

    The period's end is server-local wall time; its instant is the end minus
    the file's zone offset.
    """
    first = access_log.groupBy("file_id").agg(F.min("received_at").alias("first_received"))
    end_micros = wall_clock_micros(F.col("period_end")) - offset_seconds(F.col("tz_offset")).cast(
        "bigint"
    ) * F.lit(1_000_000)
    lag = (F.unix_micros(F.col("first_received")) - end_micros).cast("double") / F.lit(3_600_000_000.0)
    return (
        log_files.join(first, "file_id", "left")
        .withColumn("lag_hours", lag)
        .select(
            "file_id",
            "server",
            "first_received",
            "lag_hours",
            (F.col("lag_hours") > F.lit(float(max_lag_hours))).alias("late"),
        )
    )


def line_time(ts_text: Column) -> Column:
    """The first 20 characters of the time text as a wall-clock
    ``timestamp_ntz``; NULL if they are not a real ``dd/Mon/yyyy:HH:mm:ss``."""
    return clock_time(F.substring(ts_text, 1, 20))


def out_of_period_lines(requests: DataFrame, log_files: DataFrame) -> DataFrame:
    """Lines whose logged time falls outside their file's period, with the
    distance in seconds to the nearest period edge (negative before)."""
    timed = requests.select("file_id", "line_no", line_time(F.col("ts_text")).alias("line_time")).where(
        F.col("line_time").isNotNull()
    )
    periods = log_files.select("file_id", "period_start", "period_end")
    joined = timed.join(periods, "file_id")
    before = F.col("line_time") < F.col("period_start")
    after = F.col("line_time") >= F.col("period_end")
    secs = F.when(
        before, F.timestamp_diff("SECOND", F.col("period_start"), F.col("line_time"))
    ).otherwise(F.timestamp_diff("SECOND", F.col("period_end"), F.col("line_time")))
    return joined.where(before | after).select(
        "file_id", "line_no", "line_time", "period_start", "period_end", secs.cast("bigint").alias("offset_seconds")
    )
