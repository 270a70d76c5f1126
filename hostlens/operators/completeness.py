"""How complete daily figures are when they fall due, while files still arrive.

Each delivery of a line is the line's text from its arrival until the next one. So
what the log said at any moment can be counted from the same rows as what it says now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators import countries as country_ops
from hostlens.operators import timeline
from hostlens.operators.parse import parse_lines
from hostlens.operators.ranking import percent
from hostlens.sources.deliveries import LINE_KEY


def line_versions(access_log: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, log_date, received_at, replaced_at`` of every text that a line of the
    log has had; ``replaced_at`` is NULL for its present one.

    Country and date are NULL where the text names none: such a version still ends the
    one before. One shuffle by line serves both steps, and exact repeats within a
    delivery count once."""
    rows = parse_lines(access_log.select(*LINE_KEY, "received_at", "value"))
    day = F.floor(timeline.local_seconds(F.col("ts_text")) / timeline.DAY).cast("int")
    told = country_ops.with_country(rows, countries).select(*LINE_KEY, "received_at", "country", day.alias("day"))
    versions = told.repartition(*LINE_KEY).groupBy(*LINE_KEY, "received_at").agg(F.max(F.struct("country", "day")).alias("told"))
    after = F.lead("received_at").over(Window.partitionBy(*LINE_KEY).orderBy("received_at"))
    return versions.select("told.country", F.date_from_unix_date("told.day").alias("log_date"), "received_at", after.alias("replaced_at"))


def report_completeness(access_log: DataFrame, countries: DataFrame, wait_hours: float = 24.0) -> DataFrame:
    """Each country's requests per date, as counted ``wait_hours`` after the date's end
    (midnight UTC) and as counted now."""
    due_at = F.timestamp_seconds((F.unix_date("log_date").cast("bigint") + 1) * timeline.DAY + int(3600 * wait_hours))
    told = line_versions(access_log, countries).where("country is not null and log_date is not null").withColumn("due_at", due_at)
    in_time = F.expr("received_at <= due_at and (replaced_at is null or replaced_at > due_at)")
    counts = told.groupBy("country", "log_date", "due_at").agg(
        F.count_if(in_time).alias("due_requests"), F.count_if(F.col("replaced_at").isNull()).alias("final_requests")
    )
    return counts.where("due_requests > 0 or final_requests > 0").withColumn("pct", percent(F.col("due_requests"), F.col("final_requests")))
