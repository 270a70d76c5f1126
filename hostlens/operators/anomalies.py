"""Hours in which a country's traffic differs from what is usual at that time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators import countries as country_ops
from hostlens.operators import timeline

HOUR = 3600


def hourly_requests(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, hour, requests`` per hour of the server's clock since 1970; ``country``
    is NULL for requests of no country."""
    hours = requests.select("host", F.floor(timeline.local_seconds(F.col("ts_text")) / HOUR).alias("hour")).where("hour is not null")
    return country_ops.with_country(hours, countries).groupBy("country", "hour").agg(F.count("*").alias("requests"))


def covered_hours(log_files: DataFrame) -> DataFrame:
    """``hour``: every hour that the period of some log file touches."""

    def seconds(name: str):
        return F.unix_date(F.to_date(name)).cast("bigint") * timeline.DAY + F.hour(name) * HOUR + F.minute(name) * 60 + F.second(name)

    first, last = F.floor(seconds("period_start") / HOUR), F.ceil(seconds("period_end") / HOUR) - 1
    return log_files.where("period_start < period_end").select(F.explode(F.sequence(first, F.greatest(first, last))).alias("hour")).distinct()


def unusual_hours(hourly: DataFrame, log_files: DataFrame, countries: DataFrame, factor: float = 5.0) -> DataFrame:
    """Hours whose requests differ from the usual number by more than ``factor`` times
    the usual difference, or ``factor`` requests if that is less than one.

    Usual is the median over the same hour of all dates. Hours that no log file covers
    say nothing and are left out; an hour without requests counts as 0. All tables
    here have a row per hour and country."""
    date = F.floor(F.col("hour") / 24)
    dates = hourly.select(date.alias("date")).distinct()
    names = [F.lit(r.country) for r in countries.select("country").collect()]  # one row per country
    hours = covered_hours(log_files).withColumn("date", date).join(dates, "date", "left_semi")
    cells = hours.select(F.explode(F.array(*names)).alias("country"), "hour").join(hourly, ["country", "hour"], "left").fillna(0, ["requests"])
    cells = cells.withColumn("hour_of_day", F.pmod("hour", F.lit(24)).cast("int"))
    same = ["country", "hour_of_day"]
    usual = cells.join(cells.groupBy(*same).agg(F.median("requests").alias("usual")), same)
    away = F.abs(F.col("requests") - F.col("usual"))
    judged = usual.join(usual.groupBy(*same).agg(F.median(away).alias("spread")), same)
    odd = judged.where(away > factor * F.greatest("spread", F.lit(1.0)))
    return odd.select("country", F.date_from_unix_date(date.cast("int")).alias("log_date"), "hour_of_day", "requests", "usual", "spread")
