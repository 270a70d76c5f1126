"""Requests grouped into countries by host suffix (question A and B).

A country is a case-sensitive host suffix such as ``.de``, dot included.
``country_suffixes`` is a fixed map with a row per country, which does not grow
with the log. It is turned into one ``CASE`` expression, so tagging a request
with its country is a projection with no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators.parse import parse_lines
from hostlens.sources.deliveries import latest_wanted

# Columns of a tagged request row.
COUNTRY_REQUEST_COLUMNS = ("file_id", "line_no", "host", "country", "day_of_month", "hour_of_day")


def suffix_case(host: Column, rows: list, column: str = "country") -> Column:
    """``CASE WHEN host ends with suffix THEN <column> ... END`` over ``rows``."""
    expr = None
    for row in rows:
        cond = host.endswith(F.lit(row["suffix"]))
        value = F.lit(row[column])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def with_country(requests: DataFrame, countries: DataFrame, host: str = "host") -> DataFrame:
    """Add ``country``: the country whose suffix the host ends with, or NULL.

    No suffix ends with another, so the country is unique.
    """
    rows = countries.select("country", "suffix").collect()  # one row per country
    return requests.withColumn("country", suffix_case(F.col(host), rows))


def tag_country(requests: DataFrame, countries: DataFrame, host: str = "host") -> DataFrame:
    """Keep the requests from a country host and add their ``country``."""
    return with_country(requests, countries, host).where(F.col("country").isNotNull())


def country_requests(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Requests from a country host, tagged with the country."""
    tagged = tag_country(requests.select("file_id", "line_no", "host", "day_of_month", "hour_of_day"), countries)
    return tagged.select(*COUNTRY_REQUEST_COLUMNS)


def host_requests(access_log: DataFrame, host_name: str) -> DataFrame:
    """All requests of one host, matched exactly (case and spaces count).

    Only lines that name the host in some delivery carry their fields through the
    shuffle that picks the latest one."""
    rows = parse_lines(access_log.select("file_id", "line_no", "received_at", "value"))
    return latest_wanted(rows, F.col("host") == F.lit(host_name)).drop("received_at")


def requests_by_host(tagged: DataFrame) -> DataFrame:
    """``(country, host, requests)`` for every host of a country.

    The aggregation is combined map-side, so a host that sends a third of
    all requests costs one row per map task in the shuffle.
    """
    return tagged.groupBy("country", "host").agg(F.count(F.lit(1)).alias("requests"))


def per_country(countries: DataFrame, totals: DataFrame, value: str) -> DataFrame:
    """One row per country of the map, with ``value`` from ``totals`` or 0."""
    return (
        countries.select("country")
        .join(totals, "country", "left")
        .select("country", F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias(value))
    )


def requests_by_country(tagged: DataFrame, countries: DataFrame) -> DataFrame:
    """Question A: requests per country, 0 for a country with none."""
    totals = tagged.groupBy("country").agg(F.count(F.lit(1)).alias("requests"))
    return per_country(countries, totals, "requests")


def unique_hosts_by_country(host_counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Question B, first part: exact distinct hosts per country, from the
    per-host counts (one row per host already)."""
    totals = host_counts.groupBy("country").agg(F.count(F.lit(1)).alias("unique_hosts"))
    return per_country(countries, totals, "unique_hosts")


def requests_by_suffix(requests: DataFrame) -> DataFrame:
    """Requests and distinct hosts per host suffix (text from the last '.')."""
    by_host = requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    return (
        by_host.withColumn("suffix", fields.host_suffix(F.col("host")))
        .groupBy("suffix")
        .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("unique_hosts"))
    )


def case_mismatched_hosts(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Hosts that miss a country only by letter case or trailing spaces/dots.

    Counted per exact host first, so the suffix tests run once per host
    rather than once per request.
    """
    by_host = requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    exact = with_country(by_host, countries).withColumnRenamed("country", "_exact")
    loose = exact.withColumn("_loose", fields.loosened_host(F.col("host")))
    near = with_country(loose, countries, "_loose")
    return near.where(F.col("_exact").isNull() & F.col("country").isNotNull()).select(
        "country", "host", "requests"
    )
