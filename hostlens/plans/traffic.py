"""Plans for country traffic: question A, B's distinct hosts and suffixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import countries as country_ops
from hostlens.plans import common

# Example host for the single-host view: the busiest proxy of the sample log.
DEFAULT_HOST = "relay.kesselbrunn-net.de"


def country_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests from country hosts, tagged with their country."""
    t = common.tables(spark, folder)
    return country_ops.country_requests(common.requests(t), t.country_suffixes)


def host_requests(spark: SparkSession, folder: str, host_name: str = DEFAULT_HOST) -> DataFrame:
    """All requests of one named host."""
    return country_ops.host_requests(common.tables(spark, folder).access_log, host_name)


def requests_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Question A: requests per country, 0 for a country with none."""
    t = common.tables(spark, folder)
    return country_ops.requests_by_country(common.tagged(t), t.country_suffixes)


def unique_hosts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Question B, first part: exact distinct hosts per country."""
    t = common.tables(spark, folder)
    return country_ops.unique_hosts_by_country(common.host_counts(t), t.country_suffixes)


def requests_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per host within each country."""
    return common.host_counts(common.tables(spark, folder))


def requests_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct hosts per host suffix over the whole log."""
    return country_ops.requests_by_suffix(common.requests(common.tables(spark, folder)))


def case_mismatched_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that miss their country only by case or trailing characters."""
    t = common.tables(spark, folder)
    return country_ops.case_mismatched_hosts(common.requests(t), t.country_suffixes)


P = common.PARSED_CTE

COUNTRY_REQUESTS_SQL = P + "SELECT file_id, line_no, host, country, day_of_month, hour_of_day FROM tagged"
HOST_REQUESTS_SQL = P + (
    "SELECT file_id, line_no, host, ts_text, request, status, bytes, day_of_month, hour_of_day "
    f"FROM parsed WHERE host = '{DEFAULT_HOST}'"
)
REQUESTS_BY_COUNTRY_SQL = P + """
SELECT c.country, coalesce(t.requests, 0) AS requests
FROM country_suffixes c
LEFT JOIN (SELECT country, count(*) AS requests FROM tagged GROUP BY country) t USING (country)
"""
UNIQUE_HOSTS_BY_COUNTRY_SQL = P + """
SELECT c.country, coalesce(t.n, 0) AS unique_hosts
FROM country_suffixes c
LEFT JOIN (SELECT country, count(DISTINCT host) AS n FROM tagged GROUP BY country) t USING (country)
"""
REQUESTS_BY_HOST_SQL = P + "SELECT country, host, requests FROM host_counts"
REQUESTS_BY_SUFFIX_SQL = P + """
SELECT CASE WHEN strpos(host, '.') > 0 THEN regexp_extract(host, '(?s)(\\.[^.]*)$', 1) ELSE '' END AS suffix,
       count(*) AS requests, count(DISTINCT host) AS unique_hosts
FROM parsed GROUP BY 1
"""
CASE_MISMATCHED_HOSTS_SQL = P + """
SELECT c.country, p.host, count(*) AS requests
FROM parsed p JOIN country_suffixes c
  ON NOT ends_with(p.host, c.suffix)
 AND ends_with(regexp_replace(translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[ .]+$', ''), c.suffix)
WHERE NOT EXISTS (SELECT 1 FROM country_suffixes e WHERE ends_with(p.host, e.suffix))
GROUP BY c.country, p.host
"""
