"""Plans for visitors who come back: cohorts, two periods compared, and return scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.operators import retention
from hostlens.plans import common
from hostlens.sources import storage
from hostlens.sources.tables import ACCESS_LOG_COLUMNS, read_table, require_columns


def visitor_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the hosts first seen on each date, how many visit again on later ones."""
    return retention.visitor_cohorts(common.tagged(common.tables(spark, folder)))


def later_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per country host in ``later_log``, the period after the log."""
    later = require_columns(read_table(spark, folder, "later_log"), ACCESS_LOG_COLUMNS, "later_log")
    countries = common.tables(spark, folder).country_suffixes
    return country_ops.requests_by_host(country_ops.tag_country(parse_ops.parse_deliveries(later), countries))


def run_host_retention(before: DataFrame, after: DataFrame, countries: DataFrame, out: str) -> DataFrame:
    """Write each host's status to ``out``, replacing an earlier table, and return the
    summary per country, made from the written table."""
    storage.write_table(retention.compared_hosts(before, after), out)
    return retention.retention_summary(before.sparkSession.read.parquet(out), countries)


def host_retention_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which hosts of each country came back in the following period, which were lost
    and which are new; the hosts are written under the session's shared folder."""
    t = common.tables(spark, folder)
    out = os.path.join(storage.job_folder(spark, "host_retention", folder), "hosts")
    return run_host_retention(common.host_counts(t), later_host_counts(spark, folder), t.country_suffixes, out)


def active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of each country active per day, in the last 7 and in the last 30 days."""
    t = common.tables(spark, folder)
    days = storage.materialize(retention.visit_days(common.requests(t), t.country_suffixes))
    return retention.active_visitors(days, t.country_suffixes)


def return_after_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Whether visitors who met errors returned less often than others."""
    t = common.tables(spark, folder)
    return retention.return_after_errors(common.tagged(t), later_host_counts(spark, folder), t.country_suffixes)


def run_return_score_check(days: DataFrame, before: DataFrame, after: DataFrame, out: str) -> DataFrame:
    """Write the scored hosts to ``<out>/hosts`` and how well scores and, for comparison,
    request counts tell the returned hosts to ``<out>/quality``; return the hosts."""
    spark = before.sparkSession
    storage.write_table(retention.scored_hosts(days, before, after), os.path.join(out, "hosts"))
    hosts = spark.read.parquet(os.path.join(out, "hosts"))
    by_score = retention.share_in_order(hosts, "score").withColumnRenamed("share", "by_score")
    by_requests = retention.share_in_order(hosts, "requests").withColumnRenamed("share", "by_requests")
    storage.write_table(by_score.join(by_requests), os.path.join(out, "quality"))  # one row each
    return hosts


def return_score_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each country host's chance of returning, and whether it did in the following
    period; the quality of the scores is written under the session's shared folder."""
    t = common.tables(spark, folder)
    tagged = common.tagged(t)
    days = storage.materialize(retention.dated_hosts(tagged))
    out = storage.job_folder(spark, "return_scores", folder)
    return run_return_score_check(days, country_ops.requests_by_host(tagged), later_host_counts(spark, folder), out)


VISITOR_COHORTS_SQL = common.TIMED_CTE + """
, dated AS (
  SELECT DISTINCT country, host, CAST(local_time AS DATE) AS date
  FROM timed JOIN country_suffixes c ON ends_with(host, c.suffix) WHERE local_time IS NOT NULL
),
cohorts AS (SELECT country, host, min(date) AS cohort_date FROM dated GROUP BY country, host),
sizes AS (SELECT country, cohort_date, count(*) AS hosts FROM cohorts GROUP BY country, cohort_date)
SELECT country, cohort_date, CAST(date - cohort_date AS INTEGER) AS day_number, any_value(hosts) AS hosts,
       count(*) AS active_hosts, count(*) / any_value(hosts) * 100 AS pct
FROM dated JOIN cohorts USING (country, host) JOIN sizes USING (country, cohort_date)
GROUP BY country, cohort_date, date
"""

ACTIVE_VISITORS_SQL = common.TIMED_CTE + """
, axis AS (SELECT DISTINCT CAST(local_time AS DATE) AS log_date FROM timed WHERE local_time IS NOT NULL),
dated AS (
  SELECT DISTINCT country, host, CAST(local_time AS DATE) AS date
  FROM timed JOIN country_suffixes c ON ends_with(host, c.suffix) WHERE local_time IS NOT NULL
),
counts AS (
  SELECT c.country, log_date, count(DISTINCT host) FILTER (WHERE date = log_date) AS day_hosts,
         count(DISTINCT host) FILTER (WHERE date > log_date - 7) AS week_hosts, count(DISTINCT host) AS month_hosts
  FROM country_suffixes c CROSS JOIN axis LEFT JOIN dated d ON d.country = c.country AND date BETWEEN log_date - 29 AND log_date
  GROUP BY c.country, log_date
)
SELECT *, CASE WHEN month_hosts > 0 THEN day_hosts / month_hosts * 100 END AS day_pct FROM counts
"""

# Requests per country host in the later log.
LATER_CTE = common.PARSED_CTE + """
, later_lines AS (
  SELECT regexp_extract(coalesce(arg_max(value, received_at), ''), '(?s)^(.*) - -', 1) AS host
  FROM (SELECT file_id, line_no, received_at, coalesce(value, '') AS value FROM later_log) GROUP BY file_id, line_no
),
later_counts AS (
  SELECT country, host, count(*) AS requests FROM later_lines JOIN country_suffixes c ON ends_with(host, c.suffix)
  GROUP BY country, host
)
"""

HOST_RETENTION_REPORT_SQL = LATER_CTE + """
, hosts AS (
  SELECT country, host, b.requests AS before, a.requests AS after
  FROM host_counts b FULL JOIN later_counts a USING (country, host)
)
SELECT c.country, count(before) AS hosts_before, count(after) AS hosts_after,
       count(*) FILTER (WHERE before > 0 AND after > 0) AS returned,
       count(*) FILTER (WHERE before > 0 AND after IS NULL) AS lost,
       count(*) FILTER (WHERE before IS NULL AND after > 0) AS new,
       CASE WHEN count(before) > 0 THEN count(*) FILTER (WHERE before > 0 AND after > 0) / count(before) * 100 END AS returned_pct,
       CAST(coalesce(sum(before) FILTER (WHERE after IS NULL), 0) AS BIGINT) AS lost_requests,
       coalesce(list(host ORDER BY before DESC, host) FILTER (WHERE before > 0 AND after IS NULL), [])[1:9] AS top_lost
FROM country_suffixes c LEFT JOIN hosts h ON h.country = c.country
GROUP BY c.country
"""

RETURN_AFTER_ERRORS_SQL = LATER_CTE + """
, hosts AS (
  SELECT t.country, t.host, floor(log2(count(*))) AS level, coalesce(bool_or(status BETWEEN 400 AND 599), false) AS met,
         any_value(l.requests) IS NOT NULL AS came
  FROM tagged t LEFT JOIN later_counts l ON l.country = t.country AND l.host = t.host GROUP BY t.country, t.host
),
peers AS (SELECT country, level, avg(CAST(came AS INTEGER)) AS usual FROM hosts WHERE NOT met GROUP BY country, level),
compared AS (
  SELECT country, count(*) AS hosts, count(*) FILTER (WHERE came) AS returned, sum(usual) AS expected
  FROM hosts JOIN peers USING (country, level) WHERE met GROUP BY country
)
SELECT c.country, coalesce(hosts, 0) AS hosts, coalesce(returned, 0) AS returned, coalesce(expected, 0) AS expected,
       returned / hosts * 100 AS returned_pct, expected / hosts * 100 AS expected_pct
FROM country_suffixes c LEFT JOIN compared USING (country)
"""
