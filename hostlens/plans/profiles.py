"""Plans for country traffic profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import activity, models, profiles, sessions, validation
from hostlens.plans import common


def country_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour of day per country, all 24 hours."""
    return profiles.country_hour_profile(common.tagged(common.tables(spark, folder)))


def country_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day of month per country over the log's day range."""
    t = common.tables(spark, folder)
    return profiles.country_day_profile(common.tagged(t), activity.day_range(common.requests(t)))


def peak_hour_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of each country and its share."""
    return profiles.peak_hour_by_country(common.tagged(common.tables(spark, folder)))


def status_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status code within each country."""
    return profiles.status_by_country(common.tagged(common.tables(spark, folder)))


def bytes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Reply volume per country."""
    t = common.tables(spark, folder)
    return profiles.bytes_by_country(common.tagged(t), t.country_suffixes)


def country_day_hour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per cell with day, country and overall subtotals."""
    return profiles.country_day_hour_rollup(common.tagged(common.tables(spark, folder)))


def host_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Active days and hours, first and last day of each country host."""
    return profiles.host_active_days(common.tagged(common.tables(spark, folder)))


def requests_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per country per calendar month as written."""
    return profiles.requests_by_country_month(common.tagged(common.tables(spark, folder)))


def host_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each country host: count, mean length and requests."""
    return sessions.host_sessions(common.tagged(common.tables(spark, folder)), gap_minutes)


def country_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per country per weekday on real calendar dates."""
    tagged = common.tagged(common.tables(spark, folder))
    return profiles.country_weekday_profile(models.with_calendar(tagged))


def error_rate_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Client and server error shares of each country host."""
    return profiles.error_rate_by_host(common.tagged(common.tables(spark, folder)))


P = common.PARSED_CTE

COUNTRY_HOUR_PROFILE_SQL = P + """
SELECT c.country, CAST(h.hour AS INTEGER) AS hour_of_day, coalesce(n.requests, 0) AS requests
FROM (SELECT DISTINCT country FROM tagged) c
CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h
LEFT JOIN (SELECT country, hour_of_day, count(*) AS requests FROM tagged
           WHERE hour_of_day IS NOT NULL GROUP BY ALL) n
  ON n.country = c.country AND n.hour_of_day = h.hour
"""
COUNTRY_DAY_PROFILE_SQL = P + """
SELECT c.country, CAST(d.day AS INTEGER) AS day_of_month, coalesce(n.requests, 0) AS requests
FROM (SELECT DISTINCT country FROM tagged) c
CROSS JOIN (SELECT unnest(range(min_day, max_day + 1)) AS day FROM day_bounds WHERE min_day IS NOT NULL) d
LEFT JOIN (SELECT country, day_of_month, count(*) AS requests FROM tagged
           WHERE day_of_month IS NOT NULL GROUP BY ALL) n
  ON n.country = c.country AND n.day_of_month = d.day
"""
PEAK_HOUR_BY_COUNTRY_SQL = P + """
SELECT h.country, h.hour_of_day, h.requests, h.requests / t.total * 100 AS pct
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY requests DESC, hour_of_day) AS r
      FROM (SELECT country, hour_of_day, count(*) AS requests
            FROM tagged WHERE hour_of_day BETWEEN 0 AND 23 GROUP BY country, hour_of_day)) h
JOIN country_totals t USING (country)
WHERE h.r = 1
"""
STATUS_BY_COUNTRY_SQL = P + """
SELECT s.country, s.status, s.requests, s.requests / t.total * 100 AS pct
FROM (SELECT country, status, count(*) AS requests FROM tagged GROUP BY ALL) s
JOIN country_totals t USING (country)
"""
BYTES_BY_COUNTRY_SQL = P + """
SELECT c.country, coalesce(b.requests, 0) AS requests, coalesce(b.sized, 0) AS sized_requests,
       b.total_bytes, b.max_bytes, b.total_bytes / b.sized AS avg_bytes
FROM country_suffixes c
LEFT JOIN (SELECT country, count(*) AS requests, count(bytes) AS sized,
                  CAST(sum(bytes) AS BIGINT) AS total_bytes, max(bytes) AS max_bytes
           FROM tagged GROUP BY country) b USING (country)
"""
COUNTRY_DAY_HOUR_ROLLUP_SQL = P + """
SELECT 'cell' AS level, country, day_of_month, hour_of_day, count(*) AS requests FROM tagged GROUP BY ALL
UNION ALL
SELECT 'day', country, day_of_month, CAST(NULL AS INTEGER), count(*) FROM tagged GROUP BY country, day_of_month
UNION ALL
SELECT 'country', country, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*) FROM tagged GROUP BY country
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), count(*) FROM tagged
"""
HOST_ACTIVE_DAYS_SQL = P + """
SELECT country, host, count(*) AS requests,
       count(DISTINCT day_of_month) AS active_days,
       count(DISTINCT CASE WHEN day_of_month IS NOT NULL AND hour_of_day IS NOT NULL
                           THEN [day_of_month, hour_of_day] END) AS active_hours,
       min(day_of_month) AS first_day, max(day_of_month) AS last_day
FROM tagged GROUP BY country, host
"""
REQUESTS_BY_COUNTRY_MONTH_SQL = P + f"""
SELECT country, {common.sql_number("substring(ts_text, 8, 4)")} AS year, substring(ts_text, 4, 3) AS month,
       count(*) AS requests
FROM tagged GROUP BY ALL
"""

_TIME = validation.TIME_PATTERN
COUNTRY_WEEKDAY_PROFILE_SQL = P + f"""
, dated AS (
  SELECT country, CAST(try_strptime(substring(ts_text, 1, 20), '%d/%b/%Y:%H:%M:%S') AS DATE) AS date
  FROM tagged WHERE regexp_full_match(substring(ts_text, 1, 20), '{_TIME}')
), per_date AS (
  SELECT country, CAST(isodow(date) AS INTEGER) AS iso_weekday, strftime(date, '%a') AS weekday, date,
         count(*) AS n
  FROM dated WHERE date IS NOT NULL GROUP BY ALL
)
SELECT country, iso_weekday, weekday, CAST(sum(n) AS BIGINT) AS requests, count(*) AS dates,
       sum(n) / count(*) AS requests_per_date
FROM per_date GROUP BY country, iso_weekday, weekday
"""
ERROR_RATE_BY_HOST_SQL = P + """
SELECT country, host, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599)) / count(*) * 100 AS error_pct
FROM tagged GROUP BY country, host
"""
