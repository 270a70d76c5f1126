"""Plans that check a load: malformed lines, deliveries, lateness, periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import anomalies, completeness, validation
from hostlens.plans import common
from hostlens.sources import storage


def find_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that are not strict Common Log Format, with the reason."""
    return validation.malformed_deliveries(common.tables(spark, folder).access_log)


def malformed_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Write :func:`find_malformed_lines` to the table folder ``quarantine``
    for review and return that table. The request table keeps these lines."""
    rows = find_malformed_lines(spark, folder)
    quarantine = quarantine or storage.job_folder(spark, "malformed_lines", folder)
    storage.write_table(rows, quarantine)
    return spark.read.schema(rows.schema).parquet(quarantine)


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: deliveries, rows, repeats, lines and changed lines."""
    t = common.tables(spark, folder)
    return validation.delivery_audit(t.access_log, t.log_files)


def late_deliveries(spark: SparkSession, folder: str, max_lag_hours: float = 24.0) -> DataFrame:
    """First arrival of each file after its period, and whether it is late."""
    t = common.tables(spark, folder)
    return validation.late_deliveries(t.access_log, t.log_files, max_lag_hours)


def report_completeness(spark: SparkSession, folder: str, wait_hours: float = 24.0) -> DataFrame:
    """How complete each country's daily requests were when they fell due."""
    t = common.tables(spark, folder)
    return completeness.report_completeness(t.access_log, t.country_suffixes, wait_hours)


def unusual_hours(spark: SparkSession, folder: str, factor: float = 5.0) -> DataFrame:
    """Hours with far more or fewer requests than usual at that time of day."""
    t = common.tables(spark, folder)
    hourly = storage.materialize(anomalies.hourly_requests(common.requests(t), t.country_suffixes))
    return anomalies.unusual_hours(hourly, t.log_files, t.country_suffixes, factor)


def out_of_period_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose logged time lies outside their file's period."""
    t = common.tables(spark, folder)
    return validation.out_of_period_lines(common.requests(t), t.log_files)


P = common.PARSED_CTE

_MONTHS = "|".join(validation.MONTHS)
_TIME = f"([0-9]{{2}})/({_MONTHS})/([0-9]{{4}}):([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})"
_STRICT = f'[^ \\t\\n\\x0B\\f\\r]+ - - \\[({_TIME}) [+-][0-9]{{4}}\\] "[^"]+" [0-9]{{3}} ([0-9]+|-)'

MALFORMED_LINES_SQL = P + f"""
SELECT file_id, line_no, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN value = '' THEN 'empty'
            WHEN NOT regexp_full_match(value, '(?s){_STRICT}') THEN 'malformed'
            WHEN try_strptime(regexp_extract(value, '(?s){_STRICT}', 1), '%d/%b/%Y:%H:%M:%S') IS NULL
              THEN 'bad_time'
       END AS reason
FROM current_lines
WHERE reason IS NOT NULL
"""
DELIVERY_AUDIT_SQL = """
WITH files AS (
  SELECT file_id FROM log_files UNION SELECT file_id FROM access_log
), lines AS (
  SELECT file_id, line_no,
         count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS texts
  FROM access_log GROUP BY file_id, line_no
), stats AS (
  SELECT file_id, count(DISTINCT received_at) AS deliveries, count(*) AS rows_received,
         count(*) - count(DISTINCT (line_no, received_at)) AS repeat_rows,
         count(DISTINCT line_no) AS lines, min(received_at) AS first_received,
         max(received_at) AS last_received
  FROM access_log GROUP BY file_id
)
SELECT f.file_id, f.file_id IN (SELECT file_id FROM log_files) AS in_manifest,
       coalesce(s.deliveries, 0) AS deliveries, coalesce(s.rows_received, 0) AS rows_received,
       coalesce(s.repeat_rows, 0) AS repeat_rows, coalesce(s.lines, 0) AS lines,
       coalesce((SELECT count(*) FROM lines l WHERE l.file_id = f.file_id AND l.texts > 1), 0) AS changed_lines,
       s.first_received, s.last_received
FROM files f LEFT JOIN stats s USING (file_id)
"""
LATE_DELIVERIES_SQL = """
WITH first AS (SELECT file_id, min(received_at) AS first_received FROM access_log GROUP BY file_id),
listed AS (
  SELECT l.file_id, l.server, f.first_received, l.period_end,
         CASE WHEN regexp_full_match(l.tz_offset, '[+-][0-9]{4}')
              THEN (CASE WHEN l.tz_offset[1] = '-' THEN -1 ELSE 1 END)
                   * (CAST(l.tz_offset[2:3] AS BIGINT) * 3600 + CAST(l.tz_offset[4:5] AS BIGINT) * 60)
         END AS offset_s
  FROM log_files l LEFT JOIN first f USING (file_id)
),
lagged AS (
  SELECT *, (epoch_us(first_received) - (epoch_us(period_end) - offset_s * 1000000)) / 3600000000.0 AS lag_hours
  FROM listed
)
SELECT file_id, server, first_received, lag_hours, lag_hours > 24 AS late FROM lagged
"""
OUT_OF_PERIOD_LINES_SQL = P + f"""
, timed AS (
  SELECT file_id, line_no,
         CASE WHEN regexp_full_match(substring(ts_text, 1, 20), '{_TIME}')
              THEN try_strptime(substring(ts_text, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS line_time
  FROM parsed
)
SELECT t.file_id, t.line_no, t.line_time, l.period_start, l.period_end,
       CASE WHEN t.line_time < l.period_start THEN date_diff('second', l.period_start, t.line_time)
            ELSE date_diff('second', l.period_end, t.line_time) END AS offset_seconds
FROM timed t JOIN log_files l USING (file_id)
WHERE t.line_time IS NOT NULL AND (t.line_time < l.period_start OR t.line_time >= l.period_end)
"""

# Every delivered text of a line, not only its latest.
EVERY_VERSION_CTE = common.TIMED_CTE.replace("PARTITION BY file_id, line_no ORDER BY", "PARTITION BY file_id, line_no, received_at ORDER BY")

REPORT_COMPLETENESS_SQL = EVERY_VERSION_CTE + """
, versions AS (
  SELECT host, local_time, received_at, lead(received_at) OVER (PARTITION BY file_id, line_no ORDER BY received_at) AS replaced_at
  FROM timed
),
dated AS (
  SELECT country, CAST(local_time AS DATE) AS log_date, received_at, replaced_at,
         (date_trunc('day', local_time) + INTERVAL 48 HOUR) AT TIME ZONE 'UTC' AS due_at
  FROM versions JOIN country_suffixes c ON ends_with(host, c.suffix) WHERE local_time IS NOT NULL
),
counts AS (
  SELECT country, log_date, due_at,
         count(*) FILTER (WHERE received_at <= due_at AND (replaced_at IS NULL OR replaced_at > due_at)) AS due_requests,
         count(*) FILTER (WHERE replaced_at IS NULL) AS final_requests
  FROM dated GROUP BY country, log_date, due_at
)
SELECT *, CASE WHEN final_requests > 0 THEN due_requests / final_requests * 100 END AS pct
FROM counts WHERE due_requests > 0 OR final_requests > 0
"""

UNUSUAL_HOURS_SQL = common.TIMED_CTE + """
, counts AS (
  SELECT country, date_trunc('hour', local_time) AS hour, count(*) AS requests
  FROM timed JOIN country_suffixes c ON ends_with(host, c.suffix) WHERE local_time IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT log_date, h AS hour_of_day, log_date + to_hours(h) AS hour
  FROM (SELECT DISTINCT CAST(local_time AS DATE) AS log_date FROM timed WHERE local_time IS NOT NULL), range(24) r(h)
  WHERE EXISTS (FROM log_files WHERE period_start < log_date + to_hours(h + 1) AND period_end > log_date + to_hours(h))
),
cells AS (
  SELECT country, log_date, CAST(hour_of_day AS INTEGER) AS hour_of_day, coalesce(n.requests, 0) AS requests
  FROM country_suffixes CROSS JOIN hours LEFT JOIN counts n USING (country, hour)
),
usual AS (SELECT *, median(requests) OVER (PARTITION BY country, hour_of_day) AS usual FROM cells),
spreads AS (SELECT *, median(abs(requests - usual)) OVER (PARTITION BY country, hour_of_day) AS spread FROM usual)
SELECT country, log_date, hour_of_day, requests, usual, spread
FROM spreads WHERE abs(requests - usual) > 5 * greatest(spread, 1)
"""
