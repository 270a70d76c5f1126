"""Shared steps of the query plans, in Spark and as DuckDB SQL.

Each plan function takes a session and the folder of the input tables and
returns a lazy DataFrame. The SQL constants beside them state the same answer
for DuckDB over the tables registered as views under their own names; the
tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.sources.tables import LogTables, load_tables


def tables(spark: SparkSession, folder: str) -> LogTables:
    return load_tables(spark, folder)


def requests(t: LogTables) -> DataFrame:
    """The request table with ``received_at`` (latest delivery per line)."""
    return parse_ops.parse_deliveries(t.access_log)


def tagged(t: LogTables) -> DataFrame:
    """Country requests, with every parsed field available for pruning."""
    return country_ops.tag_country(requests(t), t.country_suffixes)


def host_counts(t: LogTables) -> DataFrame:
    return country_ops.requests_by_host(tagged(t))


def sql_number(expr: str) -> str:
    """DuckDB form of the lenient number rule applied to ``expr``."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(regexp_extract({expr}, '^[+-]?[0-9]+') AS INTEGER) END"
    )


# The log (latest delivery per line), the parsed request table and the
# country requests, as DuckDB common table expressions.
PARSED_CTE = f"""
WITH current_lines AS (
  SELECT file_id, line_no, value, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY received_at DESC) AS rn
        FROM access_log)
  WHERE rn = 1
),
split_lines AS (
  SELECT file_id, line_no, received_at, value,
         regexp_extract(coalesce(value, ''), '(?s)^(.*) - -', 1) AS host,
         regexp_extract(coalesce(value, ''), '(?s)^.* - - \\[(.*)\\]', 1) AS ts_text,
         regexp_extract(coalesce(value, ''), '(?s)^.*"(.*)"', 1) AS request,
         string_split(coalesce(value, ''), ' ') AS pieces
  FROM current_lines
),
parsed AS (
  SELECT file_id, line_no, received_at, value, host, ts_text, request,
         {sql_number("CASE WHEN len(pieces) >= 2 THEN pieces[-2] END")} AS status,
         {sql_number("pieces[-1]")} AS bytes,
         {sql_number("substring(ts_text, 1, 2)")} AS day_of_month,
         {sql_number("substring(ts_text, 13, 2)")} AS hour_of_day
  FROM split_lines
),
tagged AS (
  SELECT p.*, c.country
  FROM parsed p JOIN country_suffixes c ON ends_with(p.host, c.suffix)
),
host_counts AS (
  SELECT country, host, count(*) AS requests FROM tagged GROUP BY country, host
),
ranked_hosts AS (
  SELECT country, host, requests,
         CAST(row_number() OVER (PARTITION BY country ORDER BY requests DESC, host) AS INTEGER) AS host_rank
  FROM host_counts
),
country_totals AS (
  SELECT country, sum(requests) AS total FROM host_counts GROUP BY country
),
day_bounds AS (
  SELECT min(day_of_month) AS min_day, max(day_of_month) AS max_day FROM parsed
)
"""

# The parsed requests with their time on the server's clock and as an instant.
TIMED_CTE = PARSED_CTE + """
, clocks AS (
  SELECT *, CASE WHEN regexp_full_match(substring(ts_text, 1, 20),
                   '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND substring(ts_text, 8, 4) <> '0000'
            THEN try_strptime(substring(ts_text, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS local_time,
         CASE WHEN regexp_full_match(substring(ts_text, 21, 6), ' [+-][0-9]{4}')
            THEN to_seconds((CASE WHEN substring(ts_text, 22, 1) = '-' THEN -60 ELSE 60 END)
                 * (60 * CAST(substring(ts_text, 23, 2) AS INTEGER) + CAST(substring(ts_text, 25, 2) AS INTEGER))) END AS zone
  FROM parsed
),
timed AS (SELECT *, local_time - zone AS utc_time FROM clocks)
"""
