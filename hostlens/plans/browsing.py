"""Plans for page routes, bursts, broken pages and silent servers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import browsing, timeline
from hostlens.plans import common
from hostlens.sources import storage
from hostlens.sources.tables import LogTables


def request_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time of every request, on the server's clock and as an instant."""
    return timeline.request_time(common.requests(common.tables(spark, folder)))


def page_flow(spark: SparkSession, folder: str, max_gap_minutes: int = 30) -> DataFrame:
    """Which page visitors of each country open next after each page."""
    t = common.tables(spark, folder)
    return browsing.page_flow(browsing.page_views(t.access_log, t.country_suffixes), max_gap_minutes)


def request_bursts(spark: SparkSession, folder: str, window_seconds: int = 60) -> DataFrame:
    """The most requests each host sent within any one minute, and when."""
    return browsing.request_bursts(common.requests(common.tables(spark, folder)), window_seconds)


def broken_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that were not found, as a repair list."""
    return browsing.broken_pages(common.tables(spark, folder).access_log)


def site_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, hosts and bytes of every folder of the site per country."""
    return browsing.site_sections(common.tagged(common.tables(spark, folder)))


def run_server_silences(tables: LogTables, out: str, min_minutes: int = 60) -> DataFrame:
    """Write the table of silences to ``out``, replacing an earlier one, and return
    the summary per server. The log is read once for both."""
    seconds = storage.materialize(browsing.server_seconds(tables.access_log, tables.log_files))
    storage.write_table(browsing.silences(seconds, min_minutes), out)
    return browsing.server_silences(seconds, min_minutes)


def server_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Spans in which a server logged nothing, written under the session's shared
    folder, and their summary per server."""
    return run_server_silences(common.tables(spark, folder), os.path.join(storage.job_folder(spark, "server_silences", folder), "silences"))


T = common.TIMED_CTE

REQUEST_TIME_SQL = T + "SELECT file_id, line_no, local_time, utc_time FROM timed"

PAGE_FLOW_SQL = T + """
, pages AS (
  SELECT c.country, host, file_id, line_no, utc_time, string_split(request, ' ')[2] AS page
  FROM timed JOIN country_suffixes c ON ends_with(host, c.suffix)
  WHERE utc_time IS NOT NULL
),
steps AS (
  SELECT country, host, page AS from_page, lead(page) OVER w AS to_page, lead(utc_time) OVER w - utc_time AS gap
  FROM pages
  WHERE page <> '' AND lower(right(page, 4)) <> '.gif'
  WINDOW w AS (PARTITION BY country, host ORDER BY utc_time, file_id, line_no)
),
moves AS (
  SELECT country, from_page, to_page, count(*) AS moves, count(DISTINCT host) AS hosts
  FROM steps WHERE gap <= INTERVAL 30 MINUTE
  GROUP BY country, from_page, to_page
)
SELECT country, from_page, to_page, moves, hosts,
       moves / sum(moves) OVER (PARTITION BY country, from_page) * 100 AS pct
FROM moves
"""

REQUEST_BURSTS_SQL = T + """
, windows AS (
  SELECT host, utc_time, count(*) OVER (PARTITION BY host ORDER BY utc_time
         RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS held
  FROM timed WHERE host <> '' AND utc_time IS NOT NULL
),
peaks AS (SELECT host, count(*) AS requests, max(held) AS peak_requests FROM windows GROUP BY host)
SELECT host, any_value(requests) AS requests, any_value(peak_requests) AS peak_requests, min(utc_time) AS peak_start
FROM peaks JOIN windows USING (host) WHERE held = peak_requests GROUP BY host
"""

BROKEN_PAGES_SQL = T + """
, pages AS (
  SELECT string_split(request, ' ')[2] AS page, count(*) FILTER (WHERE status = 404) AS failures,
         count(DISTINCT host) FILTER (WHERE status = 404 AND host <> '') AS hosts,
         max(utc_time) FILTER (WHERE status = 404) AS last_failure,
         max(utc_time) FILTER (WHERE status IN (200, 304)) AS last_success
  FROM timed GROUP BY 1
)
SELECT *, CASE WHEN last_failure IS NOT NULL THEN coalesce(last_success < last_failure, true) END AS still_broken
FROM pages WHERE page <> '' AND failures > 0
"""

SERVER_SILENCES_SQL = T + """
, lines AS (SELECT server, local_time FROM timed JOIN log_files USING (file_id) WHERE local_time IS NOT NULL),
gaps AS (
  SELECT server, lag(local_time) OVER (PARTITION BY server ORDER BY local_time) AS since, local_time AS until
  FROM (SELECT DISTINCT server, local_time FROM lines)
),
sized AS (SELECT *, date_diff('second', since, until) AS size FROM gaps WHERE since IS NOT NULL),
longest AS (SELECT * FROM sized QUALIFY row_number() OVER (PARTITION BY server ORDER BY size DESC, since) = 1)
SELECT l.server, l.lines,
       (SELECT count(*) FROM sized s WHERE s.server = l.server AND size >= 3600) AS silences,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM sized s WHERE s.server = l.server AND size >= 3600) AS silent_seconds,
       g.size AS longest_seconds, g.since AS longest_from, g.until AS longest_until
FROM (SELECT server, count(*) AS lines FROM lines GROUP BY server) l LEFT JOIN longest g USING (server)
"""

SITE_SECTIONS_SQL = common.PARSED_CTE + """
, pages AS (SELECT country, host, bytes, string_split(string_split(request, ' ')[2], '?')[1] AS page FROM tagged),
folders AS (
  SELECT country, host, bytes, page[1:i] AS folder
  FROM (SELECT *, unnest(range(1, length(page) + 1)) AS i FROM pages WHERE starts_with(page, '/'))
  WHERE page[i] = '/'
),
sections AS (
  SELECT country, folder, count(*) AS requests, count(DISTINCT host) AS unique_hosts, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS known_bytes
  FROM folders GROUP BY country, folder
)
SELECT s.*, s.requests / r.requests * 100 AS pct
FROM sections s JOIN sections r ON r.country = s.country AND r.folder = '/'
"""
