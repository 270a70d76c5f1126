"""Plans for the hour-by-day activity of the busiest hosts (question D)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import activity, countries, ranking
from hostlens.plans import common, report
from hostlens.sources import storage


def day_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day of month anywhere in the log."""
    return activity.day_range(common.requests(common.tables(spark, folder)))


def top_host_requests(spark: SparkSession, folder: str) -> DataFrame:
    """All requests of each country's busiest host. The narrow country
    requests are kept, since they are read twice: to find the hosts and to
    pick their requests."""
    tagged = common.tagged(common.tables(spark, folder))
    visits = storage.materialize(tagged.select("file_id", "line_no", "host", "country", "day_of_month", "hour_of_day"))
    busiest = ranking.top_host(countries.requests_by_host(visits))
    return activity.top_host_requests(visits, busiest).select(*visits.columns)


def activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest-host requests per day and hour, non-empty cells only."""
    return activity.activity_counts(top_host_requests(spark, folder))


def _cell_reports(spark: SparkSession, folder: str, k: int = ranking.DEFAULT_K) -> dict[str, DataFrame]:
    """All reports from one aggregate of activity cells: the log is read,
    deduplicated and counted once, and the day range, busiest hosts and
    grid all come from those cells.

    The cells (at most one row per host and active hour) are materialised
    in the shared checkpoint folder first; otherwise Catalyst would optimise
    each use of them on its own and scan the log once per use.
    """
    t = common.tables(spark, folder)
    cells = storage.materialize(report.activity_cells(t.access_log, t.country_suffixes))
    return report.report_tables(cells, t.country_suffixes, k)


def activity_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Question D: the busiest host's zero-filled hour-by-day grid."""
    return _cell_reports(spark, folder)["activity_grid"]


def activity_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The grid as a heat map: one row per hour, latest hour first."""
    reports = _cell_reports(spark, folder)
    return activity.activity_matrix(reports["activity_grid"], reports["_days"])


def activity_grids_top_hosts(spark: SparkSession, folder: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Hour-by-day grids for each of every country's k busiest hosts."""
    reports = _cell_reports(spark, folder, k)
    grids = activity.cell_grid(reports["_cells"], reports["_top"].select("country", "host_rank", "host"), reports["_days"])
    return grids.select("country", "host_rank", "host", "day_of_month", "hour_of_day", "requests")


P = common.PARSED_CTE

_BUSIEST = """
, busiest AS (SELECT country, host, requests FROM ranked_hosts WHERE host_rank = 1)
, counts AS (
  SELECT t.country, t.host, t.day_of_month, t.hour_of_day, count(*) AS requests
  FROM tagged t JOIN busiest b USING (country, host)
  WHERE t.day_of_month IS NOT NULL AND t.hour_of_day IS NOT NULL
  GROUP BY ALL
)
, grid AS (
  SELECT b.country, b.host, CAST(d.day AS INTEGER) AS day_of_month, CAST(h.hour AS INTEGER) AS hour_of_day,
         coalesce(c.requests, 0) AS requests
  FROM busiest b
  CROSS JOIN (SELECT unnest(range(min_day, max_day + 1)) AS day FROM day_bounds WHERE min_day IS NOT NULL) d
  CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h
  LEFT JOIN counts c ON c.country = b.country AND c.day_of_month = d.day AND c.hour_of_day = h.hour
)
"""

DAY_RANGE_SQL = P + "SELECT min_day, max_day FROM day_bounds"
TOP_HOST_REQUESTS_SQL = P + _BUSIEST + """
SELECT t.file_id, t.line_no, t.host, t.country, t.day_of_month, t.hour_of_day
FROM tagged t JOIN busiest b USING (country, host)
"""
ACTIVITY_COUNTS_SQL = P + _BUSIEST + "SELECT country, host, day_of_month, hour_of_day, requests FROM counts"
ACTIVITY_GRID_SQL = P + _BUSIEST + "SELECT country, host, day_of_month, hour_of_day, requests FROM grid"
ACTIVITY_MATRIX_SQL = P + _BUSIEST + """
SELECT country, host, CAST(23 - hour_of_day AS INTEGER) AS row_index, hour_of_day,
       (SELECT min_day FROM day_bounds) AS first_day,
       list(requests ORDER BY day_of_month) AS day_counts
FROM grid GROUP BY country, host, hour_of_day
"""
ACTIVITY_GRIDS_TOP_HOSTS_SQL = P + f"""
, top AS (SELECT country, host_rank, host FROM ranked_hosts WHERE host_rank <= {ranking.DEFAULT_K})
, counts AS (
  SELECT t.country, t.host, t.day_of_month, t.hour_of_day, count(*) AS requests
  FROM tagged t JOIN top USING (country, host)
  WHERE t.day_of_month IS NOT NULL AND t.hour_of_day IS NOT NULL
  GROUP BY ALL
)
SELECT p.country, p.host_rank, p.host, CAST(d.day AS INTEGER) AS day_of_month,
       CAST(h.hour AS INTEGER) AS hour_of_day, coalesce(c.requests, 0) AS requests
FROM top p
CROSS JOIN (SELECT unnest(range(min_day, max_day + 1)) AS day FROM day_bounds WHERE min_day IS NOT NULL) d
CROSS JOIN (SELECT unnest(range(0, 24)) AS hour) h
LEFT JOIN counts c ON c.country = p.country AND c.host = p.host AND c.day_of_month = d.day
                  AND c.hour_of_day = h.hour
"""
