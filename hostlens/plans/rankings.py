"""Plans for the busiest hosts and their shares (questions B and C)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import ranking
from hostlens.plans import common

K = ranking.DEFAULT_K


def top_hosts(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Question B, second part: each country's k busiest hosts."""
    return ranking.top_hosts(common.host_counts(common.tables(spark, folder)), k)


def top_host(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's single busiest host."""
    return ranking.top_host(common.host_counts(common.tables(spark, folder)))


def top_host_list(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each country's top hosts as one ordered list of names."""
    return ranking.top_host_list(top_hosts(spark, folder, k))


def top_hosts_total(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Requests of each country's top k hosts together."""
    return ranking.top_hosts_total(top_hosts(spark, folder, k))


def top_host_shares(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each top host's percentage of its country's requests."""
    counts = common.host_counts(common.tables(spark, folder))
    return ranking.top_host_shares(ranking.top_hosts(counts, k), ranking.country_totals(counts))


def remainder_share(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Requests and percentage of the hosts outside each country's top k."""
    counts = common.host_counts(common.tables(spark, folder))
    return ranking.remainder_share(ranking.top_hosts(counts, k), ranking.country_totals(counts))


def share_breakdown(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Question C: top k shares plus one remainder slice per country."""
    t = common.tables(spark, folder)
    return ranking.share_breakdown(common.host_counts(t), t.country_suffixes, k)


def share_labels(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Share slices with their legend text."""
    return ranking.share_labels(share_breakdown(spark, folder, k))


def share_order(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Share slices with their legend position."""
    return ranking.share_order(share_breakdown(spark, folder, k))


def host_share_of_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every host's rank, share and running share of its country."""
    return ranking.host_share_of_country(common.host_counts(common.tables(spark, folder)))


def top_hosts_by_day(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Each country's k busiest hosts on each day of month."""
    return ranking.top_hosts_by_day(common.tagged(common.tables(spark, folder)), k)


def top_hosts_overall(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """The k busiest hosts of the whole log."""
    return ranking.top_hosts_overall(common.requests(common.tables(spark, folder)), k)


def top_requests_by_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most requested request lines within each country."""
    return ranking.top_requests_by_country(common.tagged(common.tables(spark, folder)), k)


def top_paths_by_host(spark: SparkSession, folder: str, k: int = K, k_paths: int = 5) -> DataFrame:
    """The most requested paths of each country's k busiest hosts."""
    return ranking.top_paths_by_host(common.tagged(common.tables(spark, folder)), k, k_paths)


P = common.PARSED_CTE

TOP_HOSTS_SQL = P + f"SELECT country, host_rank, host, requests FROM ranked_hosts WHERE host_rank <= {K}"
TOP_HOST_SQL = P + "SELECT country, host, requests FROM ranked_hosts WHERE host_rank = 1"
TOP_HOST_LIST_SQL = P + f"""
SELECT country, list(host ORDER BY host_rank) AS hosts
FROM ranked_hosts WHERE host_rank <= {K} GROUP BY country
"""
TOP_HOSTS_TOTAL_SQL = P + f"""
SELECT country, CAST(sum(requests) AS BIGINT) AS top_requests
FROM ranked_hosts WHERE host_rank <= {K} GROUP BY country
"""
TOP_HOST_SHARES_SQL = P + f"""
SELECT r.country, r.host_rank, r.host, r.requests, r.requests / t.total * 100 AS pct
FROM ranked_hosts r JOIN country_totals t USING (country) WHERE r.host_rank <= {K}
"""
REMAINDER_SHARE_SQL = P + f"""
SELECT t.country, CAST(t.total - s.top AS BIGINT) AS requests, (t.total - s.top) / t.total * 100 AS pct
FROM country_totals t
JOIN (SELECT country, sum(requests) AS top FROM ranked_hosts WHERE host_rank <= {K} GROUP BY country) s
USING (country)
"""
# The share breakdown (top hosts plus remainder slice) as a further CTE.
SHARE_BREAKDOWN_CTE = f"""
, breakdown AS (
  SELECT r.country, r.host_rank, r.host, r.requests, r.requests / t.total * 100 AS pct
  FROM ranked_hosts r JOIN country_totals t USING (country) WHERE r.host_rank <= {K}
  UNION ALL
  SELECT t.country, {K + 1} AS host_rank, 'Remaining ' || c.remainder_word || ' Host Requests' AS host,
         CAST(t.total - s.top AS BIGINT) AS requests, (t.total - s.top) / t.total * 100 AS pct
  FROM country_totals t
  JOIN (SELECT country, sum(requests) AS top FROM ranked_hosts WHERE host_rank <= {K} GROUP BY country) s
    USING (country)
  JOIN country_suffixes c USING (country)
)
"""
SHARE_BREAKDOWN_SQL = P + SHARE_BREAKDOWN_CTE + "SELECT country, host_rank, host, requests, pct FROM breakdown"
SHARE_LABELS_SQL = P + SHARE_BREAKDOWN_CTE + """
SELECT country, host_rank, host, requests, pct, host || ' - ' || printf('%.2f', pct) || ' %' AS label
FROM breakdown
"""
SHARE_ORDER_SQL = P + SHARE_BREAKDOWN_CTE + """
SELECT country, host_rank, host, requests, pct,
       CAST(row_number() OVER (PARTITION BY country ORDER BY requests DESC, host_rank) AS INTEGER) AS position
FROM breakdown
"""
HOST_SHARE_OF_COUNTRY_SQL = P + """
SELECT r.country, r.host_rank, r.host, r.requests, r.requests / t.total * 100 AS pct,
       sum(r.requests) OVER (PARTITION BY r.country ORDER BY r.host_rank) / t.total * 100 AS cum_pct
FROM ranked_hosts r JOIN country_totals t USING (country)
"""
TOP_HOSTS_BY_DAY_SQL = P + f"""
SELECT country, day_of_month, host_rank, host, requests FROM (
  SELECT country, day_of_month, host, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY country, day_of_month ORDER BY count(*) DESC, host) AS INTEGER)
           AS host_rank
  FROM tagged WHERE day_of_month IS NOT NULL GROUP BY country, day_of_month, host
) WHERE host_rank <= {K}
"""
TOP_HOSTS_OVERALL_SQL = P + f"""
SELECT host_rank, host, requests, requests / (SELECT count(*) FROM parsed) * 100 AS pct FROM (
  SELECT host, count(*) AS requests,
         CAST(row_number() OVER (ORDER BY count(*) DESC, host) AS INTEGER) AS host_rank
  FROM parsed WHERE host <> '' GROUP BY host
) WHERE host_rank <= {K}
"""
TOP_REQUESTS_BY_COUNTRY_SQL = P + """
SELECT country, request_rank, request, requests FROM (
  SELECT country, request, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, request) AS INTEGER)
           AS request_rank
  FROM tagged WHERE request <> '' GROUP BY country, request
) WHERE request_rank <= 10
"""
TOP_PATHS_BY_HOST_SQL = P + f"""
SELECT p.country, h.host_rank, p.host, h.host_requests, p.path_rank, p.path, p.requests,
       p.requests / h.host_requests * 100 AS pct
FROM (
  SELECT country, host, path, requests,
         CAST(row_number() OVER (PARTITION BY country, host ORDER BY requests DESC, path) AS INTEGER) AS path_rank
  FROM (
    SELECT country, host, path, count(*) AS requests FROM (
      SELECT country, host,
             CASE WHEN split_part(request, ' ', 2) <> '' THEN split_part(request, ' ', 2) ELSE request END AS path
      FROM tagged
    ) GROUP BY country, host, path
  ) WHERE path <> ''
) p
JOIN (
  SELECT country, host, CAST(count(*) AS BIGINT) AS host_requests,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, host) AS INTEGER) AS host_rank
  FROM tagged GROUP BY country, host
) h USING (country, host)
WHERE h.host_rank <= {K} AND p.path_rank <= 5
"""
