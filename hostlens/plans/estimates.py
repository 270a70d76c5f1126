"""Plans for estimates and samples of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.operators import sketches
from hostlens.plans import common
from hostlens.sources import deliveries

DEFAULT_FRACTION = 0.01
DEFAULT_SEED = 42


def approx_unique_hosts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per country."""
    t = common.tables(spark, folder)
    return sketches.approx_unique_hosts_by_country(common.tagged(t), t.country_suffixes)


def approx_unique_hosts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hosts per country per day of month."""
    return sketches.approx_unique_hosts_by_day(common.tagged(common.tables(spark, folder)))


def approx_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate reply-size percentiles per country."""
    return sketches.approx_bytes_quantiles(common.tagged(common.tables(spark, folder)))


def approx_top_hosts(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    """Hosts sending at least phi of their country's requests."""
    return sketches.approx_top_hosts(common.tagged(common.tables(spark, folder)), phi)


def sample_log_lines(
    spark: SparkSession, folder: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A reproducible random sample of the log's lines."""
    return deliveries.sample_log_lines(common.tables(spark, folder).access_log, fraction, seed)


def sampled_requests_by_country(
    spark: SparkSession, folder: str, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Question A estimated from a sample of the log."""
    t = common.tables(spark, folder)
    sampled = deliveries.sample_deliveries(t.access_log, fraction, seed)
    tagged = country_ops.tag_country(parse_ops.parse_deliveries(sampled), t.country_suffixes)
    return sketches.sampled_requests_by_country(tagged, t.country_suffixes, fraction)


P = common.PARSED_CTE

# Exact heavy hitters at the default phi: what approx_top_hosts returns while
# a country has fewer hosts than its sketch tracks.
APPROX_TOP_HOSTS_SQL = P + """
SELECT h.country, h.host, h.requests AS requests_estimate
FROM host_counts h JOIN country_totals t USING (country)
WHERE h.requests >= 0.01 * t.total
"""
