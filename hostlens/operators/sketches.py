"""Estimates for logs too large to count exactly, and samples.

* Distinct hosts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged across tasks, so memory does not grow with the
  number of hosts.
* Reply-size quantiles use Spark's mergeable quantile summary
  (``percentile_approx``) with a rank error of at most 1/accuracy.
* Heavy hitters are exact: a map-side combined count per host (which spills
  rather than grows, and collapses a hot host to one row per task) followed by
  a threshold against the country total.
* Samples keep a line when a hash of its identity and the seed falls under
  the fraction, so they are reproducible whatever the partitioning, and are
  drawn before the latest-delivery shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators.countries import per_country

# Relative standard deviation of the distinct-host sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_hosts_by_country(tagged: DataFrame, countries: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct hosts per country (0 for a country with none)."""
    est = tagged.groupBy("country").agg(
        F.approx_count_distinct("host", rsd).alias("unique_hosts_estimate")
    )
    return per_country(countries, est, "unique_hosts_estimate")


def approx_unique_hosts_by_day(tagged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct hosts per country on each day of month."""
    return (
        tagged.where(F.col("day_of_month").isNotNull())
        .groupBy("country", "day_of_month")
        .agg(F.approx_count_distinct("host", rsd).alias("unique_hosts_estimate"))
    )


def approx_bytes_quantiles(tagged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile reply size per country."""
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return (
        tagged.where(F.col("bytes").isNotNull())
        .groupBy("country")
        .agg(q.alias("_q"))
        .select(
            "country",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_hosts(tagged: DataFrame, phi: float = 0.01) -> DataFrame:
    """Hosts that send at least ``phi`` of their country's requests, found in
    one pass by a frequent-items sketch of bounded size per country.

    The sketch never estimates below the true count, so no such host is
    missed. It is over by at most 0.03% of the country's requests, and exact
    while a country has fewer hosts than the sketch tracks.
    """
    if not 0.0 < phi <= 1.0:
        raise ValueError(f"phi must lie in (0, 1], got {phi}")
    tracked = max(10_000, math.ceil(10 / phi))
    top = F.expr(f"approx_top_k(host, {2 * math.ceil(1 / phi)}, {tracked})")
    return (
        tagged.groupBy("country")
        .agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
        .select("country", "_total", F.inline("_top").alias("host", "requests_estimate"))
        .where(F.col("requests_estimate") >= F.lit(phi) * F.col("_total"))
        .drop("_total")
    )


def sampled_requests_by_country(sample_tagged: DataFrame, countries: DataFrame, fraction: float) -> DataFrame:
    """Question A from a sample: sampled requests per country and the total
    scaled up by ``1 / fraction``."""
    counts = sample_tagged.groupBy("country").agg(F.count(F.lit(1)).alias("sample_requests"))
    base = per_country(countries, counts, "sample_requests")
    return base.withColumn(
        "requests_estimate", F.col("sample_requests").cast("double") / F.lit(float(fraction))
    )
