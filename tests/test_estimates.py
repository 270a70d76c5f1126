"""Estimates and samples checked against exact answers (brute force)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hostlens.operators import sketches
from hostlens.plans import estimates, traffic, common
from hostlens.sources import deliveries
from tests.conftest import sample_folder

FOLDER = sample_folder("sf0.01")


def _within(estimate, exact):
    return abs(estimate - exact) <= math.ceil(0.05 * exact)


def test_distinct_hosts_within_five_percent(spark):
    exact = {r.country: r.unique_hosts for r in traffic.unique_hosts_by_country(spark, FOLDER).collect()}
    approx = {r.country: r.unique_hosts_estimate for r in estimates.approx_unique_hosts_by_country(spark, FOLDER).collect()}
    assert exact.keys() == approx.keys()
    for country, n in exact.items():
        assert _within(approx[country], n)


def test_distinct_hosts_per_day_within_five_percent(spark):
    t = common.tables(spark, FOLDER)
    exact = (
        common.tagged(t).where("day_of_month IS NOT NULL").groupBy("country", "day_of_month")
        .agg(F.count_distinct("host").alias("n")).collect()
    )
    approx = {(r.country, r.day_of_month): r.unique_hosts_estimate
              for r in estimates.approx_unique_hosts_by_day(spark, FOLDER).collect()}
    assert len(exact) == len(approx)
    for r in exact:
        assert _within(approx[(r.country, r.day_of_month)], r.n)


def test_bytes_quantiles_are_close_in_rank(spark):
    t = common.tables(spark, FOLDER)
    sizes = {}
    for r in common.tagged(t).where("bytes IS NOT NULL").select("country", "bytes").collect():
        sizes.setdefault(r.country, []).append(r.bytes)
    got = {r.country: r for r in estimates.approx_bytes_quantiles(spark, FOLDER).collect()}
    assert got.keys() == sizes.keys()
    for country, values in sizes.items():
        values.sort()
        n = len(values)
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (country, q, v)
            assert any(abs(p - q * n) <= slack for p in positions), (country, q, v)


def test_heavy_hitters(spark):
    exact = traffic.requests_by_host(spark, FOLDER).collect()
    totals = {}
    for r in exact:
        totals[r.country] = totals.get(r.country, 0) + r.requests
    got = {(r.country, r.host): r.requests_estimate for r in estimates.approx_top_hosts(spark, FOLDER).collect()}
    for r in exact:
        share = r.requests / totals[r.country]
        if share >= 0.01:
            assert (r.country, r.host) in got
        if share < 0.009:
            assert (r.country, r.host) not in got
        if (r.country, r.host) in got:
            assert abs(got[(r.country, r.host)] - r.requests) <= 0.001 * totals[r.country]


def test_top_hosts_stay_within_bounds_beyond_the_sketch_size(spark):
    """40,000 rare hosts, more than the sketch tracks, and hosts around the threshold."""
    heavy = {"a.de": 9_000, "b.de": 2_100, "c.de": 1_300, "d.de": 1_000}
    rows = spark.range(80_000).selectExpr("'Germany' AS country", "concat('h', id % 40000, '.de') AS host")
    for host, n in heavy.items():
        rows = rows.union(spark.range(n).selectExpr("'Germany'", f"'{host}'"))
    total = 80_000 + sum(heavy.values())
    got = {r.host: r.requests_estimate for r in sketches.approx_top_hosts(rows, 0.02).collect()}
    assert set(got) == {"a.de", "b.de"}
    assert all(abs(n - heavy[host]) <= 0.001 * total for host, n in got.items())


def test_sample_size_and_reproducibility(spark):
    t = common.tables(spark, FOLDER)
    n = deliveries.current_log_lines(t.access_log).count()
    f = 0.05
    a = estimates.sample_log_lines(spark, FOLDER, f, 7)
    b = deliveries.sample_log_lines(t.access_log.repartition(5), f, 7)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert abs(len(rows_a) - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert len({(r[0], r[1]) for r in rows_a}) == len(rows_a)
    other = estimates.sample_log_lines(spark, FOLDER, f, 8).collect()
    assert sorted(tuple(r) for r in other) != rows_a


def test_sampled_requests_by_country(spark):
    f = 0.1
    exact = {r.country: r.requests for r in traffic.requests_by_country(spark, FOLDER).collect()}
    for r in estimates.sampled_requests_by_country(spark, FOLDER, f, 3).collect():
        n = exact[r.country]
        assert abs(r.sample_requests - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1
        assert r.requests_estimate == r.sample_requests / f
