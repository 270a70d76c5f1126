"""Returning visitors, over made-up logs with answers worked by hand or by plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hostlens.operators import countries, parse, retention
from hostlens.plans.retention import run_host_retention, run_return_score_check
from hostlens.sources.storage import default_folder
from tests.conftest import clf_line, countries_df, deliveries


def tagged(spark, lines):
    return countries.tag_country(parse.parse_log(deliveries(spark, lines)), countries_df(spark))


def test_cohorts(spark):
    visits = {"a.de": [1, 1, 2, 4], "b.de": [1, 4], "c.de": [2, 5], "A.de": [1], "x.ca": [30], "none.org": [1]}
    lines = [clf_line(h, d) for h, days in visits.items() for d in days] + [clf_line("a.de", 1).replace("Jul", "bad")]
    rows = retention.visitor_cohorts(tagged(spark, lines)).select("country", F.dayofmonth("cohort_date"), "day_number", "hosts", "active_hosts", "pct").collect()
    assert sorted((*r[:5], round(r.pct, 6)) for r in rows) == [
        ("Canada", 30, 0, 1, 1, 100.0),
        ("Germany", 1, 0, 3, 3, 100.0), ("Germany", 1, 1, 3, 1, 33.333333), ("Germany", 1, 3, 3, 2, 66.666667),
        ("Germany", 2, 0, 1, 1, 100.0), ("Germany", 2, 3, 1, 1, 100.0),
    ]
    dated = retention.dated_hosts(tagged(spark, lines)).select("country", "host").distinct().count()
    assert sum(r.active_hosts for r in rows if r.day_number == 0) == dated


def test_active_visitors_equal_counting_each_span(spark):
    """July has 31 days and no traffic at all on some."""
    pick = random.Random(9)
    visits = [(f"h{pick.randrange(40)}.{pick.choice(['de', 'ca', 'org'])}", pick.choice([1, 2, 5, 6, 13, 20, 28, 31])) for _ in range(150)]
    requests = parse.parse_log(deliveries(spark, [clf_line(h, d) for h, d in visits]))
    rows = retention.active_visitors(retention.visit_days(requests, countries_df(spark)), countries_df(spark))
    found = {(r.country, r.log_date.day): r[2:] for r in rows.collect()}
    assert len(found) == 3 * len({d for _, d in visits})
    for (country, day), counts in found.items():
        suffix = {"Germany": "de", "Canada": "ca", "Singapore": "sg"}[country]
        spans = [len({h for h, d in visits if h.endswith(suffix) and day - n < d <= day}) for n in (1, 7, 30)]
        assert counts == (*spans, pytest.approx(spans[0] / spans[2] * 100) if spans[2] else None)


def test_return_after_errors(spark):
    """Hosts with 2 or 3 requests are peers, those with 1 and with 4 are not."""
    ok, bad = {"status": "200"}, {"status": "503"}
    hosts = {"e1.de": [ok, bad], "e2.de": [bad, ok, ok], "p1.de": [ok] * 2, "p2.de": [ok] * 3, "p3.de": [ok, {"status": "-"}], "e3.de": [bad], "e4.de": [bad] * 4, "e5.ca": [bad] * 2}
    before = tagged(spark, [clf_line(h, **kind) for h, kinds in hosts.items() for kind in kinds])
    after = countries.requests_by_host(tagged(spark, [clf_line(h) for h in ("e1.de", "p1.de", "e3.de", "e5.ca")]))
    rows = {r.country: r[1:] for r in retention.return_after_errors(before, after, countries_df(spark)).collect()}
    assert rows["Germany"] == (2, 1, pytest.approx(2 / 3), 50.0, pytest.approx(100 / 3))
    assert rows["Canada"] == rows["Singapore"] == (0, 0, 0.0, None, None)


def test_periods_compared_and_rerun(spark):
    lost = [f"lost{i:02d}.de" for i in range(11)]
    before = [clf_line(h) for h in lost for _ in range(3 if h == "lost07.de" else 1)] + [clf_line("back.de")] * 5 + [clf_line("back.ca")]
    after = [clf_line("back.de"), clf_line("Back.ca"), clf_line("new.de")]
    out = default_folder(spark, "test", "host-retention")
    for _ in range(2):
        counts = [countries.requests_by_host(tagged(spark, lines)) for lines in (before, after)]
        rows = {r.country: r[1:] for r in run_host_retention(*counts, countries_df(spark), out).collect()}
    assert rows == {
        "Germany": (12, 2, 1, 11, 1, 1 / 12 * 100, 13, ["lost07.de", *[h for h in lost if h != "lost07.de"][:8]]),
        "Canada": (1, 1, 0, 1, 1, 0.0, 1, ["back.ca"]),
        "Singapore": (0, 0, 0, 0, 0, None, 0, []),
    }
    hosts = {(r.country, r.host): r[2:] for r in spark.read.parquet(out).collect()}
    assert len(hosts) == 15 and hosts["Germany", "back.de"] == (5, 1, "returned") and hosts["Canada", "Back.ca"] == (0, 1, "new")


def test_share_in_order_equals_all_pairs(spark):
    pick = random.Random(3)
    rows = [(pick.randrange(9), pick.random() < 0.4) for _ in range(200)]
    pairs = [(a > b) + (a == b) / 2 for a, came in rows if came for b, other in rows if not other]
    table = spark.createDataFrame(rows, "value int, returned boolean")
    assert retention.share_in_order(table, "value").first().share == pytest.approx(sum(pairs) / len(pairs))
    assert retention.share_in_order(table.where("returned"), "value").first().share is None


def test_scores_learn_who_returns_and_ignore_the_later_log(spark):
    """Regular hosts visit every other day; passers-by once, on any day."""
    pick = random.Random(6)
    regular = {f"r{i}.de": [d for d in range(1 + i % 2, 29, 2)] for i in range(60)}
    passing = {f"p{i}.ca": [pick.randrange(1, 29)] for i in range(200)}
    lines = [clf_line(h, d) for h, days in (regular | passing).items() for d in days] + [clf_line("undated.de").replace("Jul", "x")]
    log = tagged(spark, lines)
    days, before = retention.dated_hosts(log), countries.requests_by_host(log)
    after = countries.requests_by_host(tagged(spark, [clf_line(h) for h in regular] + [clf_line("p0.ca")]))
    out = default_folder(spark, "test", "return-scores")
    rows = {r.host: r for r in run_return_score_check(days, before, after, out).collect()}
    assert len(rows) == 261 and all(0 <= r.score <= 1 for r in rows.values())
    assert {h for h, r in rows.items() if r.returned} == {*regular, "p0.ca"} and rows["undated.de"].score == 0
    assert spark.read.parquet(f"{out}/quality").first().by_score > 0.9
    again = {r.host: r.score for r in run_return_score_check(days.repartition(7), before, after.limit(1), out).collect()}
    assert again == {h: r.score for h, r in rows.items()}
