"""Reports over small logs built by the tests: ties, short countries, empty
input and gaps. Every host and line is invented for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from hostlens.operators import activity, countries, parse, profiles, ranking
from tests.conftest import clf_line, countries_df, deliveries


def _reports(spark, lines, country_rows=None):
    log = deliveries(spark, lines)
    cmap = countries_df(spark) if country_rows is None else countries_df(spark, country_rows)
    requests = parse.parse_log(log)
    tagged = countries.tag_country(requests, cmap)
    counts = countries.requests_by_host(tagged)
    return requests, tagged, counts, cmap


def test_ties_break_by_host_name(spark):
    hosts = [f"h{i:02d}.example.de" for i in range(11)]
    _, _, counts, cmap = _reports(spark, [clf_line(h) for h in reversed(hosts)])
    top = ranking.top_hosts(counts).orderBy("host_rank").collect()
    assert [r.host for r in top] == hosts[:9]
    rest = ranking.share_breakdown(counts, cmap).where("host_rank = 10").collect()[0]
    assert (rest.host, rest.requests) == ("Remaining German Host Requests", 2)


def test_fewer_hosts_than_k_and_zero_remainder(spark):
    lines = [clf_line("a.x.ca")] * 3 + [clf_line("b.x.ca")] * 2 + [clf_line("c.x.ca")]
    _, _, counts, cmap = _reports(spark, lines)
    rows = ranking.share_breakdown(counts, cmap).orderBy("host_rank").collect()
    assert [(r.host_rank, r.host, r.requests) for r in rows] == [
        (1, "a.x.ca", 3), (2, "b.x.ca", 2), (3, "c.x.ca", 1), (10, "Remaining Canada Host Requests", 0)
    ]
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9
    assert rows[-1].pct == 0.0


def test_country_without_requests(spark):
    requests, tagged, counts, cmap = _reports(spark, [clf_line("a.x.de"), clf_line("10.0.0.1")])
    by_country = {r.country: r.requests for r in countries.requests_by_country(tagged, cmap).collect()}
    assert by_country == {"Germany": 1, "Canada": 0, "Singapore": 0}
    uniq = {r.country: r.unique_hosts for r in countries.unique_hosts_by_country(counts, cmap).collect()}
    assert uniq == {"Germany": 1, "Canada": 0, "Singapore": 0}
    assert {r.country for r in ranking.share_breakdown(counts, cmap).collect()} == {"Germany"}
    grid = activity.activity_grid(tagged, counts, activity.day_range(requests))
    assert {r.country for r in grid.collect()} == {"Germany"}


def test_empty_log(spark):
    requests, tagged, counts, cmap = _reports(spark, [])
    assert [r.requests for r in countries.requests_by_country(tagged, cmap).collect()] == [0, 0, 0]
    days = activity.day_range(requests).collect()
    assert [(r.min_day, r.max_day) for r in days] == [(None, None)]
    assert ranking.share_breakdown(counts, cmap).count() == 0
    assert activity.activity_grid(tagged, counts, activity.day_range(requests)).count() == 0
    rollup = profiles.country_day_hour_rollup(tagged).collect()
    assert [(r.level, r.requests) for r in rollup] == [("all", 0)]


def test_grid_over_whole_log_day_range(spark):
    lines = [clf_line("busy.x.sg", day=3, hour=h) for h in (0, 5, 5, 23)]
    lines += [clf_line("10.0.0.1", day=1), clf_line("10.0.0.2", day=5)]
    requests, tagged, counts, _ = _reports(spark, lines)
    days = activity.day_range(requests)
    grid = activity.activity_grid(tagged, counts, days).collect()
    assert len(grid) == 24 * 5
    cells = {(r.day_of_month, r.hour_of_day): r.requests for r in grid}
    assert cells[(3, 5)] == 2 and cells[(3, 0)] == 1 and cells[(3, 23)] == 1 and cells[(1, 0)] == 0
    assert sum(cells.values()) == 4
    matrix = activity.activity_matrix(activity.activity_grid(tagged, counts, days), days)
    rows = {r.hour_of_day: r for r in matrix.collect()}
    assert len(rows) == 24 and rows[23].row_index == 0 and rows[5].day_counts == [0, 0, 2, 0, 0]
    assert rows[5].first_day == 1


def test_remainder_largest_slice_comes_first(spark):
    lines = [clf_line(f"h{i}.x.de") for i in range(30)] + [clf_line("h0.x.de")] * 2
    _, _, counts, cmap = _reports(spark, lines)
    ordered = ranking.share_order(ranking.share_breakdown(counts, cmap))
    first = ordered.where("position = 1").collect()[0]
    assert first.host_rank == 10 and first.requests == 21


def test_label_rounds_half_to_even(spark):
    lines = [clf_line("one.x.de")] + [clf_line(f"h{i}.x.de") for i in range(31)]
    _, _, counts, cmap = _reports(spark, lines)
    labels = ranking.share_labels(ranking.share_breakdown(counts, cmap, k=32))
    label = labels.where(F.col("host") == "one.x.de").collect()[0].label
    assert label == "one.x.de - 3.12 %"
    full = _reports(spark, [clf_line("only.x.de")])
    one = ranking.share_labels(ranking.share_breakdown(full[2], full[3])).where("host_rank = 1").collect()[0]
    assert one.label == "only.x.de - 100.00 %"


def test_suffix_rule_is_exact(spark):
    lines = [clf_line(h) for h in ("a.de", "b.DE", "c.de.", "192.168.0.1", "d.sg", "x.ca")]
    lines.append('e.de  - - [01/Jul/2025:00:00:00 -0400] "GET / HTTP/1.0" 200 1')
    _, tagged, _, cmap = _reports(spark, lines)
    assert {r.host for r in tagged.collect()} == {"a.de", "d.sg", "x.ca"}
    near = countries.case_mismatched_hosts(parse.parse_log(deliveries(spark, lines)), cmap)
    assert {(r.country, r.host) for r in near.collect()} == {
        ("Germany", "b.DE"), ("Germany", "c.de."), ("Germany", "e.de ")
    }


def test_long_suffix_map(spark):
    lines = [clf_line(h) for h in ("a.de", "b.co.uk", "c.uk", "d.sg")]
    rows = [("Germany", ".de", "German"), ("Britain", ".co.uk", "British"), ("Singapore", ".sg", "Singapore")]
    rows = [(f"Land {i}", f".l{i}x", "Land") for i in range(300)] + rows
    _, tagged, _, _ = _reports(spark, lines, rows)
    assert {(r.host, r.country) for r in tagged.collect()} == {
        ("a.de", "Germany"), ("b.co.uk", "Britain"), ("d.sg", "Singapore")
    }


def test_running_rank_spans_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rows = [("A", f"h{i:04d}", (i * 7919) % 13) for i in range(400)] + [("B", "z", 5)]
        df = spark.createDataFrame(rows, "country string, host string, requests bigint")
        got = ranking.host_share_of_country(df).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(rows, key=lambda r: (r[0], -r[2], r[1]))
    ranks, running, last = {}, 0, None
    for country, host, n in expected:
        if country != last:
            running, pos, last = 0, 0, country
        running += n
        pos += 1
        ranks[(country, host)] = (pos, running)
    totals = {"A": sum(r[2] for r in rows if r[0] == "A"), "B": 5}
    for r in got:
        pos, run = ranks[(r.country, r.host)]
        assert r.host_rank == pos
        assert abs(r.cum_pct - run / totals[r.country] * 100) < 1e-9


def test_host_sessions_match_brute_force(spark):
    import datetime as dt
    import random

    from hostlens.operators import sessions

    rng = random.Random(5)
    events = {}
    lines = []
    for host in ("a.x.de", "b.x.de", "c.x.ca"):
        t = dt.datetime(2025, 6, 29, 22, 0)
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 120]))
            events.setdefault(host, []).append(t)
            stamp = t.strftime("%d/%b/%Y:%H:%M:%S")
            lines.append(f'{host} - - [{stamp} -0400] "GET / HTTP/1.0" 200 1')
    lines += [clf_line("a.x.de").replace("01/Jul/2025:00:00:00", "bad"), clf_line("10.0.0.1")]
    got = {r.host: r for r in sessions.host_sessions(_reports(spark, lines)[1]).collect()}
    for host, times in events.items():
        minutes = sorted({int(t.timestamp() // 60) for t in times})
        cuts, start = [], minutes[0]
        for prev, cur in zip(minutes, minutes[1:]):
            if cur - prev > 30:
                cuts.append((start, prev))
                start = cur
        cuts.append((start, minutes[-1]))
        row = got[host]
        assert row.sessions == len(cuts)
        assert row.longest_session_minutes == max(e - s + 1 for s, e in cuts)
        assert abs(row.mean_session_minutes - sum(e - s + 1 for s, e in cuts) / len(cuts)) < 1e-9
        assert row.requests == len(times)


def test_top_paths_by_host_match_brute_force(spark):
    import random
    from collections import Counter

    rng = random.Random(11)
    requests = ["GET /a.html HTTP/1.0", "GET /b.gif HTTP/1.0", "POST /a.html HTTP/1.0", "GET /c", "GET", "",
                "GET  /double-space HTTP/1.0", "HEAD /b.gif HTTP/1.0"]
    hosts = [f"h{i:02d}.x.de" for i in range(12)] + ["one.x.ca", "two.x.ca"]
    picked = [(rng.choice(hosts), rng.choice(requests)) for _ in range(400)]
    lines = [f'{h} - - [01/Jul/2025:00:00:00 -0400] "{r}" 200 1' for h, r in picked]
    lines += [clf_line("10.0.0.1"), "", None]
    got = ranking.top_paths_by_host(_reports(spark, lines)[1], 3, 2).collect()

    def path(request):
        words = request.split(" ")
        return words[1] if len(words) > 1 and words[1] else request

    expected = []
    for suffix, country in ((".de", "Germany"), (".ca", "Canada")):
        per_host = Counter(h for h, _ in picked if h.endswith(suffix))
        ranked = sorted(per_host.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        for host_rank, (host, total) in enumerate(ranked, 1):
            paths = Counter(path(r) for h, r in picked if h == host)
            paths.pop("", None)
            for path_rank, (p, n) in enumerate(sorted(paths.items(), key=lambda kv: (-kv[1], kv[0]))[:2], 1):
                expected.append((country, host_rank, host, total, path_rank, p, n, n / total * 100))
    rows = sorted((r.country, r.host_rank, r.host, r.host_requests, r.path_rank, r.path, r.requests, r.pct)
                  for r in got)
    assert len(rows) == len(expected)
    for row, want in zip(rows, sorted(expected)):
        assert row[:7] == want[:7]
        assert abs(row[7] - want[7]) < 1e-9


def test_requests_of_one_host_and_first_rows(spark):
    """A line's latest delivery alone decides whose request it is."""
    import datetime as dt

    later = dt.datetime(2025, 7, 21)
    log = deliveries(spark, [clf_line("a.de"), clf_line("b.de"), clf_line("a.de ", 2), clf_line("a.de", 3), None], file_id=2)
    log = log.union(deliveries(spark, [clf_line("b.de"), clf_line("a.de", 4)], file_id=2, received_at=later)).union(deliveries(spark, [clf_line("c.de")] * 2, file_id=9))
    rows = countries.host_requests(log.union(log), "a.de").collect()
    assert sorted((r.file_id, r.line_no, r.host, r.day_of_month) for r in rows) == [(2, 2, "a.de", 4), (2, 4, "a.de", 3)]
    assert tuple(rows[0].asDict()) == ("file_id", "line_no", *parse.REQUEST_FIELDS)
    first = parse.head_rows(log.union(log), 6)
    assert [(r.file_id, r.line_no, r.host) for r in first.collect()] == [(2, 1, "b.de"), (2, 2, "a.de"), (2, 3, "a.de "), (2, 4, "a.de"), (2, 5, ""), (9, 1, "c.de")]
    assert parse.head_rows(log, 100).count() == 7 and parse.head_rows(log.where("false")).count() == 0
