"""Routes, bursts, silences and completeness against plain Python, over made-up logs in
which one host or server holds most lines and events cross the borders of time slices."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hostlens.operators import anomalies, browsing, completeness, countries, parse, timeline
from hostlens.plans.browsing import run_server_silences
from hostlens.sources.storage import default_folder
from hostlens.sources.tables import LogTables
from tests.conftest import COUNTRIES, DELIVERY_SCHEMA, clf_line, countries_df, deliveries

START = dt.datetime(2025, 6, 30, 20, 0)
UTC = dt.timezone.utc


def stamp(time: dt.datetime, zone: str = "-0400") -> str:
    return f"{time:%d/%b/%Y:%H:%M:%S} {zone}"


def line(host: str, time: dt.datetime, request: str = "GET / HTTP/1.0", status: int = 200, zone: str = "-0400") -> str:
    return f'{host} - - [{stamp(time, zone)}] "{request}" {status} 10'


@pytest.fixture(scope="module")
def events():
    """(host, local time, page) in random order; a proxy sends nine of ten."""
    pick = random.Random(8)
    pages = ["/", "/a.html", "/b.html?x=1", "/pic.GIF", ""]
    out = [("proxy.x.de", START + dt.timedelta(seconds=pick.randrange(6 * 3600)), pick.choice(pages)) for _ in range(900)]
    out += [(f"h{pick.randrange(12)}.x.{pick.choice(['de', 'ca', 'org'])}", START + dt.timedelta(seconds=pick.randrange(40 * 3600)), pick.choice(pages)) for _ in range(100)]
    return out


@pytest.fixture(scope="module")
def log(spark, events):
    return deliveries(spark, [line(h, t, f"GET {p} HTTP/1.0") for h, t, p in events]).repartition(4)


def test_page_flow_equals_walking_each_host(spark, log, events):
    suffixes = {s: c for c, s, _ in COUNTRIES}
    visits = defaultdict(list)
    for number, (host, time, page) in enumerate(events):
        country = suffixes.get("." + host.rsplit(".", 1)[1])
        if country and page and not page.lower().endswith(".gif"):
            visits[country, host].append((time, number, page))
    moves = defaultdict(Counter)
    for (country, host), seen in visits.items():
        seen.sort()
        for (t, _, a), (u, _, b) in zip(seen, seen[1:], strict=False):
            if u - t <= dt.timedelta(minutes=10):
                moves[country, a, b][host] += 1
    leaving = Counter()
    for (country, a, _), hosts in moves.items():
        leaving[country, a] += hosts.total()
    expected = sorted((*k, h.total(), len(h), round(h.total() / leaving[k[:2]] * 100, 9)) for k, h in moves.items())
    found = browsing.page_flow(browsing.page_views(log, countries_df(spark)), max_gap_minutes=10).collect()
    assert sorted((*r[:5], round(r.pct, 9)) for r in found) == expected


def test_a_move_across_a_border_counts_once(spark):
    rows = spark.createDataFrame([("h", s, i, p) for i, (s, p) in enumerate([(99, "a"), (100, "b"), (199, "c"), (259, "d"), (310, "e")])], "g string, second long, no int, page string")
    found = timeline.followed(rows, ["g"], "second", ["no"], "page", within=60, length=100).collect()
    assert sorted((r.page, r.next_page) for r in found) == [("a", "b"), ("c", "d"), ("d", "e")] and len(found) == 3
    with pytest.raises(ValueError):
        timeline.in_slices(rows, "second", 10, 11)


def test_bursts_equal_sliding_a_window(log, events):
    times = defaultdict(list)
    for host, time, _ in events:
        times[host].append(time + dt.timedelta(hours=4))
    expected = {}
    for host, seen in times.items():
        held = {t: sum(t <= u < t + dt.timedelta(seconds=300) for u in seen) for t in seen}
        peak = max(held.values())
        expected[host] = (len(seen), peak, min(t for t, n in held.items() if n == peak))
    found = browsing.request_bursts(parse.parse_log(log), window_seconds=300)
    rows = found.withColumn("peak_start", F.date_format("peak_start", "yyyy-MM-dd HH:mm:ss")).collect()
    zone = found.sparkSession.conf.get("spark.sql.session.timeZone")
    assert zone in ("UTC", "Etc/UTC") and {r.host: (r[1], r[2], dt.datetime.fromisoformat(r[3])) for r in rows} == expected


def test_burst_across_midnight(spark):
    counts = spark.createDataFrame([("h", 86_390, 3), ("h", 86_399, 2), ("h", 86_401, 4), ("h", 86_450, 1)], "host string, second long, n long")
    assert [tuple(r) for r in timeline.busiest_windows(counts, "host", 60).collect()] == [("h", 10, 9, 86_390)]


def test_silences_equal_sorted_times(spark):
    day = dt.timedelta(days=1)
    busy = [START + dt.timedelta(seconds=37 * i) for i in range(400)]
    busy += [busy[-1] + dt.timedelta(hours=1), busy[-1] + 3 * day, busy[-1] + 3 * day]  # the longest gap spans whole days
    lines = [line("a.de", t) for t in busy] + ["cut", None]
    log = deliveries(spark, lines, 1).union(deliveries(spark, [line("a.de", START)] * 2, 2)).union(deliveries(spark, [line("a.de", START)], 3))
    files = spark.createDataFrame([(1, "web1"), (2, "web2"), (3, None)], "file_id long, server string")
    out = default_folder(spark, "test", "silences")
    rows = {r.server: r[1:] for r in run_server_silences(LogTables(log, files, None), out).collect()}
    last = busy[-3]
    assert rows == {
        "web1": (403, 2, 3 * 86_400, 3 * 86_400 - 3600, last, busy[-1]),
        "web2": (2, 0, 0, None, None, None),
    }
    written = spark.read.parquet(out).orderBy("silent_from").collect()
    assert [tuple(r) for r in written] == [("web1", busy[-4], last), ("web1", last, busy[-1])]


def test_request_times(spark):
    texts = {
        "18/Jun/2025:04:05:06 -0400": (dt.datetime(2025, 6, 18, 4, 5, 6), dt.datetime(2025, 6, 18, 8, 5, 6)),
        "18/Jun/2025:04:05:06 +0530 more": (dt.datetime(2025, 6, 18, 4, 5, 6), dt.datetime(2025, 6, 17, 22, 35, 6)),
        "30/Mar/2025:02:30:00 -0000": (dt.datetime(2025, 3, 30, 2, 30), dt.datetime(2025, 3, 30, 2, 30)),  # skipped by some clocks
        "29/Feb/2024:23:59:59": (dt.datetime(2024, 2, 29, 23, 59, 59), None),
        "01/Jan/0001:00:00:00 0400": (dt.datetime(1, 1, 1), None),
    }
    texts |= dict.fromkeys(["01/Jan/0000:00:00:00 -0400", "31/Jun/2025:00:00:00 -0400", "18/jun/2025:04:05:06 -0400", "18/Jun/2025:24:00:00 -0400", "18/Jun/2025:04:60:06 -0400", "-", ""], (None, None))
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "file_id long, line_no long, ts_text string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            timed = timeline.request_time(rows).select("line_no", F.col("local_time").cast("string"), F.unix_micros("utc_time").alias("utc")).orderBy("line_no").collect()
            expected = [(a and a.isoformat(" "), b and int(b.replace(tzinfo=UTC).timestamp()) * 10**6) for a, b in texts.values()]
            assert [tuple(r[1:]) for r in timed] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_completeness_of_late_cut_and_repeated_lines(spark):
    """Date 1 July, due on 3 July 00:00 UTC; each case is one line of the log."""
    early, late = dt.datetime(2025, 7, 2, 12), dt.datetime(2025, 7, 3, 12)
    good, moved = clf_line("a.x.de", 1), clf_line("a.x.de", 2)
    versions = [
        (1, good, early), (1, good, early), (1, good, late),  # in time, repeated and delivered again
        (2, good, late),  # late
        (3, good[:20], early), (3, good, late),  # cut before its time, whole when late
        (4, good, early), (4, clf_line("b.x.ca", 1), late),  # another country's now
        (5, good, dt.datetime(2025, 7, 3)),  # at the very moment
        (6, good, early), (6, moved, dt.datetime(2025, 7, 2, 13)), (6, good, late),  # another date's for a while
        (7, None, early), (7, "", late),
    ]
    log = spark.createDataFrame([(1, n, v, t) for n, v, t in versions], DELIVERY_SCHEMA)
    rows = completeness.report_completeness(log, countries_df(spark)).select("country", F.col("log_date").cast("string"), "due_requests", "final_requests", "pct", F.col("due_at").cast("string")).collect()
    assert sorted(map(tuple, rows)) == [
        ("Canada", "2025-07-01", 0, 1, 0.0, "2025-07-03 00:00:00"),
        ("Germany", "2025-07-01", 3, 5, 60.0, "2025-07-03 00:00:00"),
    ]


def test_broken_pages(spark):
    at = lambda hour: START + dt.timedelta(hours=hour)
    lines = [
        line("a.de", at(0), "GET /gone HTTP/1.0", 404), line("a.de", at(1), "GET /gone HTTP/1.0", 404), line("b", at(2), "GET /gone", 404),
        line("a.de", at(0), "GET /mended", 404), line("a.de", at(3), "GET /mended", 304),
        line("a.de", at(1), "GET /moved", 200), line("a.de", at(1), "GET /moved", 404),
        line("a.de", at(1), "GET /fine", 200), line("a.de", at(1), "GET", 404), line("a.de", at(1), "GET  x", 404),
        '"GET /untimed x" 404 1',
    ]
    rows = {r.page: (r.failures, r.hosts, r.last_failure is not None, r.last_success is not None, r.still_broken) for r in browsing.broken_pages(deliveries(spark, lines)).collect()}
    assert rows == {"/gone": (3, 2, True, False, True), "/mended": (1, 1, True, True, False), "/moved": (1, 1, True, True, False), "/untimed": (1, 0, False, False, None)}


def test_site_sections(spark):
    asked = [("a.de", "/a//b.html?x=/c/", "5"), ("a.de", "/a/", "-"), ("b.de", "/", "7"), ("b.de", "/A/x", "1"), ("b.de", "a/b", "9"), ("b.de", "", "9"), ("x.ca", "/top?/q/", "-")]
    lines = [clf_line(h, request=f"GET {p} HTTP/1.0", size=s) for h, p, s in asked]
    tagged = countries.tag_country(parse.parse_log(deliveries(spark, lines)), countries_df(spark))
    assert sorted(map(tuple, browsing.site_sections(tagged).collect())) == [
        ("Canada", "/", 1, 1, 0, 100.0),
        ("Germany", "/", 4, 2, 13, 100.0), ("Germany", "/A/", 1, 1, 1, 25.0), ("Germany", "/a/", 2, 1, 5, 50.0), ("Germany", "/a//", 1, 1, 5, 25.0),
    ]


def test_unusual_hours(spark):
    """Ten requests at noon each day but for a flood on the 4th and silence on the 6th; nobody kept a log of the 8th."""
    noon = [10, 11, 9, 40, 10, 0, 10, 0]
    lines = [clf_line("a.de", d, 12) for d, n in enumerate(noon, 1) for _ in range(n)] + [clf_line("none.org", d, 1) for d in range(1, 9)]
    hourly = anomalies.hourly_requests(parse.parse_log(deliveries(spark, lines)), countries_df(spark))
    files = spark.sql("select timestamp_ntz'2025-06-30 00:00:00' as period_start, timestamp_ntz'2025-07-08 00:00:00' as period_end")
    rows = anomalies.unusual_hours(hourly, files, countries_df(spark), factor=5).collect()
    assert sorted((r.country, r.log_date.day, *r[2:]) for r in rows) == [("Germany", 4, 12, 40, 10.0, 1.0), ("Germany", 6, 12, 0, 10.0, 1.0)]
