"""Streaming jobs over a landing folder staged by the test, stopped and
restarted part way; final results must equal the batch queries."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from hostlens.plans import ingest, quality, rankings, traffic, activity
from hostlens.sources.tables import ACCESS_LOG_COLUMNS, load_tables
from hostlens.streaming import jobs
from tests.compare import assert_same
from tests.conftest import sample_folder

FOLDER = sample_folder("odd")
SCHEMA = ", ".join(f"{k} {v}" for k, v in ACCESS_LOG_COLUMNS.items())


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The odd deliveries as one Parquet file per arrival day, in order."""
    root = tmp_path_factory.mktemp("landing")
    t = load_tables(spark, FOLDER)
    files = []
    for batch_id, start, end in ingest.arrival_batches(t.access_log, "day"):
        rows = t.access_log.where(F.col("received_at") >= start)
        if end is not None:
            rows = rows.where(F.col("received_at") < end)
        out = root / "scratch" / str(batch_id)
        rows.coalesce(1).write.parquet(str(out))
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        files.append(str(out / part))
    return files


def _land(files, folder, upto):
    """Copy the first ``upto`` files in; modification times rise with the
    batch number so the file source reads them in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"batch-{i:05d}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(f, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, start, landing, *args):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
    query = start(stream, *args, available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def test_running_reports_survive_restart(spark, tmp_path, landed):
    landing, chk, target = str(tmp_path / "in"), str(tmp_path / "chk"), str(tmp_path / "cells")
    countries = load_tables(spark, FOLDER).country_suffixes
    half = len(landed) // 2
    _land(landed, landing, half)
    _run(spark, jobs.start_running_cells, landing, countries, chk, target)
    partial = {r.country: r.requests for r in jobs.running_requests_by_country(spark, target, countries).collect()}
    _land(landed, landing, len(landed))
    _run(spark, jobs.start_running_cells, landing, countries, chk, target)
    assert_same(jobs.running_requests_by_country(spark, target, countries), FOLDER, traffic.REQUESTS_BY_COUNTRY_SQL)
    assert_same(jobs.running_unique_hosts_by_country(spark, target, countries), FOLDER, traffic.UNIQUE_HOSTS_BY_COUNTRY_SQL)
    assert_same(jobs.running_top_hosts(spark, target), FOLDER, rankings.TOP_HOSTS_SQL)
    assert_same(jobs.running_share_breakdown(spark, target, countries), FOLDER, rankings.SHARE_BREAKDOWN_SQL)
    assert_same(jobs.running_activity_grid(spark, target, countries), FOLDER, activity.ACTIVITY_GRID_SQL)
    final = {r.country: r.requests for r in jobs.running_requests_by_country(spark, target, countries).collect()}
    assert all(partial[c] <= final[c] for c in final)


def test_compacted_cells_give_the_same_reports(spark, tmp_path, landed):
    landing, chk, target = str(tmp_path / "in"), str(tmp_path / "chk"), str(tmp_path / "cells")
    countries = load_tables(spark, FOLDER).country_suffixes
    assert jobs.compact_cells(spark, target) is None
    covered = []
    for upto in (len(landed) // 3, 2 * len(landed) // 3):
        _land(landed, landing, upto)
        _run(spark, jobs.start_running_cells, landing, countries, chk, target)
        covered.append(jobs.compact_cells(spark, target))
    assert covered[0] is not None and covered[1] > covered[0]
    assert jobs.compact_cells(spark, target) == covered[1]
    _land(landed, landing, len(landed))
    _run(spark, jobs.start_running_cells, landing, countries, chk, target)
    plan = jobs.read_cells(spark, target)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^\]]*{jobs.EPOCH}#\d+ > {covered[1]}\)", plan), plan
    assert_same(jobs.running_requests_by_country(spark, target, countries), FOLDER, traffic.REQUESTS_BY_COUNTRY_SQL)
    assert_same(jobs.running_top_hosts(spark, target), FOLDER, rankings.TOP_HOSTS_SQL)
    assert_same(jobs.running_activity_grid(spark, target, countries), FOLDER, activity.ACTIVITY_GRID_SQL)


def test_streaming_ingest_survives_restart(spark, tmp_path, landed):
    landing, chk, target = str(tmp_path / "in"), str(tmp_path / "chk"), str(tmp_path / "table")
    log_files = load_tables(spark, FOLDER).log_files
    _land(landed, landing, 3)
    _run(spark, jobs.start_ingest, landing, log_files, chk, target)
    _land(landed, landing, len(landed))
    _run(spark, jobs.start_ingest, landing, log_files, chk, target)
    assert_same(ingest.read_requests(spark, target), FOLDER, ingest.ACCESS_LOG_INGEST_SQL)
    assert_same(ingest.read_quarantine(spark, target), FOLDER, quality.MALFORMED_LINES_SQL)


def test_dedup_and_arrivals(spark, tmp_path, landed):
    landing = str(tmp_path / "in")
    _land(landed, landing, len(landed))
    out = str(tmp_path / "rows")
    _run(spark, jobs.start_dedup, landing, str(tmp_path / "chk1"), out)
    assert_same(spark.read.parquet(out), FOLDER, "SELECT DISTINCT file_id, line_no, value, received_at FROM access_log")
    hours = str(tmp_path / "hours")
    _run(spark, jobs.start_arrivals_by_hour, landing, str(tmp_path / "chk2"), hours)
    got = {r.window_start: (r.rows, r.files, r.new_lines) for r in jobs.read_arrivals_by_hour(spark, hours).collect()}
    # Brute force over the collected table.
    rows = load_tables(spark, FOLDER).access_log.select("file_id", "line_no", "received_at").collect()
    expected, first = {}, {}
    for r in rows:
        h = r.received_at.replace(minute=0, second=0, microsecond=0)
        n, files = expected.get(h, (0, set()))
        files.add(r.file_id)
        expected[h] = (n + 1, files)
        key = (r.file_id, r.line_no)
        first[key] = min(first.get(key, h), h)
    new = {}
    for h in first.values():
        new[h] = new.get(h, 0) + 1
    assert got == {h: (n, len(f), new.get(h, 0)) for h, (n, f) in expected.items()}


def test_late_lines_are_dropped(spark, tmp_path):
    import datetime as dt

    from tests.conftest import COUNTRIES

    landing = tmp_path / "in"
    landing.mkdir()
    countries = spark.createDataFrame(COUNTRIES, "country string, suffix string, remainder_word string")
    arrive = dt.datetime(2025, 7, 2, 0, 0)

    def line(host, hour, minute=0):
        return f'{host} - - [01/Jul/2025:{hour:02d}:{minute:02d}:00 -0400] "GET / HTTP/1.0" 200 1'

    # Made-up deliveries: the second batch holds an on-time line and a repeat
    # of a line already counted, the third a line from hours before the
    # watermark. With chained stateful operators Spark drops late rows by the
    # watermark of the batch before, hence the third batch.
    batches = [
        [(1, 1, line("a.x.de", 10), arrive), (1, 2, line("b.x.de", 11), arrive), (1, 3, line("c.x.de", 20), arrive)],
        [(2, 1, line("d.x.de", 19, 30), arrive), (1, 2, line("b.x.de", 11), arrive)],
        [(3, 1, line("e.x.de", 2), arrive)],
    ]
    for i, rows in enumerate(batches):
        out = tmp_path / f"scratch{i}"
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(out))
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        target = landing / f"batch-{i}.parquet"
        shutil.copyfile(out / part, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(landing))
    query = jobs.start_late_lines(stream, countries, str(tmp_path / "chk"), str(tmp_path / "out"), True, "2 hours")
    query.awaitTermination()
    got = {(r.window_start.hour, r.country): r.requests for r in jobs.read_late_line_counts(spark, str(tmp_path / "out")).collect()}
    # Logged at -0400, so 10:00 local is 14:00 UTC; the 02:00 line is late.
    assert got == {(14, "Germany"): 1, (15, "Germany"): 1, (23, "Germany"): 1, (0, "Germany"): 1}


class _BlockState:
    """The state of one block of lines, as the block function sees it."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_a_delivery_without_arrival_time_changes_no_line():
    import pandas as pd

    from hostlens.streaming import lines

    def changes(state, *rows):
        batch = pd.DataFrame(rows, columns=["line_no", "received_us", *lines.CELL_COLUMNS])
        return [tuple(r) for out in lines._block_changes((1, 0), iter([batch]), state) for r in out.itertuples(index=False)]

    state = _BlockState()
    assert changes(state, (1, 5, "Germany", "a.de", 1, 2), (2, None, "Germany", "b.de", 1, 2)) == [("Germany", "a.de", 1, 2, 1)]
    assert changes(state, (1, None, "Canada", "a.ca", 1, 2)) == []
    assert changes(state, (1, 6, "Canada", "a.ca", 1, 2)) == [("Canada", "a.ca", 1, 2, 1), ("Germany", "a.de", 1, 2, -1)]
