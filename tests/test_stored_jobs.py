"""What the jobs that keep state or read files must not lose."""

from __future__ import annotations

import datetime as dt
import gzip

from hostlens.plans import ingest, report
from hostlens.sources import storage
from hostlens.sources.tables import LogTables
from hostlens.sources.text_logs import read_log

from .conftest import ARRIVAL, clf_line, countries_df, deliveries

FILES = "file_id bigint, server string, file_name string, period_start timestamp_ntz, period_end timestamp_ntz, tz_offset string, shipped_at timestamp"


def log_tables(spark, access_log):
    return LogTables(access_log, spark.createDataFrame([], FILES), countries_df(spark))


def test_later_deliveries_of_a_merged_week_are_merged(spark, tmp_path):
    first = deliveries(spark, [clf_line("a.x.de")], file_id=1)
    same_instant = deliveries(spark, [clf_line("b.x.de")], file_id=2)
    next_hour = deliveries(spark, [clf_line("c.x.de"), clf_line("d.x.de")], file_id=1, received_at=ARRIVAL + dt.timedelta(hours=1))
    target, arrived = str(tmp_path / "merged"), first
    hosts = lambda: sorted(r.host for r in ingest.merge_in_batches(log_tables(spark, arrived), target).collect())
    assert hosts() == ["a.x.de"]
    arrived = arrived.union(same_instant)
    assert hosts() == ["a.x.de", "b.x.de"]
    arrived = arrived.union(next_hour)
    assert hosts() == hosts() == ["b.x.de", "c.x.de", "d.x.de"]


def test_a_stop_before_the_ledger_entry_loses_nothing(spark, tmp_path, monkeypatch):
    log = log_tables(spark, deliveries(spark, [clf_line("a.x.de"), clf_line("b.x.de")]))
    with monkeypatch.context() as stopped:
        stopped.setattr(ingest, "_record", lambda *a, **b: 1 / 0)
        try:
            ingest.merge_in_batches(log, str(tmp_path / "merged"))
        except ZeroDivisionError:
            pass
    assert ingest.merge_in_batches(log, str(tmp_path / "merged")).count() == 2


def test_logs_of_the_same_name_have_their_own_output(spark):
    assert storage.job_folder(spark, "merge", "/x/log") != storage.job_folder(spark, "merge", "/y/log")
    assert storage.job_folder(spark, "merge", "/x/log") == storage.job_folder(spark, "merge", "/x/log/")


def test_csv_keeps_white_space(spark, tmp_path):
    rows = spark.createDataFrame([(" a.x.de ", "Germany")], "host string, country string")
    storage.write_report(rows, str(tmp_path / "csv"), "csv")
    assert spark.read.option("header", "true").csv(str(tmp_path / "csv")).first().host == " a.x.de "


def test_csv_gives_back_every_host(spark, tmp_path):
    """Hosts made up for the test: they hold what separates rows, fields and quoted text."""
    hosts = ["a\rb.de", "a\nb.de", "a\r\nb.de", 'a"b.de', '"', "a,b.de", "a\\b.de", "\\", " .de ", "\t.de", "#.de", "ü.de", "null"]
    rows = [(i + 1, h, 5, 12.5 / 7, f"{h} - 1.79 %", i, "Germany") for i, h in enumerate(hosts)]
    table = spark.createDataFrame(rows, report.SHARE_REPORT_SCHEMA)
    back = report.write_share_report(table, str(tmp_path / "csv"), "csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.select(*report.SHARE_REPORT_COLUMNS).collect()))


def test_read_log_asks_the_file_system_of_the_path(spark, tmp_path):
    (tmp_path / "in" / "web 1").mkdir(parents=True)
    (tmp_path / "in" / "top+.log").write_text("one\ntwo\n")
    with gzip.open(tmp_path / "in" / "web 1" / "a b.log.gz", "wt") as f:
        f.write("three\n")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.logs.link./in", f"file://{tmp_path}/in")
    expected = {("top+.log", 1, "one"), ("top+.log", 2, "two"), ("web 1/a b.log.gz", 1, "three")}
    for root in (f"{tmp_path}/in", f"file://{tmp_path}/in", "viewfs://logs/in"):
        assert {tuple(r) for r in read_log(spark, root).collect()} == expected
        assert {r.file_name for r in read_log(spark, f"{root}/top+.log").collect()} == {"top+.log"}
        assert {r.file_name for r in read_log(spark, f"{root}/*/*.gz").collect()} == {"web 1/a b.log.gz"}
