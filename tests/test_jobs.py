"""Write jobs: ingest, incremental merge, reports and the text reader."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from hostlens.plans import ingest, parsing, quality, rankings, report
from hostlens.sources import tables as tables_mod
from hostlens.sources.tables import load_tables
from hostlens.sources.text_logs import read_log
from tests.compare import assert_same
from tests.conftest import sample_folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ingest_writes_requests_and_quarantine(spark, tmp_path, name):
    folder = sample_folder(name)
    t = load_tables(spark, folder)
    target = str(tmp_path / "ingest")
    written = ingest.ingest_log(t, target)
    assert_same(written, folder, ingest.ACCESS_LOG_INGEST_SQL)
    quarantine = spark.read.parquet(os.path.join(target, "quarantine"))
    _same(quarantine, quality.malformed_lines(spark, folder))
    first = sorted(tuple(r) for r in written.collect())
    again = ingest.ingest_log(t, target)
    assert sorted(tuple(r) for r in again.collect()) == first


def test_malformed_lines_are_written_to_a_quarantine_table(spark, tmp_path):
    folder, target = sample_folder("sf0.001"), str(tmp_path / "quarantine")
    returned = quality.malformed_lines(spark, folder, target)
    _same(returned, quality.find_malformed_lines(spark, folder))
    _same(spark.read.parquet(target), returned)
    assert returned.count() > 0


def test_ingest_checks_input_types(spark, tmp_path):
    t = load_tables(spark, sample_folder("sf0.001"))
    bad = t.access_log.withColumn("line_no", F.col("line_no").cast("string"))
    with pytest.raises(tables_mod.SchemaMismatch, match="line_no"):
        ingest.ingest_log(tables_mod.LogTables(bad, t.log_files, t.country_suffixes), str(tmp_path))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_incremental_merge_resumes(spark, tmp_path, name):
    folder = sample_folder(name)
    t = load_tables(spark, folder)
    target = str(tmp_path / "merge")
    batches = ingest.arrival_batches(t.access_log, "day")
    assert len(batches) > 3
    # Stop after two batches, as if the job had died, then run everything.
    for batch_id, start, end in batches[:2]:
        rows = t.access_log.where((F.col("received_at") >= start) & (F.col("received_at") < end))
        assert ingest.merge_batch(rows, t.log_files, batch_id, target)
    half = ingest.read_requests(spark, target)
    assert half.count() > 0
    final = ingest.merge_in_batches(t, target, "day")
    assert_same(final, folder, ingest.ACCESS_LOG_INGEST_SQL)
    # Merging a merged batch again changes nothing.
    assert not ingest.merge_batch(t.access_log, t.log_files, batches[0][0], target)
    assert_same(ingest.read_requests(spark, target), folder, ingest.ACCESS_LOG_INGEST_SQL)
    quarantine = ingest.read_quarantine(spark, target)
    _same(quarantine, quality.malformed_lines(spark, folder))


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_share_report_round_trip(spark, tmp_path, fmt):
    folder = sample_folder("sf0.01")
    breakdown = rankings.share_breakdown(spark, folder)
    table = rankings.share_order(spark, folder).join(
        rankings.share_labels(spark, folder).select("country", "host_rank", "label"), ["country", "host_rank"]
    )
    out = str(tmp_path / "report")
    report.write_share_report(table, out, fmt).collect()
    back = report.write_share_report(table, out, fmt)
    names = sorted(n for n in os.listdir(out) if not n.startswith((".", "_")))
    assert names == [f"country={c}" for c in ("Canada", "Germany", "Singapore")]
    _same(back, table.select(*report.SHARE_REPORT_COLUMNS))
    assert back.count() == breakdown.count()


def test_country_report(spark, tmp_path):
    folder = sample_folder("odd")
    out = str(tmp_path / "report")
    t = load_tables(spark, folder)
    got = report.run_country_report(t, out)
    assert_same(got, folder, report.COUNTRY_ACTIVITY_REPORT_SQL)
    assert_same(spark.read.parquet(os.path.join(out, "share_breakdown")), folder, _labels_and_order_sql())
    first = sorted(str(tuple(r)) for r in got.collect())
    again = report.run_country_report(t, out)
    assert sorted(str(tuple(r)) for r in again.collect()) == first
    grid = spark.read.parquet(os.path.join(out, "activity_grid"))
    from hostlens.plans import activity

    _same(grid, activity.activity_grid(spark, folder))


def _labels_and_order_sql():
    return rankings.P + rankings.SHARE_BREAKDOWN_CTE + """
SELECT country, host_rank, host, requests, pct, host || ' - ' || printf('%.2f', pct) || ' %' AS label,
       CAST(row_number() OVER (PARTITION BY country ORDER BY requests DESC, host_rank) AS INTEGER) AS position
FROM breakdown
"""


def test_read_log_folder_glob_and_file(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "web1").mkdir(parents=True)
    # Invented lines: a carriage return, an empty line, non-ASCII text.
    plain = ["first line", "second\rline", "", "dritte Zeile äöü"]
    (root / "web1" / "a.log").write_bytes(("\n".join(plain) + "\n").encode("utf-8"))
    with gzip.open(root / "web1" / "b.log.gz", "wb") as fh:
        fh.write(b"g1\ng2\n")
    rows = {(r.file_name, r.line_no): r.value for r in read_log(spark, str(root)).collect()}
    assert rows == {
        ("web1/a.log", 1): "first line",
        ("web1/a.log", 2): "second\rline",
        ("web1/a.log", 3): "",
        ("web1/a.log", 4): "dritte Zeile äöü",
        ("web1/b.log.gz", 1): "g1",
        ("web1/b.log.gz", 2): "g2",
    }
    globbed = read_log(spark, str(root / "*" / "*.gz")).collect()
    assert {(r.file_name, r.line_no, r.value) for r in globbed} == {("web1/b.log.gz", 1, "g1"), ("web1/b.log.gz", 2, "g2")}
    single = read_log(spark, str(root / "web1" / "a.log")).collect()
    assert {r.file_name for r in single} == {"a.log"} and len(single) == 4


def test_read_log_numbers_lines_across_blocks(spark, tmp_path):
    path = tmp_path / "big.log"
    path.write_text("".join(f"line {i}\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_log(spark, str(path))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.value == f"line {r.line_no}" for r in rows)


def test_parse_log_keeps_line_count(spark):
    folder = sample_folder("odd")
    t = load_tables(spark, folder)
    lines = t.access_log.select("file_id", "line_no").distinct().count()
    assert parsing.parse_log(spark, folder).count() == lines


def test_compaction_keeps_the_table(spark, tmp_path):
    folder = sample_folder("odd")
    t = load_tables(spark, folder)
    target = str(tmp_path / "merge")
    batches = ingest.arrival_batches(t.access_log, "day")
    half = len(batches) // 2

    def merge(part):
        for batch_id, start, end in part:
            rows = t.access_log.where(F.col("received_at") >= start)
            if end is not None:
                rows = rows.where(F.col("received_at") < end)
            ingest.merge_batch(rows, t.log_files, batch_id, target)

    merge(batches[:half])
    assert ingest.compact(spark, target) == 1
    assert_same(ingest.read_requests(spark, target), folder, _partial_sql(batches[half][1]))
    merge(batches[half:])
    assert ingest.compact(spark, target) == 2
    merge(batches)
    assert_same(ingest.read_requests(spark, target), folder, ingest.ACCESS_LOG_INGEST_SQL)
    _same(ingest.read_quarantine(spark, target), quality.malformed_lines(spark, folder))


def _partial_sql(before):
    """The ingest SQL over deliveries received before ``before``."""
    cut = before.strftime("%Y-%m-%d %H:%M:%S")
    return ingest.ACCESS_LOG_INGEST_SQL.replace(
        "FROM access_log)", f"FROM access_log WHERE received_at < TIMESTAMPTZ '{cut}+00')"
    )


def test_write_refuses_foreign_folders(spark, tmp_path):
    from hostlens.sources import storage

    df = spark.range(3)
    own = str(tmp_path / "table")
    storage.write_table(df, own)
    storage.write_table(df, own)
    assert spark.read.parquet(own).count() == 3
    # A folder holding a file no table write made is left alone.
    foreign = tmp_path / "notes"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("made up for the test")
    with pytest.raises(storage.NotATableFolder):
        storage.write_table(df, str(foreign))
    assert (foreign / "keep.txt").exists()
