"""The physical plans have the shape a large log needs."""

from __future__ import annotations

import pytest

from hostlens.plans import activity, estimates, parsing, profiles, quality, rankings, traffic
from tests.conftest import sample_folder

FOLDER = sample_folder("sf0.001")

BATCH_QUERIES = [
    traffic.requests_by_country,
    traffic.unique_hosts_by_country,
    rankings.share_breakdown,
    rankings.host_share_of_country,
    activity.activity_grid,
    activity.activity_matrix,
    profiles.country_day_hour_rollup,
    profiles.host_active_days,
    quality.find_malformed_lines,
    quality.delivery_audit,
    estimates.approx_unique_hosts_by_country,
    parsing.log_profile,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian(spark, fn):
    plan = _plan(fn(spark, FOLDER))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_k_keeps_a_partial_limit_before_the_shuffle(spark):
    plan = _plan(rankings.top_hosts(spark, FOLDER))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_running_share_is_range_partitioned(spark):
    plan = _plan(rankings.host_share_of_country(spark, FOLDER))
    assert "rangepartitioning" in plan.lower()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(quality.late_deliveries(spark, FOLDER))
    scans = [line for line in plan.splitlines() if "access_log" in line and "ReadSchema" in line]
    assert scans and all("value" not in s.split("ReadSchema")[1] for s in scans)


def test_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F

    from hostlens.sources.tables import load_tables

    t = load_tables(spark, FOLDER)
    df = t.access_log.where(F.col("received_at") >= F.lit("2025-07-01").cast("timestamp")).select("file_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in plan


def test_latest_delivery_shuffle_carries_parsed_fields_not_text(spark):
    plan = _plan(traffic.requests_by_host(spark, FOLDER))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(file_id" in line]
    assert exchanges
    assert all("value" not in line for line in exchanges)
    agg = [line for line in plan.splitlines() if "partial_max_by" in line]
    assert agg and all("max_by(value" not in line and "max_by(host" in line for line in agg)


def test_latest_delivery_takes_one_shuffle_and_one_sort(spark):
    plan = _plan(parsing.parse_log(spark, FOLDER)).split("== Initial Plan ==")[0]
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1, plan


@pytest.mark.parametrize(
    "fn",
    [
        rankings.share_breakdown,
        rankings.host_share_of_country,
        profiles.status_by_country,
        profiles.bytes_by_country,
        profiles.country_hour_profile,
        profiles.peak_hour_by_country,
    ],
    ids=lambda f: f.__name__,
)
def test_multi_branch_reports_scan_the_log_once(spark, fn):
    import re

    df = fn(spark, FOLDER)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = re.findall(r"FileScan parquet \[[^\]]*\][^\n]*access_log\.parquet", final)
    assert len(scans) == 1, final


def test_the_time_of_a_line_is_cast_once(spark):
    from pyspark.sql import functions as F

    from hostlens.operators import timeline

    texts = spark.range(1).select(F.col("id").cast("string").alias("ts_text"))
    assert _plan(texts.select(timeline.local_seconds(F.col("ts_text")))).count("try_cast(") == 1


def test_line_ends_are_searched_once(spark):
    plan = _plan(parsing.parse_log(spark, FOLDER))
    assert plan.count("substring_index(coalesce(value") == 5, plan  # host, time, request, status, bytes


def test_times_of_lines_are_picked_in_sorted_order(spark):
    from hostlens.operators import browsing
    from hostlens.sources.tables import load_tables

    t = load_tables(spark, FOLDER)
    by_line = [x for x in _plan(browsing.server_seconds(t.access_log, t.log_files)).splitlines() if "Aggregate(" in x and "line_no" in x]
    assert by_line and all("SortAggregate" in x for x in by_line), by_line


def test_late_line_counts_parse_a_line_once(spark):
    from hostlens.sources.tables import ACCESS_LOG_COLUMNS
    from hostlens.streaming import jobs
    from tests.conftest import countries_df

    schema = ", ".join(f"{k} {v}" for k, v in ACCESS_LOG_COLUMNS.items())
    stream = spark.readStream.schema(schema).parquet(f"{FOLDER}/access_log.parquet")
    counts = jobs.late_line_counts(stream, countries_df(spark))
    plan = spark._jvm.PythonSQLUtils.explainString(counts._jdf.queryExecution(), "simple")
    assert plan.count("substring_index(coalesce(value") == 2, plan  # host and time


def test_merged_requests_are_picked_as_whole_rows(spark, tmp_path):
    from hostlens.plans import ingest
    from hostlens.sources.tables import load_tables

    t = load_tables(spark, FOLDER)
    ingest.merge_batch(t.access_log, t.log_files, 0, str(tmp_path))
    plan = _plan(ingest.read_requests(spark, str(tmp_path)))
    assert plan.count("partial_max_by(") == 1, plan


def test_loading_picks_the_latest_row_as_a_whole(spark):
    from hostlens.plans import ingest
    from hostlens.sources.tables import load_tables

    t = load_tables(spark, FOLDER)
    plan = _plan(ingest.staged_lines(t.access_log, t.log_files))
    assert plan.count("partial_max_by(") == 1, plan


def test_broken_pages_carry_hosts_of_failures_alone(spark):
    import re

    from hostlens.plans import browsing

    plan = _plan(browsing.broken_pages(spark, FOLDER))
    assert re.search(r"CASE WHEN \(status#\d+ = 404\) THEN host#\d+ END", plan), plan


def test_the_shape_of_a_strict_line_is_tested_once(spark):
    plan = _plan(quality.find_malformed_lines(spark, FOLDER))
    assert plan.count("regexp_extract(") == 1 and "RLIKE" not in plan, plan
