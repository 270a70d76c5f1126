"""Streaming jobs over a stream of deliveries.

``deliveries`` is any streaming DataFrame with the columns of the delivered
log (``file_id, line_no, value, received_at``), for example a file source
over the folder a log shipper lands Parquet or JSON batches in. Every job
checkpoints its progress and state under ``checkpoint``; starting it again
with the same checkpoint resumes after the last completed micro-batch.

Sinks are idempotent per micro-batch (``foreachBatch`` writes each batch
under its own id and records it last), so a batch replayed after a failure
is neither lost nor counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops
from hostlens.operators import ranking, validation
from hostlens.plans import ingest, report
from hostlens.sources import storage
from hostlens.sources.deliveries import latest_per_line
from hostlens.streaming.lines import CELL_COLUMNS, line_block, running_cells

EPOCH = "epoch_id"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _epoch_sink(target: str):
    """A ``foreachBatch`` function writing each micro-batch's updated rows
    under ``<target>/epoch_id=<id>`` (replacing a partial earlier attempt)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        storage.write_table(batch, os.path.join(target, f"{EPOCH}={epoch_id}"))

    return write


SNAPSHOT = "upto_epoch"


def _snapshots_path(target: str) -> str:
    return target.rstrip("/") + "_snapshots"


def _finished_ids(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Ids of the ``<name>=<id>`` subfolders of ``folder`` whose write
    finished (they hold ``_SUCCESS``)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        label, _, value = status.getPath().getName().partition("=")
        if status.isDirectory() and label == name and value.isdigit():
            if fs.exists(hadoop.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(value))
    return sorted(ids)


def _written_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row still needed to know the latest per key: the newest finished
    snapshot (if any) plus the micro-batches written after it. Earlier
    micro-batch folders are pruned by their ``epoch_id`` and never read."""
    rows = spark.read.parquet(target)
    snapshots = _finished_ids(spark, _snapshots_path(target), SNAPSHOT)
    if not snapshots:
        return rows
    upto = snapshots[-1]
    base = spark.read.parquet(os.path.join(_snapshots_path(target), f"{SNAPSHOT}={upto}"))
    return base.unionByName(rows.where(F.col(EPOCH) > F.lit(upto)))


def read_latest_rows(spark: SparkSession, target: str, key: list[str]) -> DataFrame:
    """The newest written row of every ``key`` across all micro-batches."""
    return latest_per_line(_written_rows(spark, target), key=key, order=EPOCH).drop(EPOCH)


def compact_store(spark: SparkSession, target: str, key: list[str]) -> int | None:
    """Write the newest row of every ``key`` over the finished micro-batches
    of ``target`` as one snapshot (``<target>_snapshots/upto_epoch=<id>``), so
    later reads start from it instead of every micro-batch ever written.

    Safe to run while the stream runs: only micro-batches whose write
    finished are folded in, and a reader uses a snapshot only once its own
    write finished. Returns the last micro-batch id covered, or None when
    there is nothing to compact. Earlier folders are left in place; remove
    them by retention policy once no reader needs them.
    """
    done = _finished_ids(spark, target, EPOCH)
    if not done:
        return None
    upto = done[-1]
    snapshots = _finished_ids(spark, _snapshots_path(target), SNAPSHOT)
    if snapshots and snapshots[-1] >= upto:
        return snapshots[-1]
    rows = _written_rows(spark, target).where(F.col(EPOCH) <= F.lit(upto))
    latest = latest_per_line(rows, key=key, order=EPOCH)
    storage.write_table(latest, os.path.join(_snapshots_path(target), f"{SNAPSHOT}={upto}"))
    return upto


# --- running country reports ------------------------------------------------------


def start_running_cells(
    deliveries: DataFrame,
    countries: DataFrame,
    checkpoint: str,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the running (country, host, day, hour) counts at ``target``.

    Update mode: each micro-batch writes only the cells it changed.
    """
    cells = running_cells(deliveries, countries)
    writer = cells.writeStream.outputMode("update").foreachBatch(_epoch_sink(target))
    return _start(writer, checkpoint, available_now)


def read_cells(spark: SparkSession, target: str) -> DataFrame:
    """The current counts per cell, empty cells dropped."""
    cells = read_latest_rows(spark, target, list(CELL_COLUMNS))
    return cells.where(F.col("requests") > 0)


def compact_cells(spark: SparkSession, target: str) -> int | None:
    """Compact the running cell counts at ``target`` (see :func:`compact_store`)."""
    return compact_store(spark, target, list(CELL_COLUMNS))


def running_reports(spark: SparkSession, target: str, countries: DataFrame, k: int = ranking.DEFAULT_K):
    """Questions A to D over everything received so far."""
    return report.report_tables(read_cells(spark, target), countries, k)


def running_host_counts(spark: SparkSession, target: str) -> DataFrame:
    cells = read_cells(spark, target).where(F.col("country").isNotNull())
    return cells.groupBy("country", "host").agg(F.sum("requests").alias("requests"))


def running_requests_by_country(spark: SparkSession, target: str, countries: DataFrame) -> DataFrame:
    """Running question A."""
    return running_reports(spark, target, countries)["requests_by_country"]


def running_unique_hosts_by_country(spark: SparkSession, target: str, countries: DataFrame) -> DataFrame:
    """Running exact distinct hosts per country."""
    return country_ops.unique_hosts_by_country(running_host_counts(spark, target), countries)


def running_top_hosts(spark: SparkSession, target: str, k: int = ranking.DEFAULT_K) -> DataFrame:
    """Running question B: each country's k busiest hosts."""
    return ranking.top_hosts(running_host_counts(spark, target), k)


def running_share_breakdown(
    spark: SparkSession, target: str, countries: DataFrame, k: int = ranking.DEFAULT_K
) -> DataFrame:
    """Running question C: top k shares plus the remainder slice."""
    return ranking.share_breakdown(running_host_counts(spark, target), countries, k)


def running_activity_grid(spark: SparkSession, target: str, countries: DataFrame) -> DataFrame:
    """Running question D: the grid of each country's current busiest host."""
    return running_reports(spark, target, countries)["activity_grid"]


# --- ingest and quarantine ------------------------------------------------------------


def start_ingest(
    deliveries: DataFrame,
    log_files: DataFrame,
    checkpoint: str,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge every micro-batch into the request table at ``target`` by line
    identity, and send malformed lines to its quarantine table.

    Read the results with :func:`hostlens.plans.ingest.read_requests` and
    :func:`hostlens.plans.ingest.read_quarantine`.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        ingest.merge_batch(batch, log_files, epoch_id, target)

    writer = deliveries.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, available_now)


# --- exact-repeat removal ----------------------------------------------------------


def deduplicated_deliveries(deliveries: DataFrame, delay: str = "1 day") -> DataFrame:
    """Deliveries with exact repeats dropped, each row at its first arrival.

    Copies share ``received_at``, which is also the watermarked column, so
    the state of seen rows is dropped once the stream has moved ``delay``
    past them.
    """
    return deliveries.withWatermark("received_at", delay).dropDuplicates(
        ["file_id", "line_no", "received_at"]
    )


def start_dedup(
    deliveries: DataFrame, checkpoint: str, target: str, available_now: bool = False, delay: str = "1 day"
) -> StreamingQuery:
    """Append each distinct delivered row once to the Parquet table at
    ``target``; the file sink's log makes the output exactly-once."""
    rows = deduplicated_deliveries(deliveries, delay).select("file_id", "line_no", "value", "received_at")
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", target)
    return _start(writer, checkpoint, available_now)


# --- shipper monitoring ----------------------------------------------------------------

ARRIVAL_STATE_SCHEMA = "line_no array<bigint>"
ARRIVAL_SCHEMA = "window_start timestamp, file_id bigint, rows bigint, new_lines bigint"


def _block_arrivals(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Rows per arrival hour of one block of lines, and how many of its
    lines arrive for the first time in each hour."""
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    seen = set(state.get[0]) if state.exists else set()
    first = pdf.groupby("line_no")["window_start"].min()
    fresh = first[~first.index.isin(seen)]
    rows = pdf.groupby("window_start").size().rename("rows")
    new = fresh.reset_index().groupby("window_start").size().rename("new_lines")
    out = pd.concat([rows, new], axis=1).fillna(0).reset_index()
    out["file_id"] = key[0]
    state.update((sorted(seen | {int(x) for x in fresh.index}),))
    yield out[["window_start", "file_id", "rows", "new_lines"]].astype({"rows": "int64", "new_lines": "int64"})


def start_arrivals_by_hour(
    deliveries: DataFrame, checkpoint: str, target: str, available_now: bool = False
) -> StreamingQuery:
    """Rows, files and new lines received per hour of arrival (windows
    aligned to whole UTC hours).

    A line is new in the first hour any delivery of it arrives; that needs
    the seen line numbers as state, kept per block of consecutive lines. Counts per (hour, file) are kept by a
    streaming aggregation and summed per hour when read.
    """
    micros = F.unix_micros("received_at")
    hour_start = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    hourly = deliveries.select("file_id", "line_no", hour_start.alias("window_start"))
    arrivals = hourly.withColumn("block", line_block(F.col("line_no"))).groupBy(
        "file_id", "block"
    ).applyInPandasWithState(
        _block_arrivals, ARRIVAL_SCHEMA, ARRIVAL_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    per_file = arrivals.groupBy("window_start", "file_id").agg(
        F.sum("rows").alias("rows"), F.sum("new_lines").alias("new_lines")
    )
    writer = per_file.writeStream.outputMode("update").foreachBatch(_epoch_sink(target))
    return _start(writer, checkpoint, available_now)


def compact_arrivals(spark: SparkSession, target: str) -> int | None:
    """Compact the per-file arrival counts at ``target`` (see :func:`compact_store`)."""
    return compact_store(spark, target, ["window_start", "file_id"])


def read_arrivals_by_hour(spark: SparkSession, target: str) -> DataFrame:
    """Per arrival hour: rows, distinct files and new lines."""
    per_file = read_latest_rows(spark, target, ["window_start", "file_id"])
    hours = per_file.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("new_lines").cast("bigint").alias("new_lines"),
    )
    window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return hours.select("window_start", window_end.alias("window_end"), "rows", "files", "new_lines")


# --- event-time counts with a watermark -------------------------------------------------


def logged_instant(ts_text):
    """The instant a line was logged: the wall-clock time of its time text
    minus the zone offset written after it (``-0400`` adds four hours).
    NULL when either part is unreadable; independent of the session zone."""
    wall = validation.line_time(ts_text)
    offset = validation.offset_seconds(F.substring(ts_text, 22, 5))
    micros = validation.wall_clock_micros(wall) - offset.cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(micros)


def late_line_counts(deliveries: DataFrame, countries: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Requests per country per hour of logged time, with a watermark of
    ``delay`` on the logged time.

    A line whose hour the watermark has passed when it arrives is dropped
    instead of changing a closed hour; repeats and re-deliveries of a line
    within the watermark count once. As the deduplication and the count are
    two stateful steps, Spark judges lateness by the watermark of the
    previous micro-batch.

    Only lines of a country have an event time, and lines without one are left out
    after the watermark. Spark does not move that test ahead of the watermark; in
    front of the parsing it would parse every line again for each part of the test.
    """
    rows = parse_ops.parse_lines(deliveries.select("file_id", "line_no", "value"))
    tagged = country_ops.with_country(rows.select("file_id", "line_no", "host", "ts_text"), countries)
    event_time = F.when(F.col("country").isNotNull(), logged_instant(F.col("ts_text")))
    timed = tagged.select("file_id", "line_no", "country", event_time.alias("event_time")).withWatermark("event_time", delay)
    once = timed.where(F.col("event_time").isNotNull()).dropDuplicatesWithinWatermark(["file_id", "line_no"])
    hourly = once.groupBy(F.window("event_time", "1 hour"), "country").agg(F.count(F.lit(1)).alias("requests"))
    return hourly.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "country",
        "requests",
    )


def start_late_lines(
    deliveries: DataFrame,
    countries: DataFrame,
    checkpoint: str,
    target: str,
    available_now: bool = False,
    delay: str = "6 hours",
) -> StreamingQuery:
    """Keep :func:`late_line_counts` at ``target`` (update mode, so hours
    still open are visible too)."""
    counts = late_line_counts(deliveries, countries, delay)
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_sink(target))
    return _start(writer, checkpoint, available_now)


def read_late_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """Current count of every (hour, country) written so far."""
    return read_latest_rows(spark, target, ["window_start", "window_end", "country"])


def compact_late_line_counts(spark: SparkSession, target: str) -> int | None:
    """Compact the hourly late-line counts at ``target`` (see :func:`compact_store`)."""
    return compact_store(spark, target, ["window_start", "window_end", "country"])
