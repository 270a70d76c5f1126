"""Loading delivered lines into the request table.

Two ways, one result:

* :func:`ingest_log` is the full load: it checks the input, keeps each line's
  latest delivery, parses it, attaches the file's server and name, and writes
  the request table and a quarantine table of malformed lines. A rerun
  replaces both.
* :func:`merge_batch` is the incremental load. Each batch of deliveries is
  parsed and written once under its batch id, and a small ledger records the
  batch as merged. Reading the table (:func:`read_requests`) keeps, for each
  line, the row with the latest ``received_at`` across all merged batches.
  So a new line is inserted, a later delivery replaces the stored line, and a
  repeat or older delivery changes nothing. Writing a batch is idempotent (it
  replaces its own folder) and the ledger entry is written last, so a job
  that stops at any point can simply run again: merged batches are skipped and
  a half-written batch is rewritten. The same function is the sink of the
  streaming ingest.

Parsing happens before the latest-delivery shuffle, so the shuffle carries
the parsed fields instead of the raw text; the raw text travels only for
lines that fail the strict format check and go to quarantine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.operators import parse as parse_ops
from hostlens.plans import common
from hostlens.operators.validation import with_line_problem
from hostlens.sources import storage
from hostlens.sources.deliveries import LINE_KEY, latest_rows
from hostlens.sources.tables import (
    ACCESS_LOG_COLUMNS,
    LOG_FILES_COLUMNS,
    LogTables,
    load_tables,
    require_columns,
)

REQUEST_TABLE_COLUMNS = (
    "file_id",
    "line_no",
    "server",
    "file_name",
    *parse_ops.REQUEST_FIELDS,
    "received_at",
)
QUARANTINE_COLUMNS = ("file_id", "line_no", "value", "reason")


def staged_lines(access_log: DataFrame, log_files: DataFrame) -> DataFrame:
    """Latest delivery of each line: parsed fields, file metadata, and the
    quarantine reason with the raw text of lines that have one."""
    rows = with_line_problem(access_log.select("file_id", "line_no", "received_at", "value")).withColumn(
        "bad_value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )
    latest = latest_rows(parse_ops.parse_lines(rows))
    files = log_files.select("file_id", "server", "file_name")
    return latest.join(files, "file_id", "left")


def request_rows(staged: DataFrame) -> DataFrame:
    return staged.select(*REQUEST_TABLE_COLUMNS)


def quarantine_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", F.col("bad_value").alias("value"), "reason"
    )


def ingest_log(tables: LogTables, target: str) -> DataFrame:
    """Full load into ``<target>/requests`` and ``<target>/quarantine``.

    The request table is written once, with two extra columns: the
    quarantine ``reason`` and, for malformed lines only, their raw text. The
    quarantine table is then read from that written table with a pushed-down
    filter, so the log is scanned and shuffled once and nothing is kept in
    memory between the two writes. Returns the request table as written,
    with its request columns.
    """
    require_columns(tables.access_log, ACCESS_LOG_COLUMNS, "access_log")
    require_columns(tables.log_files, LOG_FILES_COLUMNS, "log_files")
    spark = tables.access_log.sparkSession
    staged = staged_lines(tables.access_log, tables.log_files)
    requests_path = os.path.join(target, "requests")
    storage.write_table(staged.select(*REQUEST_TABLE_COLUMNS, "reason", "bad_value"), requests_path)
    written = spark.read.parquet(requests_path)
    storage.write_table(quarantine_rows(written), os.path.join(target, "quarantine"))
    return written.select(*REQUEST_TABLE_COLUMNS)


# --- incremental store --------------------------------------------------------


def _batches_path(target: str) -> str:
    return os.path.join(target, "batches")


def _quarantine_path(target: str) -> str:
    return os.path.join(target, "quarantined")


def _ledger_path(target: str) -> str:
    return os.path.join(target, "_merged")


# One row per merged batch (batch_id set) or per compaction (base_id set,
# with the batch ids it covers). A batch of a replayed table also records its
# latest arrival in microseconds and how many rows arrived just then.
LEDGER_SCHEMA = "batch_id bigint, base_id bigint, covers array<bigint>, upto bigint, at_upto bigint"


def _bases_path(target: str) -> str:
    return os.path.join(target, "bases")


def _ledger(spark: SparkSession, target: str) -> list:
    """The ledger rows of ``target``: one small row per merged batch or
    compaction, so this is bounded by the number of batches, not the data."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).json(_ledger_path(target)).collect()
    except Exception as exc:  # no ledger yet: nothing merged
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def merged_batches(spark: SparkSession, target: str) -> set[int]:
    """Ids of the batches already merged into ``target``."""
    return {r["batch_id"] for r in _ledger(spark, target) if r["batch_id"] is not None}


def _record(spark: SparkSession, target: str, batch_id=None, base_id=None, covers=None, upto=None, at_upto=None) -> None:
    entry = spark.createDataFrame([(batch_id, base_id, covers, upto, at_upto)], LEDGER_SCHEMA)
    entry.coalesce(1).write.mode("append").json(_ledger_path(target))


def merge_batch(
    deliveries: DataFrame, log_files: DataFrame, batch_id: int, target: str, upto: int | None = None, at_upto: int | None = None
) -> bool:
    """Merge one batch of delivered rows into the table at ``target``.

    Returns False if the batch was merged before (nothing is done). The batch
    is written under its own id, replacing any partial earlier attempt, and
    only then recorded in the ledger.
    """
    spark = deliveries.sparkSession
    if batch_id in merged_batches(spark, target):
        return False
    written = os.path.join(_batches_path(target), f"batch_id={batch_id}")
    storage.write_table(staged_lines(deliveries, log_files), written)
    bad = spark.read.parquet(written).where(F.col("reason").isNotNull()).select(*LINE_KEY, "received_at", "bad_value", "reason")
    storage.write_table(bad, os.path.join(_quarantine_path(target), f"batch_id={batch_id}"))
    _record(spark, target, batch_id=batch_id, upto=upto, at_upto=at_upto)
    return True


def compact(spark: SparkSession, target: str) -> int:
    """Write the merged table as one new base and record which batches it
    covers; later reads start from that base plus the batches merged after
    it, instead of every batch ever merged. Returns the base id.

    Run it between merges, not during one. Earlier batch and base folders are
    left in place; remove them by retention policy once no reader needs them.
    """
    ledger = _ledger(spark, target)
    base_id = max((r["base_id"] for r in ledger if r["base_id"] is not None), default=0) + 1
    covers = sorted(r["batch_id"] for r in ledger if r["batch_id"] is not None)
    storage.write_table(_merged_rows(spark, target), os.path.join(_bases_path(target), f"base_id={base_id}"))
    _record(spark, target, base_id=base_id, covers=covers)
    return base_id


def _stored_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every row that may be the latest of its line: the newest base and the batches after it."""
    ledger = _ledger(spark, target)
    done = {r["batch_id"] for r in ledger if r["batch_id"] is not None}
    bases = [r for r in ledger if r["base_id"] is not None]
    parts = []
    if bases:
        base = max(bases, key=lambda r: r["base_id"])
        parts.append(spark.read.parquet(os.path.join(_bases_path(target), f"base_id={base['base_id']}")))
        done -= set(base["covers"] or [])
    if done or not parts:
        rows = spark.read.parquet(_batches_path(target)).where(F.col("batch_id").isin(sorted(done)))
        parts.append(rows.drop("batch_id"))
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows


def _merged_rows(spark: SparkSession, target: str) -> DataFrame:
    return latest_rows(_stored_rows(spark, target))


def read_requests(spark: SparkSession, target: str) -> DataFrame:
    """The request table: the latest delivery of each line over all merged
    batches."""
    return latest_rows(request_rows(_stored_rows(spark, target)))


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Malformed lines, each judged by its latest delivery.

    The quarantine table names the lines that ever were malformed. Only for those
    the arrival times of the request table are looked up, to leave out the ones that
    a later delivery made whole."""
    done = sorted(merged_batches(spark, target))
    schema = "file_id bigint, line_no bigint, received_at timestamp, bad_value string, reason string, batch_id bigint"
    if not done:
        return quarantine_rows(spark.createDataFrame([], schema))
    rows = spark.read.schema(schema).parquet(_quarantine_path(target)).where(F.col("batch_id").isin(done)).drop("batch_id")
    held = latest_rows(rows)
    arrivals = _stored_rows(spark, target).select(*LINE_KEY, "received_at").join(held.select(*LINE_KEY), list(LINE_KEY), "left_semi")
    newest = arrivals.groupBy(*LINE_KEY).agg(F.max("received_at").alias("received_at"))
    return quarantine_rows(held.join(newest, [*LINE_KEY, "received_at"], "left_semi"))


def arrival_batches(access_log: DataFrame, unit: str = "week") -> list[tuple[int, object, object]]:
    """Split deliveries into consecutive batches of ``received_at``.

    Returns ``(batch_id, start, end)`` per batch, start inclusive and end
    exclusive, in arrival order. There is one batch per ``unit`` (a
    ``date_trunc`` unit) with deliveries, so the list is short.
    """
    starts = (
        access_log.select(F.date_trunc(unit, "received_at").alias("s"))
        .distinct()
        .orderBy("s")
        .collect()
    )
    bounds = [r["s"] for r in starts]
    return [(i, s, bounds[i + 1] if i + 1 < len(bounds) else None) for i, s in enumerate(bounds)]


def merge_in_batches(tables: LogTables, target: str, unit: str = "week") -> DataFrame:
    """Merge what has arrived since the last call, one batch per ``unit`` of
    arrival, and return the merged request table.

    The ledger holds the latest arrival merged. A call takes the rows from that
    instant on, so later deliveries of a week that was merged before are merged
    too, and after a stop the same call resumes where it stopped. Rows of the
    instant itself are taken again only if more of them have come; merging a
    row twice changes nothing.
    """
    spark = tables.access_log.sparkSession
    arrived = F.unix_micros("received_at")
    ledger = _ledger(spark, target)
    merged = max(((r["upto"], r["at_upto"]) for r in ledger if r["upto"] is not None), default=None)
    batch_id = max((r["batch_id"] for r in ledger if r["batch_id"] is not None), default=-1) + 1
    access_log = tables.access_log
    if merged:
        access_log = access_log.where(arrived >= merged[0])
        if tuple(access_log.agg(F.max(arrived), F.count("*")).first()) == merged:
            return read_requests(spark, target)
    for _, start, end in arrival_batches(access_log, unit):
        rows = access_log.where(F.col("received_at") >= F.lit(start))
        if end is not None:
            rows = rows.where(F.col("received_at") < F.lit(end))
        upto, n = rows.groupBy(arrived.alias("upto")).count().orderBy(F.desc("upto")).first()
        merge_batch(rows, tables.log_files, batch_id, target, upto, n)
        batch_id += 1
    return read_requests(spark, target)


# --- plans ----------------------------------------------------------------------


def access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Full load of the folder's deliveries into the request table."""
    return ingest_log(load_tables(spark, folder), storage.job_folder(spark, "ingest", folder))


def incremental_log_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's deliveries batch by batch (one per week of
    arrival); resumes after a stop."""
    return merge_in_batches(load_tables(spark, folder), storage.job_folder(spark, "merge", folder))


P = common.PARSED_CTE

# The request table: every parsed line with its file's server and name.
ACCESS_LOG_INGEST_SQL = P + """
SELECT p.file_id, p.line_no, l.server, l.file_name, p.host, p.ts_text, p.request, p.status, p.bytes,
       p.day_of_month, p.hour_of_day, p.received_at
FROM parsed p LEFT JOIN log_files l ON l.file_id = p.file_id
"""
INCREMENTAL_LOG_MERGE_SQL = ACCESS_LOG_INGEST_SQL
