"""From delivered rows to the log itself.

A log shipper may deliver a file several times; a later delivery repeats every
line with a later ``received_at`` and an earlier one can stop short or cut its
last line. Some rows are exact repeats. The log is therefore one row per
``(file_id, line_no)``, taken from that line's latest delivery.

The reduction is a single aggregation keyed by the line identity, after one
shuffle on it. No key is skewed: a line has only as many rows as it has
deliveries. For the same reason combining before the shuffle would gain
nothing, and it would sort the log once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")


def latest_per_line(
    rows: DataFrame, key: Sequence[str] = LINE_KEY, order: str = "received_at"
) -> DataFrame:
    """One row per ``key``: every other column taken from the row with the
    greatest ``order``.

    Rows that tie on ``key`` and ``order`` must be identical (true of
    deliveries), so each column can be picked independently with ``max_by``.
    Columns a later step does not use are pruned by Catalyst before the
    shuffle, which is why callers parse first and reduce second.
    """
    others = [c for c in rows.columns if c not in key and c != order]
    rows = rows.repartition(*key)
    aggs = [F.max(order).alias(order)] + [F.max_by(c, order).alias(c) for c in others]
    return rows.groupBy(*key).agg(*aggs).select(*rows.columns)


def latest_rows(rows: DataFrame) -> DataFrame:
    """:func:`latest_per_line` for callers that use every column.

    The latest row is picked as a whole, with one comparison instead of one for each
    column; in return, columns that a later step does not use are not pruned."""
    fields = [c for c in rows.columns if c not in LINE_KEY]
    latest = rows.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(F.max_by(F.struct(*fields), "received_at").alias("latest"))
    return latest.select(*LINE_KEY, "latest.*").select(*rows.columns)


def latest_wanted(rows: DataFrame, wanted: Column) -> DataFrame:
    """:func:`latest_per_line` of ``rows``, only where ``wanted`` holds for that
    latest row.

    Rows that are not wanted cross the shuffle with their key and time alone, to
    show that an earlier, wanted delivery no longer counts. ``rows`` should have
    no more columns than the caller needs.
    """
    fields = [c for c in rows.columns if c not in (*LINE_KEY, "received_at")]
    packed = rows.select(*LINE_KEY, "received_at", F.when(wanted, F.struct(*fields)).alias("fields"))
    latest = latest_per_line(packed).where(F.col("fields").isNotNull())
    return latest.select(*LINE_KEY, "received_at", "fields.*")


def current_log_lines(access_log: DataFrame) -> DataFrame:
    """The log: one row per line of each file, from its latest delivery.

    Columns ``file_id, line_no, value, received_at``. NULL and empty values
    are kept as they are.
    """
    rows = access_log.select("file_id", "line_no", "value", "received_at")
    return latest_per_line(rows)


def line_sample_fraction(seed: int) -> Column:
    """A number in [0, 1) fixed by the line identity and ``seed``.

    It depends on nothing but ``(file_id, line_no, seed)``, so a sample is
    the same however the data is partitioned, and every delivery of one line
    gets the same number.
    """
    bits = F.xxhash64(F.col("file_id"), F.col("line_no"), F.lit(seed)).bitwiseAND(
        F.lit((1 << 53) - 1)
    )
    return bits.cast("double") / F.lit(float(1 << 53))


def sample_deliveries(access_log: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each line, with all its deliveries, with probability ``fraction``.

    Sampling happens before the latest-delivery reduction, so the shuffle only
    moves the sampled lines.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return access_log.where(line_sample_fraction(seed) < F.lit(fraction))


def sample_log_lines(access_log: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible sample of the log: each line kept with probability
    ``fraction``; same input, fraction and seed give the same rows."""
    return current_log_lines(sample_deliveries(access_log, fraction, seed))
