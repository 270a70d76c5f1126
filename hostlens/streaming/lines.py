"""Streaming deliveries counted once per line, under the line's latest text.

A re-delivered line must replace its earlier text, not add to it. That needs
state per line, which Structured Streaming keeps in its state store and
checkpoints with the query: :func:`line_changes` groups each micro-batch by
blocks of consecutive lines of a file and, with ``applyInPandasWithState``,
compares each line's newest delivery with the one it saw before. When a newer delivery moves the
line to another cell it emits a retraction (-1) of the old cell and an
insertion (+1) of the new one; a repeat or an older delivery emits nothing.
Summing those changes (:func:`running_cells`) gives, after every batch, the
same counts a batch job gives over everything received so far.

The per-block function compares the at most :data:`LINE_BLOCK` lines of a block
in plain Python; everything before and after it (parsing, country
tags, the running sums) is Spark's own code. State holds one small entry per
line; on a cluster it belongs in the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hostlens.operators import countries as country_ops
from hostlens.operators import parse as parse_ops

CELL_COLUMNS = ("country", "host", "day_of_month", "hour_of_day")

# Lines of one file are kept in blocks of this many consecutive line numbers;
# a block is the unit of state, so a group never holds more lines than this,
# however large a file is.
LINE_BLOCK = 256

BLOCK_STATE_SCHEMA = (
    "line_no array<bigint>, received_us array<bigint>, country array<string>, "
    "host array<string>, day_of_month array<int>, hour_of_day array<int>"
)
CHANGE_SCHEMA = "country string, host string, day_of_month int, hour_of_day int, delta bigint"
_STATE_FIELDS = ("line_no", "received_us", *CELL_COLUMNS)


def _plain(column: pd.Series) -> list:
    """The column's values as ``int`` or ``str``, missing ones as None."""
    return [v if isinstance(v, (str, int)) else None if pd.isna(v) else int(v) for v in column.tolist()]


def _block_changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Cell changes caused by the newest deliveries of one block of lines.

    Each line keeps the cell of its newest delivery; a newer delivery with
    another cell retracts the old cell (-1) and adds the new one (+1). A block is
    small and there are very many, so its lines are held in a dict: setting up
    data frames to join would take far longer than the lines themselves.
    """
    before = {line: (at, cell) for line, at, *cell in zip(*state.get)} if state.exists else {}
    now = dict(before)
    for pdf in batches:
        for line, at, *cell in zip(*(_plain(pdf[name]) for name in _STATE_FIELDS)):
            if line is not None and at is not None and (line not in now or at > now[line][0]):
                now[line] = (at, cell)
    newer = [line for line, latest in now.items() if latest is not before.get(line)]
    if not newer:
        return
    state.update(tuple(map(list, zip(*((line, at, *cell) for line, (at, cell) in now.items())))))
    moved = [line for line in newer if line not in before or now[line][1] != before[line][1]]
    changes = [(*now[line][1], 1) for line in moved] + [(*before[line][1], -1) for line in moved if line in before]
    if changes:
        yield pd.DataFrame(changes, columns=[*CELL_COLUMNS, "delta"])


def line_block(line_no):
    """The block of consecutive line numbers a line belongs to."""
    return F.floor(line_no / F.lit(LINE_BLOCK)).cast("bigint")


def tagged_deliveries(deliveries: DataFrame, countries: DataFrame) -> DataFrame:
    """Each delivered row with its line key, arrival time and cell: country
    and host (both NULL outside every country), day and hour."""
    parsed = parse_ops.parse_lines(
        deliveries.select("file_id", "line_no", F.unix_micros("received_at").alias("received_us"), "value")
    ).select("file_id", "line_no", "received_us", "host", "day_of_month", "hour_of_day")
    tagged = country_ops.with_country(parsed, countries)
    return tagged.select(
        "file_id",
        "line_no",
        "received_us",
        "country",
        F.when(F.col("country").isNotNull(), F.col("host")).alias("host"),
        "day_of_month",
        "hour_of_day",
    )


def line_changes(deliveries: DataFrame, countries: DataFrame) -> DataFrame:
    """Cell changes (+1 / -1) as lines arrive, each line counted once under
    its latest text."""
    return (
        tagged_deliveries(deliveries, countries)
        .withColumn("block", line_block(F.col("line_no")))
        .groupBy("file_id", "block")
        .applyInPandasWithState(
            _block_changes,
            CHANGE_SCHEMA,
            BLOCK_STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def running_cells(deliveries: DataFrame, countries: DataFrame) -> DataFrame:
    """Running requests per (country, host, day, hour) over the lines
    received so far; requests outside every country keep only day and hour."""
    return (
        line_changes(deliveries, countries)
        .groupBy(*CELL_COLUMNS)
        .agg(F.sum("delta").alias("requests"))
    )
