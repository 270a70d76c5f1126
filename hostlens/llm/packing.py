"""Packing documents into training sequences: exact complements first, then best fit.

Only the counts of pieces by length matter for a packing, and there are at most
``capacity`` lengths. So the plan is made from that small histogram, whatever
the size of the corpus, and the pieces then look up their places by length and
rank. Text and ids never take part in a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.encode import encoder
from hostlens.llm.tables import read, store
from hostlens.llm.words import slices

CAPACITY = 2048
#: Pieces of one length that are ranked in one task.
RANK_ROWS = 500_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's token ids with an
    end id 0, cut after every ``capacity`` ids. ``ids`` holds little-endian
    unsigned 32-bit numbers. A null text reads as empty and so is one end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for row, to, _, _ in slices(batch.column(1), 1 << 21):
                ids, lengths = encode(batch.column(1)[row:to].to_pylist())
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(row, to), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.repeat(lengths, pieces) - start, capacity)
                data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array([data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class _Counts:
    """Pieces still to place, by length."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)

    def singles(self, gap: int) -> tuple[int, ...]:
        return (gap,) if gap and self.left[gap] else ()

    def pair(self, gap: int) -> tuple[int, ...]:
        """The available pair that sums to ``gap``, with its longer part as long as can be."""
        a = np.arange((gap + 1) // 2, gap)
        b = gap - a
        ok = np.flatnonzero((self.left[a] > (a == b)) & (self.left[b] > 0))
        return (int(a[ok[-1]]), int(b[ok[-1]])) if len(ok) else ()

    def triple(self, gap: int) -> tuple[int, ...]:
        for a in np.flatnonzero(self.left[: max(gap - 1, 0)])[::-1].tolist():
            self.left[a] -= 1
            rest = self.pair(gap - a) if a else ()
            self.left[a] += 1
            if rest:
                return (a, *rest)
        return ()

    def times(self, parts: tuple[int, ...]) -> int:
        lengths, needed = np.unique(parts, return_counts=True)
        return int((self.left[lengths] // needed).min())

    def take(self, parts: tuple[int, ...], times: int) -> None:
        np.subtract.at(self.left, list(parts), times)


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that place every piece.

    ``counts[n]`` is the number of pieces of length n. The longest piece opens
    a sequence; a single length, a pair or a triple that fills its gap exactly
    is used as often as its parts are there. Pieces without such a complement
    are filled up by best fit: always the longest piece that still has room.
    Each entry uses up a length, so the plan has a few entries per length.
    """
    pool, plan = _Counts(counts), []
    rest = np.zeros_like(pool.left)
    for longest in range(capacity, 0, -1):
        while pool.left[longest]:
            gap = capacity - longest
            pool.left[longest] -= 1
            fill = pool.singles(gap) or pool.pair(gap) or pool.triple(gap)
            pool.left[longest] += 1
            if gap and not fill:
                rest[longest], pool.left[longest] = pool.left[longest], 0
                break
            parts = (longest, *fill)
            times = pool.times(parts)
            pool.take(parts, times)
            plan.append((parts, times))
    pool.left = rest
    for longest in range(capacity, 0, -1):
        while pool.left[longest]:
            parts, room = [longest], capacity - longest
            pool.left[longest] -= 1
            while len(fits := np.flatnonzero(pool.left[: room + 1])):
                parts.append(int(fits[-1]))
                room -= parts[-1]
                pool.left[parts[-1]] -= 1
            np.add.at(pool.left, parts, 1)
            times = pool.times(tuple(parts))
            pool.take(tuple(parts), times)
            plan.append((tuple(parts), times))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Every sequence holds at most ``capacity`` ids without gaps, and every piece
    has one place, also pieces of repeated rows. ``pieces`` is read twice, so
    pass a stored table. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    runs, sequence = [], 0
    placed = np.zeros(capacity + 1, np.int64)
    for parts, times in plan_packing(counts, capacity):
        offset = 0
        for length in parts:
            runs.append((length, placed[length], sequence, offset))
            placed[length] += times
            offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 4)

    # Rank within a length: rank within a share of its pieces, plus the shares before it.
    shares = int(counts.max() // RANK_ROWS) + 1
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = pieces.groupBy("length", "share").count().selectExpr(
        "length", "share", "sum(count) over (partition by length order by share) - count as before"
    )
    ranked = pieces.selectExpr("*", "row_number() over (partition by length, share order by doc_id, piece) - 1 as place").join(before, ["length", "share"])
    ranked = ranked.selectExpr(*pieces.drop("share").columns, "before + place as place")
    plan = spark.sparkContext.broadcast(runs)  # a few rows per length

    def look_up(lengths: pd.Series, places: pd.Series) -> pd.DataFrame:
        runs = plan.value
        span = np.int64(1) << np.int64(48)
        at = np.searchsorted(runs[:, 0] * span + runs[:, 1], lengths.to_numpy() * span + places.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 2] + places.to_numpy() - runs[at, 1], "offset": runs[at, 3]})

    spot = F.pandas_udf(look_up, "sequence_id long, offset long")
    return ranked.withColumn("spot", spot("length", "place")).select(*pieces.drop("share").columns, "spot.sequence_id", "spot.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all pieces of the ``documents`` table in 2048-id sequences."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read(spark, folder, "documents"), tokenizer)
    return pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))
