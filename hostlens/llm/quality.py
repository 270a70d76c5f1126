"""Quality selection by importance resampling over hashed n-grams.

Two bag models over the same hash buckets of words and word pairs are counted:
one from texts of known good quality (the target), one from all texts (raw). A
document's weight is the ratio of its likelihoods under both. Documents are then
drawn without replacement, in proportion to their weights, by adding Gumbel
noise to the logarithms and keeping the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store
from hostlens.llm.words import WHITE_SPACE, WordHasher, slices, windows

BUCKETS = 1 << 16
#: Good documents that the target model is counted from, at most; chosen by hash.
TARGET_ROWS = 20_000
#: Share of the good documents whose weights may lie below the level that k is read from.
MISSED = 0.005
#: Part of the raw model in the target model, for n-grams that the target lacks.
RAW_PART = 0.1


def grams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, row after, buckets, text number of each) for slices of the texts."""
    hasher = WordHasher(WHITE_SPACE, lower=False)
    for row, to, data, bounds in slices(texts):
        words = hasher(data, bounds)
        text = np.repeat(np.arange(to - row), np.diff(words.first))
        pairs = np.flatnonzero(text[1:] == text[:-1])
        # endings tell junk from prose even where a word as such is new
        endings = [windows(words.hashes, 2)[pairs], words.hashes, _endings(words)]
        yield row, to, (np.concatenate(endings) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate([text[pairs], text, text])


def _endings(words) -> np.ndarray:
    """One hash for the last two bytes of each word and whether it starts in upper case."""
    last, before = words.data[words.end - 1].astype(np.uint64), words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64)
    upper = (words.data[words.start] - np.uint8(65) < 26).astype(np.uint64)
    return ((last << np.uint64(9)) ^ (before << np.uint64(1)) ^ upper) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _ in grams(batch.column(0)):
                counts += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        out[bucket] = n
    return out


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, n_grams, log_weight``: the sum of each text's log ratios."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, n = np.zeros((2, batch.num_rows))
            for row, to, buckets, text in grams(batch.column(1)):
                weight[row:to] = np.bincount(text, shared.value[buckets], to - row)
                n[row:to] = np.bincount(text, minlength=to - row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int64)), pa.array(weight)], ["doc_id", "n_grams", "log_weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_grams long, log_weight double")


def select_by_quality(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """``doc_id, n_grams, log_weight, selected`` for every row of ``docs``.

    ``labels(doc_id, quality)`` marks the target with 1. ``k`` documents are
    selected. By default k is the number of documents that look like the
    target: those whose mean weight per n-gram is at least that of all but
    ``MISSED`` of the target. Noise comes from the id and ``seed``, so a rerun
    selects the same.

    Texts without words (also null) have weight 0 in the logarithm and rank
    below all others; only a ``k`` beyond those selects them. Rows that
    repeat an id have the same noise. Without labels all documents weigh the
    same and k is their number. Other columns are not read."""
    docs = docs.select("doc_id", "text")
    target = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS)
    apart = F.pmod(F.xxhash64("doc_id", F.lit("level")), F.lit(4)) == 0  # not counted, so that the level holds for new texts
    raw, good = gram_counts(docs), gram_counts(docs.join(F.broadcast(target.where(~apart)), "doc_id", "left_semi"))
    share = (raw + 1) / (raw.sum() + BUCKETS)
    ratios = np.log(((1 - RAW_PART) * good / max(good.sum(), 1) + RAW_PART * share) / share) if good.any() else np.zeros(BUCKETS)
    noise = -F.log(-F.log((F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)))
    scored = store(importance(docs, ratios).withColumn("key", F.col("log_weight") + noise), "weights")
    words = F.col("n_grams") > 0
    with_words = scored.where(words)
    if k is None and not good.any():
        k = scored.count()
    if k is None:
        mean = F.col("log_weight") / F.greatest("n_grams", F.lit(1))
        level = scored.join(F.broadcast(target.where(apart)), "doc_id", "left_semi").agg(F.percentile_approx(mean, MISSED, 10_000)).first()[0]
        k = with_words.where(mean >= F.lit(level if level is not None else 0.0)).count()
    rest = _top(scored.where(~words), k - with_words.count())
    return scored.withColumn("selected", F.when(words, _top(with_words, k)).otherwise(rest)).drop("key")


def _top(scored: DataFrame, k: int):
    """Whether a row is among the ``k`` largest by (key, doc_id). The k-th key is
    closed in on by counting, so no task sorts all rows."""
    low, high, n = *scored.agg(F.min("key"), F.max("key")).first(), scored.count()
    if k >= n:
        return F.lit(True)
    if k <= 0:
        return F.lit(False)
    above = 0  # rows over ``high``
    while (inside := scored.where(F.col("key").between(low, high))).count() > 10_000 and low < high:
        step = (high - low) / 1000
        counts = dict(inside.groupBy(F.floor((F.col("key") - low) / step).alias("part")).count().collect())
        for part in sorted(counts, reverse=True):
            if above + counts[part] >= k:
                break
            above += counts[part]
        new = max(low, low + part * step * (1 - 1e-12)), min(high, low + (part + 1) * step * (1 + 1e-12))
        if new == (low, high):
            break
        low, high = new
        above = scored.where(F.col("key") > high).count()
    last = inside.select("key", "doc_id").orderBy(F.desc("key"), F.desc("doc_id")).limit(k - above).orderBy("key", "doc_id").first()
    tied = (F.col("key") == last["key"]) & F.coalesce(F.col("doc_id") >= last["doc_id"], F.lit(last["doc_id"] is None))
    return (F.col("key") > last["key"]) | tied


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weights and selection of all ``documents``."""
    return select_by_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
