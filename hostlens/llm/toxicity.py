"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the words' first letters, so that an insult is
known in other endings too. Each term has a weight and a short vector; the
products of vectors weigh pairs of terms that a sum of weights would miss, such
as an insult together with the mention of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read
from hostlens.llm.words import NOT_ALPHANUMERIC, WordHasher, slices

#: Hash buckets of terms.
BUCKETS = 1 << 20
#: Labelled documents that the machine is fitted on, at most; chosen by hash.
TRAINING_ROWS = 12_000
#: Bytes of the word beginnings that are terms too.
BEGINNINGS = (4, 5, 6)
FACTORS = 4


def term_buckets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(row, row after, buckets, text number of each) for slices of the texts."""
    hasher = WordHasher(NOT_ALPHANUMERIC, lower=True)
    for row, to, data, bounds in slices(texts):
        words = hasher(data, bounds)
        text = np.repeat(np.arange(to - row), np.diff(words.first))
        terms = [words.hashes, *(hasher.beginnings(words, n) for n in BEGINNINGS)]
        yield row, to, (np.concatenate(terms) & np.uint64(BUCKETS - 1)).astype(np.int64), np.tile(text, len(terms))


class Machine:
    """A fitted factorization machine over the terms that tell the classes apart."""

    def __init__(self, terms: np.ndarray):
        self.slot = np.full(BUCKETS, -1, np.int32)
        self.slot[terms] = np.arange(len(terms))
        self.bias = 0.0
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(3).normal(0, 0.05, (len(terms), FACTORS))

    def score(self, slots: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Probability of each of ``n`` texts that holds the given distinct terms."""
        linear = np.bincount(text, self.weights[slots], n)
        pairs = np.zeros(n)
        for k in range(FACTORS):
            v = self.factors[slots, k]
            pairs += np.bincount(text, v, n) ** 2 - np.bincount(text, v * v, n)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))

    def present(self, buckets: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (slot, text) pairs of the machine's own terms."""
        slots = self.slot[buckets]
        own = slots >= 0
        both = np.unique(text[own] * np.int64(len(self.weights) + 1) + slots[own])
        return both % (len(self.weights) + 1), both // (len(self.weights) + 1)

    def fit(self, slots: np.ndarray, text: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.1, decay: float = 1e-4) -> None:
        """Full-batch AdaGrad on the logistic loss."""
        squares_w, squares_v = np.full(len(self.weights), 1e-8), np.full(self.factors.shape, 1e-8)
        self.bias = float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
        for _ in range(rounds):
            error = (self.score(slots, text, len(labels)) - labels) / np.sqrt(len(labels))
            own = error[text]
            slope = np.bincount(slots, own, len(self.weights)) + decay * self.weights
            squares_w += slope**2
            self.weights -= rate * slope / np.sqrt(squares_w)
            for k in range(FACTORS):
                v = self.factors[slots, k]
                slope = np.bincount(slots, own * (np.bincount(text, v, len(labels))[text] - v), len(self.weights)) + decay * self.factors[:, k]
                squares_v[:, k] += slope**2
                self.factors[:, k] -= rate / 4 * slope / np.sqrt(squares_v[:, k])


def fit(docs: DataFrame, labels: DataFrame) -> Machine | None:
    """A machine fitted on ``labels(doc_id, toxic)`` of ``docs``, at most
    ``TRAINING_ROWS`` of them; None without both classes."""
    some = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, to, buckets, text in term_buckets(batch.column(0)):
                both = np.unique(text * np.int64(BUCKETS) + buckets)
                terms = np.split((both % BUCKETS).astype(np.int32), np.searchsorted(both // BUCKETS, np.arange(1, to - row)))
                yield pa.RecordBatch.from_arrays([batch.column(1)[row:to], pa.array([t.tobytes() for t in terms], pa.binary())], ["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic").mapInArrow(run, "toxic int, terms binary").toPandas()
    truth = rows["toxic"].to_numpy(float)
    if not 0 < truth.sum() < len(truth):
        return None
    terms = [np.frombuffer(t, np.int32) for t in rows["terms"]]
    flat, text = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    # Keep terms whose share among toxic texts differs from that among others beyond chance.
    on = truth[text] > 0
    bad, good = np.bincount(flat[on], minlength=BUCKETS), np.bincount(flat[~on], minlength=BUCKETS)
    share = truth.mean()
    spread = (bad - share * (bad + good)) / np.sqrt(share * (1 - share) * np.maximum(bad + good, 1))
    machine = Machine(np.flatnonzero((np.abs(spread) > 5) & (bad + good >= 3)))
    machine.fit(*machine.present(flat.astype(np.int64), text), truth)
    return machine


def toxicity(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, from 0 to 1.

    A null or empty text gets the score of no terms; without a machine all
    scores are 0. Only ``doc_id`` and ``text`` are read."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for row, to, buckets, text in term_buckets(batch.column(1)) if machine else ():
                score[row:to] = machine.score(*machine.present(buckets, text), to - row)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Toxicity of all ``documents``; every fourth one, by its id's checksum, is held out of the fit."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read(spark, folder, "documents")
    found = toxicity(docs, fit(docs, read(spark, folder, "labels").where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))
