"""Language identification with interpolated Kneser-Ney models of characters.

Letters are read in lower case, everything between two words as one space. The
counts of all four-character runs are taken from every labelled text, and the
lower orders follow from them: their counts are the numbers of different
characters seen before a run. A model keeps all runs in sorted arrays of 64-bit
keys, 16 bits a character. Runs with the same last but one character lie in the
same part of the model, so a part of bounded size can score its runs alone, and
the texts are read once for each part. A text belongs to the language with the
lowest cross-entropy per character.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store

ORDER = 4
DISCOUNT = 0.75
#: Runs times languages that one part of the models holds, unless a single character has more.
CELLS = 1 << 23
UNKNOWN = "und"


@lru_cache(1)
def _characters() -> np.ndarray:
    """For each code point the 16-bit code of its lower case if it is a letter, else a space.

    Letters beyond 16 bits get hashed codes in the range of the surrogates and
    of private use, which holds no letters."""
    codes = np.full(sys.maxunicode + 1, 32, np.uint16)
    for i in range(len(codes)):
        if (c := chr(i)).isalpha():
            low = ord(c.lower()[0])
            codes[i] = low if low < 1 << 16 else 0xD800 + low * 0x9E3779B1 % (1 << 32) * 0x2100 // (1 << 32)
    return codes


def character_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(keys, first key of each text, then their number). A text has one run per
    character, its first ones reaching back into spaces; without letters it has none."""
    codes = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    text = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    letters = _characters()[np.concatenate(codes) if codes else np.empty(0, np.uint32)]
    new = np.ones(len(text), bool)
    new[1:] = text[1:] != text[:-1]
    space = letters == 32
    before = np.ones(len(text), bool)
    before[1:] = space[:-1]
    keep = ~space | ~(before | new)
    text, letters = text[keep], letters[keep]
    padded = np.full(len(letters) + (ORDER - 1) * len(codes), 32, np.uint64)
    at = np.arange(len(letters)) + (text + 1) * (ORDER - 1)
    padded[at] = letters
    keys = np.zeros(len(at), np.uint64)
    for back in range(ORDER - 1, -1, -1):
        keys = keys << np.uint64(16) | padded[at - back]
    return keys, np.searchsorted(text, np.arange(len(codes) + 1))


def count_runs(docs: DataFrame) -> DataFrame:
    """``lang, key, n`` over all texts of ``docs(text, lang)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64)

        def rows(lang: str) -> pa.RecordBatch:
            keys, n = merged(held.pop(lang))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                texts = batch.column(0).filter(pa.array(langs == lang)).to_pylist()
                for at in range(0, len(texts), 200):
                    held.setdefault(lang, []).append(np.unique(character_runs(texts[at : at + 200])[0], return_counts=True))
                if len(held[lang]) > 30:
                    held[lang] = [merged(held[lang])]
                if len(held[lang][0][0]) > 1_000_000:
                    yield rows(lang)
        for lang in list(held):
            yield rows(lang)

    return docs.select("text", "lang").mapInArrow(run, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


class Models:
    """Kneser-Ney models of several languages over the same sorted keys.

    This part scores the runs whose last but one character is in ``middles``, from
    all such ``runs(lang, key, n)`` and the single ``characters`` of all texts."""

    def __init__(self, langs: list[str], middles: range, characters: pd.DataFrame, runs: pd.DataFrame):
        self.langs, self.middles = langs, middles
        self.orders = []
        counts = {1: self._table(characters), ORDER: self._table(runs)}
        for order in range(ORDER - 1, 1, -1):
            longer, table = counts[order + 1]
            short, inverse = np.unique(longer & np.uint64((1 << 16 * order) - 1), return_inverse=True)
            fewer = np.zeros((len(short), len(langs)))
            np.add.at(fewer, inverse, table > 0)
            counts[order] = short, fewer
        #: logarithm of the probability of a character not seen in a language
        self.floor = -np.log(len(counts[1][0]) + 1)
        for order in range(1, ORDER + 1):
            found, table = counts[order]
            contexts, inverse = np.unique(found >> np.uint64(16), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(langs)))
            np.add.at(total, inverse, table)
            np.add.at(kinds, inverse, table > 0)
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            lower = np.exp(self.log_probability(found & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
            p = np.maximum(table - DISCOUNT, 0) / np.maximum(total[inverse], 1) + back[inverse] * lower
            self.orders.append((found, np.log(p).astype(np.float32), contexts, np.log(back).astype(np.float32)))

    def _table(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found, inverse = np.unique(rows["key"].to_numpy().view(np.uint64), return_inverse=True)
        table = np.zeros((len(found), len(self.langs)))
        table[inverse, np.searchsorted(self.langs, rows["lang"].to_numpy(str))] = rows["n"]
        return found, table

    def log_probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """(keys, languages) logarithms of the probability of each key's last character after the others."""
        if order == 0:
            return np.full((len(keys), len(self.langs)), self.floor, np.float32)
        found, p, contexts, back = self.orders[order - 1]
        at = np.minimum(np.searchsorted(found, keys), len(found) - 1)
        out = p[at]
        new = np.flatnonzero(found[at] != keys)
        if len(new):
            context = keys[new] >> np.uint64(16)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where((contexts[at] == context)[:, None], back[at], np.float32(0))
            out[new] = weight + self.log_probability(keys[new] & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out

    def surprise(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """((texts, languages) nats of this part's runs, characters per text)."""
        keys, first = character_runs(texts)
        middle = keys >> np.uint64(16) & np.uint64(0xFFFF)
        own = np.flatnonzero((middle >= self.middles.start) & (middle < self.middles.stop))
        starts, nats = np.searchsorted(own, first), np.zeros((len(texts), len(self.langs)))
        some = np.flatnonzero(np.diff(starts))
        if len(some):
            distinct, at = np.unique(keys[own], return_inverse=True)  # in order they are found faster
            nats[some] = -np.add.reduceat(self.log_probability(distinct)[at], starts[some], dtype=np.float64)
        return nats, np.diff(first)


def train(docs: DataFrame) -> list[Models]:
    """The parts of the models of every language in ``docs(text, lang)``, from all its
    texts; none if no text has a language and a letter."""
    runs = store(count_runs(docs.where("lang is not null and text is not null")), "runs")
    langs = sorted(r.lang for r in runs.select("lang").distinct().collect())
    if not langs:
        return []
    runs = runs.withColumn("middle", F.expr("shiftrightunsigned(key, 16) & 65535L"))
    pairs = runs.select("lang", "middle", F.expr("key & 65535L").alias("key")).distinct()
    characters = pairs.groupBy("lang", "key").agg(F.count("*").alias("n")).toPandas()  # at most 65,536 for each language
    sizes = runs.groupBy("middle").agg(F.count_distinct("key").alias("n")).orderBy("middle").collect()  # at most 65,536
    edges, held = [0], 0
    for r in sizes:
        if held and (held + r.n) * len(langs) > CELLS:
            edges.append(r.middle)
            held = 0
        held += r.n
    parts = [range(*x) for x in zip(edges, [*edges[1:], 1 << 16], strict=True)]
    own = lambda part: runs.where(F.col("middle").between(part.start, part.stop - 1)).select("lang", "key", "n")
    return [Models(langs, part, characters, own(part).toPandas()) for part in parts]


def identify(docs: DataFrame, models: list[Models], limits: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, lang_pred, score, cross_entropy, accepted`` for every row of ``docs``.

    ``lang_pred`` is the language of the lowest cross-entropy, ties going to the
    first name, and ``und`` for texts that are null or have no letter (score 0).
    ``score`` is that language's share among all models' likelihoods of a few
    words. ``accepted`` is false where the cross-entropy exceeds the language's
    limit. Without models every text is ``und``. Rows that repeat an id or have
    none are judged by their own texts. Only ``doc_id`` and ``text`` are read."""
    if not models:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted"))
    langs = models[0].langs
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    sums = [_surprise(texts, part).withColumn("part", F.lit(i)) for i, part in enumerate(models)]
    copies = F.count_if(F.col("part") == 0)
    nats = F.array(*(F.sum(F.col("nats")[i]) / copies / F.greatest(F.max("size"), F.lit(1)) for i in range(len(langs))))
    found = reduce(DataFrame.unionAll, sums).groupBy("doc_id", "digest").agg(copies.alias("copies"), F.max("size").alias("size"), nats.alias("nats"))
    found = found.withColumn("least", F.array_min("nats")).withColumn("place", F.array_position("nats", F.col("least")).cast("int"))
    share = F.expr("1 / aggregate(nats, 0D, (sum, x) -> sum + exp(least(size, 50) * (least - x)))")
    limit = F.array(*(F.lit(float((limits or {}).get(x, np.inf))) for x in langs))
    some = F.col("size") > 0
    # Rows alike in id and text were scored together; they come apart again a thousand at a time.
    found = found.withColumn("from", F.explode(F.expr("sequence(1, copies, 1000)")))
    return found.withColumn("copy", F.explode(F.expr("sequence(from, least(from + 999, copies))"))).select(
        "doc_id",
        F.when(some, F.element_at(F.array(*map(F.lit, langs)), F.col("place"))).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(some, share).otherwise(0.0).alias("score"),
        F.col("least").alias("cross_entropy"),
        (some & (F.col("least") <= F.element_at(limit, F.col("place")))).alias("accepted"),
    )


def _surprise(texts: DataFrame, part: Models) -> DataFrame:
    """``doc_id, digest, size, nats`` of each row: its characters and the nats of the part's runs in each language."""
    shared = texts.sparkSession.sparkContext.broadcast(part)  # bounded by CELLS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(shared.value.langs)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                nats, sizes = shared.value.surprise(rows.column(2).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, nats.size + 1, width), pa.int32()), pa.array(nats.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sizes), lists], ["doc_id", "digest", "size", "nats"])

    return texts.mapInArrow(run, "doc_id long, digest long, size long, nats array<double>")


def rejection_limits(docs: DataFrame, share: float = 0.001) -> dict[str, float]:
    """The cross-entropy that all but ``share`` of each language's texts in
    ``docs(doc_id, text, lang)`` stay below. Either half of the texts, by id, is scored by
    models of the other half."""
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    found = reduce(DataFrame.unionAll, [identify(docs.where((half == i) & F.col("lang").isNotNull()), train(docs.where(half != i))) for i in (0, 1)])
    right = found.join(docs.selectExpr("doc_id", "lang as lang_pred").distinct(), ["doc_id", "lang_pred"], "left_semi").where("accepted")
    return dict(right.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", 1 - share, 10_000)).collect())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all ``documents``; every fourth one, by its id's checksum, is held out of the training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read(spark, folder, "documents")
    seen = docs.where(~held_out)
    found = identify(docs, train(seen), rejection_limits(seen))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
