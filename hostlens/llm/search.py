"""Ranked lexical search with sketches that bound each document's scores.

A term's impact on a document grows with how often it occurs there, so a document's
sketch folds its terms into few hashed places and keeps the largest count of each.
Looking up a query's terms there can only overstate its score. The documents with
the highest bounds are scored exactly first; only those whose bound reaches the
lowest score of the best ones found have their text scored, too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store
from hostlens.llm.words import NOT_ALPHANUMERIC, WordHasher, slices

#: Independent foldings of a sketch; a term's count is at most the least of its places.
FOLDINGS = 3
#: Places of a folding for each distinct term, at least.
PLACES = 4
#: Bits of the term hash that choose the place in one folding.
PLACE_BITS = 21
#: Counts that one byte stands for: exact up to 128, then rounded up in steps of an eighth of a doubling.
COUNTS = np.concatenate([np.arange(129.0), np.ceil(128 * 2 ** (np.arange(1, 127) / 8)), [2.0**62]])
#: Items, and distinct terms unless one item has more, that are looked up in one pass.
BLOCK_ITEMS, BLOCK_TERMS = 256, 8192
#: Documents per item, as a multiple of those wanted, that are scored to find where bounds may stop.
FIRST = 4
#: Bounds are raised by this share, far above the rounding of single-precision sums.
SLACK = 1e-4


class Index(NamedTuple):
    """Sketches of a corpus and its term statistics."""

    sketches: DataFrame  #: doc_id, n, sketch, text of each document with a term
    terms: DataFrame  #: term, df
    documents: int  #: documents with a term
    length: int  #: their terms with repeats


class Block(NamedTuple):
    """Terms of some items and their weights, and the corpus statistics that scores need."""

    vocabulary: np.ndarray  #: uint64, ascending
    weights: np.ndarray  #: a row per term, a column per item
    documents: int
    length: int

    def norms(self, n: np.ndarray) -> np.ndarray:
        """The length norm m of documents with n terms."""
        return 50 + 50 * n * self.documents // self.length


def distinct_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, row after, terms per text, text number, term hash, count) for slices of
    the texts; the last three hold an entry per distinct term of a text."""
    hasher = WordHasher(NOT_ALPHANUMERIC, lower=True)
    for row, to, data, bounds in slices(texts):
        words = hasher(data, bounds)
        text = np.repeat(np.arange(to - row), np.diff(words.first))
        order = np.lexsort((words.hashes, text))
        text, terms = text[order], words.hashes[order]
        new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (terms[1:] != terms[:-1])])) if len(text) else np.empty(0, int)
        yield row, to, np.diff(words.first), text[new], terms[new], np.diff(np.append(new, len(text)))


def places(terms: np.ndarray, folding: int, width: np.ndarray | int) -> np.ndarray:
    """Where terms fall in one folding of the given width, a power of two."""
    return (terms >> np.uint64(PLACE_BITS * folding)).astype(np.int64) & (width - 1)


def fold(texts: int, text: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The sketches of some texts, from the distinct terms of each."""
    distinct = np.maximum(np.bincount(text, minlength=texts), 1)
    width = np.minimum(1 << np.ceil(np.log2(PLACES * distinct)).astype(np.int64), 1 << PLACE_BITS)
    offsets = np.concatenate([[0], np.cumsum(FOLDINGS * width)])
    data = np.zeros(offsets[-1], np.uint8)
    codes = np.searchsorted(COUNTS, counts).astype(np.uint8)
    for f in range(FOLDINGS):
        np.maximum.at(data, offsets[text] + f * width[text] + places(terms, f, width[text]), codes)
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def index(docs: DataFrame, flush: int = 2_000_000) -> Index:
    """Sketches and term statistics of all ``docs``, from one reading of their texts.

    Each sketch is stored beside its text, so that texts are scored where their
    bounds are found and never cross a shuffle."""
    names = ["doc_id", "n", "sketch", "text", "term", "df"]

    def term_rows(found: list[np.ndarray], texts: pa.DataType) -> pa.RecordBatch:
        terms, df = np.unique(np.concatenate(found), return_counts=True)
        none = [pa.nulls(len(terms), t) for t in (pa.int64(), pa.int64(), pa.binary(), texts)]
        return pa.RecordBatch.from_arrays([*none, pa.array(terms.view(np.int64)), pa.array(df)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size, texts = [np.empty(0, np.uint64)], 0, pa.string()
        for batch in batches:
            texts = batch.column(1).type
            for row, to, n, text, terms, counts in distinct_terms(batch.column(1)):
                none = pa.nulls(to - row, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:to], pa.array(n), fold(to - row, text, terms, counts), batch.column(1)[row:to], none, none], names)
                found, size = [*found, terms], size + len(terms)
                if size > flush:
                    yield term_rows(found, texts)
                    found, size = [np.empty(0, np.uint64)], 0
        yield term_rows(found, texts)

    rows = store(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, sketch binary, text string, term long, df long"), "sketches")
    documents, length = rows.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    terms = rows.where("term is not null").groupBy("term").agg(F.sum("df").alias("df"))
    return Index(rows.where("n > 0").select("doc_id", "n", "sketch", "text"), terms, documents, length)


def item_terms(items: DataFrame, found: Index) -> DataFrame:
    """``item_id, terms, weights`` of each item with terms that documents hold.

    Rows that share an id are one item with the terms of all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, _, text, terms, _ in distinct_terms(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + text)), pa.array(terms.view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    terms = items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, term long").distinct()
    weight = F.floor(1000 * F.log((2.0 * found.documents + 2) / (2.0 * F.col("df") + 1)))
    weighed = terms.join(found.terms, "term").select("item_id", F.struct("term", weight.alias("weight")).alias("t"))
    return weighed.groupBy("item_id").agg(F.collect_list("t").alias("t")).select("item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def blocks(items: DataFrame, found: Index) -> Iterator[tuple[list, Block]]:
    """Ids and terms of items, as many at a time as one pass looks up."""

    def block(rows: list) -> tuple[list, Block]:
        terms = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
        vocabulary = np.unique(np.concatenate(terms))
        # Sums of whole numbers are exact in double precision below 2 ** 53.
        exact = max(sum(r.weights) for r in rows) * 1_000_000 < 1 << 53
        weights = np.zeros((len(vocabulary), len(rows)), float if exact else np.int64)
        for i, row in enumerate(rows):
            weights[np.searchsorted(vocabulary, terms[i]), i] = row.weights
        return [r.item_id for r in rows], Block(vocabulary, weights, found.documents, found.length)

    rows, size = [], 0
    for row in items.toLocalIterator():
        if rows and (len(rows) == BLOCK_ITEMS or size + len(row.terms) > BLOCK_TERMS):
            yield block(rows)
            rows, size = [], 0
        rows, size = [*rows, row], size + len(row.terms)
    if rows:
        yield block(rows)


def upper_bounds(block: Block, batch: pa.RecordBatch, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, bounds with a column per item) for runs of sketches of one width."""
    norms = block.norms(batch.column(1).to_numpy()).astype(np.float32) / 50
    size = np.array([len(s.as_buffer()) for s in batch.column(2)])
    weights = (block.weights * (1e6 * (1 + SLACK))).astype(np.float32)
    counts = COUNTS.astype(np.float32)
    for width in np.unique(size) // FOLDINGS:
        some = np.flatnonzero(size == width * FOLDINGS)
        for at in range(0, len(some), rows):
            part = some[at : at + rows]
            sketches = np.frombuffer(b"".join(batch.column(2).take(pa.array(part)).to_pylist()), np.uint8).reshape(len(part), FOLDINGS, width)
            bounds = np.zeros((len(part), weights.shape[1]), np.float32)
            for t in range(0, len(weights), BLOCK_TERMS):
                terms = block.vocabulary[t : t + BLOCK_TERMS]
                codes = np.take(sketches[:, 0], places(terms, 0, int(width)), 1)
                for f in range(1, FOLDINGS):
                    np.minimum(codes, np.take(sketches[:, f], places(terms, f, int(width)), 1), out=codes)
                impact = counts[codes]
                impact /= impact + norms[part, None]
                bounds += impact @ weights[t : t + BLOCK_TERMS]
            yield part, bounds


def highest_bounds(sketches: DataFrame, block: Block, n: int) -> DataFrame:
    """``item, doc_id``: the ``n`` documents with the highest bounds for each item of the block."""
    shared = sketches.sparkSession.sparkContext.broadcast(block)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        items = block.weights.shape[1]
        best, ids = np.zeros((items, n), np.float32), np.zeros((items, n), np.int64)
        for batch in batches:
            own = batch.column(0).to_numpy()
            for part, bounds in upper_bounds(block, batch):
                some = np.flatnonzero(bounds.max(0) > best.min(1))
                both = np.concatenate([best[some], bounds.T[some]], 1)
                named = np.concatenate([ids[some], np.broadcast_to(own[part], (len(some), len(part)))], 1)
                top = np.argpartition(-both, n - 1, 1)[:, :n]
                best[some], ids[some] = np.take_along_axis(both, top, 1), np.take_along_axis(named, top, 1)
        item, place = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(ids[item, place]), pa.array(best[item, place])], ["item", "doc_id", "bound"])

    rows = sketches.where("doc_id is not null").select("doc_id", "n", "sketch").mapInArrow(run, "item int, doc_id long, bound float")
    return _first(rows, n, "bound").select("item", "doc_id")


def score_texts(block: Block, ids: pa.Array, texts: pa.Array, items: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """``item, doc_id, score`` above 0 of each text for the items in its list."""
    for row, to, n, text, terms, counts in distinct_terms(texts):
        place = np.minimum(np.searchsorted(block.vocabulary, terms), len(block.vocabulary) - 1)
        known = block.vocabulary[place] == terms
        text, place, counts = text[known], place[known], counts[known]
        used, column = np.unique(place, return_inverse=True)
        impact = np.zeros((to - row, len(used)), np.int64)
        impact[text, column] = 1_000_000_000 * counts // (1000 * counts + 20 * block.norms(n)[text])
        scores = impact.astype(block.weights.dtype) @ block.weights[used]
        lists = items[row:to]
        wanted, owner = lists.flatten().to_numpy(), np.repeat(np.arange(to - row), lists.value_lengths().to_numpy())
        score = scores[owner, wanted].astype(np.int64)
        some = score > 0
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some]), ids.take(pa.array(row + owner[some])), pa.array(score[some])], ["item", "doc_id", "score"])


def exact_scores(candidates: DataFrame, block: Block) -> DataFrame:
    """``item, doc_id, score`` above 0, from ``doc_id, text, items`` of each candidate."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from score_texts(shared.value, *batch.columns)

    return candidates.select("doc_id", "text", "items").mapInArrow(run, "item int, doc_id long, score long")


def reaching_scores(sketches: DataFrame, block: Block, least: np.ndarray) -> DataFrame:
    """``item, doc_id, score`` of every document with a bound of at least ``least``, given
    for each item of the block. Texts without such a bound are not looked at."""
    shared = sketches.sparkSession.sparkContext.broadcast(block)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, bounds in upper_bounds(shared.value, batch):
                row, item = np.nonzero(bounds >= least)
                some, first = np.unique(row, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), pa.array(item, pa.int32()))
                own = pa.array(part[some])
                yield from score_texts(shared.value, batch.column(0).take(own), batch.column(3).take(own), lists)

    return sketches.where("doc_id is not null").select("doc_id", "n", "sketch", "text").mapInArrow(run, "item int, doc_id long, score long")


def _first(rows: DataFrame, k: int, by: str) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` highest-scoring ``docs`` of each item.

    Terms are runs of digits, letters and characters beyond ASCII, A-Z read as a-z.
    A document's score for an item adds up, for each of the item's terms, the term's
    weight (the rarer, the higher) times a share that grows with its occurrences and
    shrinks with the document's length. Equal scores rank by id. Documents that
    share no term with an item are not listed, so an item can have fewer than ``k``
    rows or none, as those without terms. Rows of ``items`` that share an id are one item.
    Documents without an id count in the statistics only; rows that repeat an id are
    ranked each. Terms are told apart by 64-bit hashes.
    """
    found = index(docs)
    kind = items.schema["item_id"].dataType
    spark, results = docs.sparkSession, []
    texts = docs.select("doc_id", "text")
    for ids, block in blocks(store(item_terms(items, found), "item-terms"), found):
        first = highest_bounds(found.sketches, block, FIRST * k).groupBy("doc_id").agg(F.collect_set("item").alias("items"))
        scored = _first(exact_scores(texts.join(F.broadcast(first), "doc_id"), block), k, "score")  # at most FIRST * k * BLOCK_ITEMS rows
        least = np.ones(len(ids), np.float32)
        for row in scored.where(F.col("rank") == k).select("item", "score").collect():
            least[row.item] = row.score
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind.simpleString()}")
        results.append(_first(reaching_scores(found.sketches, block, least), k, "score").join(F.broadcast(names), "item"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    best = results[0]
    for more in results[1:]:
        best = best.union(more)
    return best.select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each item of ``benchmark``."""
    return search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
