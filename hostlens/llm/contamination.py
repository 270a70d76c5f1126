"""Benchmark items found in documents, by a prefix-filtered join of windows.

An item is searched as windows of ``window`` consecutive words (one window of
all its words if it has fewer). A document can hold a window only if it holds
the window's rarest shingle. So only that one, the window's prefix under the
order of rarity, is looked up; its place in the window bounds where the window
would start and whether the document is long enough, and every word is then
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store
from hostlens.llm.words import NOT_ALPHANUMERIC, WordHasher, slices, windows

#: Words of a shingle; shorter items have shingles of all their words.
SHINGLE = 3
#: Item words searched at once. More items than that take further passes.
PASS_WORDS = 2_000_000


class Index(NamedTuple):
    """Windows of some items, sorted by the hash of their rarest shingle."""

    shingle: np.ndarray
    place: np.ndarray  #: of the shingle in its window
    length: np.ndarray
    words: np.ndarray  #: (windows, window) word hashes, 0 after a shorter window
    item: np.ndarray  #: number of the item
    names: list  #: item ids as given


def item_blocks(items: DataFrame) -> Iterator[tuple[list, pa.Array]]:
    """(ids, texts) of as many items at a time as one pass searches."""
    ids, texts, held = [], [], 0
    for item_id, text in items.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += len(text) // 4
        if held >= PASS_WORDS:
            yield ids, pa.array(texts, pa.string())
            ids, texts, held = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.string())


def item_windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, length, item number) of the windows of all items."""
    hasher, words, length, item = WordHasher(NOT_ALPHANUMERIC, lower=True), [], [], []
    for row, _, data, bounds in slices(texts):
        found = hasher(data, bounds)
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
            for at in range(a, max(b - window, a) + 1 if b > a else a):
                part = found.hashes[at : min(at + window, b)]
                words.append(np.pad(part, (0, window - len(part))))
                length.append(len(part))
                item.append(row + i)
    return np.array(words, np.uint64).reshape(-1, window), np.array(length, np.int64), np.array(item, np.int64)


def shingle_counts(docs: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each wanted shingle (sorted hashes by size) occurs in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC, lower=True)
        counts = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                words = hasher(data, bounds)
                for size, keys in wanted.items():
                    _, at = _lookup(windows(words.hashes, size), keys)
                    counts[size] += np.bincount(at, minlength=len(keys))
        for size, keys in wanted.items():
            some = np.flatnonzero(counts[size])
            yield pa.RecordBatch.from_arrays([pa.array(keys[some].view(np.int64)), pa.array(counts[size][some])], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect()
    return dict(rows)  # at most the items' own shingles


def _lookup(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places in ``hashes``, places in the sorted ``keys``) of equal values, one key each."""
    if not len(keys) or not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    same = np.flatnonzero(keys[at] == hashes)
    return same, at[same]


def build_index(docs: DataFrame, ids: list, texts: pa.Array, window: int) -> Index:
    """Index the items' windows by their rarest shingle in ``docs``."""
    words, length, item = item_windows(texts, window)
    sizes = np.minimum(length, SHINGLE)
    shingles = [windows(w[:n], s) for w, n, s in zip(words, length, sizes, strict=True)]
    wanted = {int(s): np.unique(np.concatenate([x for x, own in zip(shingles, sizes, strict=True) if own == s])) for s in np.unique(sizes)}
    counts = shingle_counts(docs, wanted)
    place = np.array([min(range(len(x)), key=lambda i: (counts.get(int(x[i].view(np.int64)), 0), int(x[i]))) for x in shingles], np.int64)
    rarest = np.array([x[i] for x, i in zip(shingles, place, strict=True)], np.uint64)
    order = np.argsort(rarest, kind="stable")
    return Index(rarest[order], place[order], length[order], words[order], item[order], ids)


def find_items(docs: DataFrame, index: Index) -> DataFrame:
    """Extends ``spans`` of ``docs(doc_id, text, n_words, spans)`` by the windows of ``index``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, index = WordHasher(NOT_ALPHANUMERIC, lower=True), shared.value
        own = np.minimum(index.length, SHINGLE)
        by_size = [(int(s), np.flatnonzero(own == s)) for s in np.unique(own)]
        for batch in batches:
            n_words, spans = np.zeros(batch.num_rows, np.int64), batch.column(3).to_pylist()
            for row, to, data, bounds in slices(batch.column(1)):
                words = hasher(data, bounds)
                n_words[row:to] = np.diff(words.first)
                for size, entries in by_size:
                    keys, first, times = np.unique(index.shingle[entries], return_index=True, return_counts=True)
                    at, key = _lookup(windows(words.hashes, size), keys)
                    entry = entries[np.repeat(first[key], times[key]) + _ramp(times[key])]
                    start = np.repeat(at, times[key]) - index.place[entry]
                    doc = np.searchsorted(words.first, np.repeat(at, times[key]), "right") - 1
                    length = index.length[entry]
                    fits = (start >= words.first[doc]) & (start + length <= words.first[doc + 1])
                    start, doc, entry, length = start[fits], doc[fits], entry[fits], length[fits]
                    reach = start[:, None] + np.arange(index.words.shape[1])
                    same = words.hashes[np.minimum(reach, len(words.hashes) - 1)] == index.words[entry] if len(start) else np.zeros((0, 1), bool)
                    for i in np.flatnonzero((same | (np.arange(same.shape[1]) >= length[:, None])).all(1)):
                        begin = int(start[i] - words.first[doc[i]])
                        spans[row + doc[i]].append({"begin": begin, "end": begin + int(length[i]), "item": str(index.names[index.item[entry[i]]])})
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("item", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n_words), pa.array(spans, kind)], ["doc_id", "text", "n_words", "spans"])

    return docs.mapInArrow(run, docs.schema)


def _ramp(times: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``times``."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id, n_words, spans, n_hit, items`` for every row of ``docs``.

    ``spans(begin, end, item)`` are the word ranges where an item's window
    occurs, ``n_hit`` counts the words inside any of them, and ``items`` are the
    ids of the items found, sorted as text. Words are runs of ASCII letters and
    digits and of all characters beyond ASCII, with A-Z read as a-z.

    A null or empty text has no words. Items without an id or words are not
    searched, and repeated items count once. Only the columns named here are
    read, so other columns cannot clash. Items are searched in passes of
    bounded size, so the list of items may grow without limit.
    """
    rows = docs.select("doc_id", "text").selectExpr("doc_id", "text", "0L as n_words", "cast(array() as array<struct<begin: bigint, end: bigint, item: string>>) as spans")
    found, passes = rows, 0
    for ids, texts in item_blocks(items):
        index = build_index(docs, ids, texts, window)
        found = find_items(store(found, "found") if passes else found, index)
        passes += 1
    if not passes:
        empty = Index(*np.zeros((3, 0), np.int64).astype(np.int64), np.zeros((0, window), np.uint64), np.zeros(0, np.int64), [])
        found = find_items(rows, empty)
    covered = F.expr(
        "aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0L), (x, s) -> named_struct("
        "'n', x.n + greatest(s.end - greatest(s.begin, x.upto), 0L), 'upto', greatest(x.upto, s.end)), x -> x.n)"
    )
    return found.select("doc_id", "n_words", "spans", covered.alias("n_hit"), F.expr("array_sort(array_distinct(spans.item))").alias("items"))


#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in each text of the ``documents`` table."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        F.expr(f"n_hit > 0 and {ONE_IN} * n_hit >= n_words").alias("contaminated"),
    )
