"""Repeated passages removed from a corpus, by prefix groups of suffixes.

Every word position starts a suffix of its document. Suffixes that share their
first ``depth`` words hang below one node of that depth in the corpus' suffix
tree, and each but the earliest starts a repeated passage. Neighbouring repeats
join into maximal ones. The tree is never held whole:

1. Short prefixes split the suffixes. Each window of ``depth`` words is led by
   the smallest of its ``PREFIX``-word hashes, so equal windows have the same
   leader and only one prefix in about seven words is counted. A leader met
   once has a single leaf below it, and its suffixes end there.
2. The suffixes of repeated leaders get the longer prefix of ``depth`` words,
   as a 96-bit fingerprint. Those that share it meet in one group. A task first
   keeps only its earliest suffix of each, so a passage that fills a third of
   the corpus sends one row per batch of documents.
3. In each group all suffixes but the earliest are marked, and the words that
   the marks cover are taken out of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read
from hostlens.llm.words import WHITE_SPACE, WordHasher, mix, slices, windows

PREFIX = 8


def _leaders(hashes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest prefix hash inside each window of ``depth`` words, and its first place."""
    prefix = min(PREFIX, depth)
    least, width, goal = windows(hashes, prefix), 1, depth - prefix + 1
    place = np.arange(len(least))
    while width < goal and len(least):
        step = min(width, goal - width)
        place = np.where(least[:-step] <= least[step:], place[:-step], place[step:])
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least, place


def _starts(first: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(word position, text number) of all windows that lie within one text."""
    n = np.maximum(np.diff(first) - depth + 1, 0)
    text = np.repeat(np.arange(len(n)), n)
    return np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + first[:-1][text], text


def leaders(docs: DataFrame, depth: int) -> DataFrame:
    """``leader, doc_id, n``: each document's leaders once, n = 2 if one leads from two places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE, lower=False)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, _, data, bounds in slices(batch.column(1)):
                words = hasher(data, bounds)
                at, text = _starts(words.first, depth)
                if not len(at):
                    continue
                lead, place = (x[at] for x in _leaders(words.hashes, depth))
                new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
                lead, text = lead[new], text[new]
                order = np.lexsort((lead, text))
                lead, text = lead[order], text[order]
                new = np.flatnonzero(np.concatenate([[True], (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])]))
                n = np.minimum(np.diff(np.append(new, len(lead))), 2)
                yield pa.RecordBatch.from_arrays([pa.array(lead[new].view(np.int64)), pa.array(ids[row + text[new]]), pa.array(n, pa.int32())], ["leader", "doc_id", "n"])

    return docs.mapInArrow(run, "leader long, doc_id long, n int")


def suffixes(docs: DataFrame, depth: int) -> DataFrame:
    """``node, node_b, doc_id, start, length`` from ``docs(doc_id, text, leaders)``.

    A row with ``length`` 0 is a suffix whose first ``depth`` words are the node
    ``node, node_b``. A row with a length is a run of suffixes that are repeats
    for certain, as the same batch holds an earlier one of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE, lower=False)
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(2)), 0))
            ids, known, found = batch.column(0).to_numpy(), batch.column(2), []
            for row, to, data, bounds in slices(batch.column(1)):
                words = hasher(data, bounds)
                at, text = _starts(words.first, depth)
                if not len(at):
                    continue
                lead = mix(_leaders(words.hashes, depth)[0][at] ^ mix(text.astype(np.uint64)))
                own = known[row:to]
                wanted = own.flatten().to_numpy().view(np.uint64)
                sizes = np.array([len(x) for x in own], np.int64)
                wanted = np.sort(mix(wanted ^ mix(np.repeat(np.arange(to - row), sizes).astype(np.uint64))))
                hit = wanted[np.minimum(np.searchsorted(wanted, lead), len(wanted) - 1)] == lead
                at, text = at[hit], text[hit]
                found.append((windows(words.hashes, depth)[at], windows(mix(~words.hashes), depth)[at] >> np.uint64(32), ids[row + text], at - words.first[text]))
            if not found:
                continue
            node, node_b, doc, start = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((start, doc, node_b, node))
            node_o, node_bo, doc_o, start_o = node[order], node_b[order], doc[order], start[order]
            head = np.concatenate([[True], (node_o[1:] != node_o[:-1]) | (node_bo[1:] != node_bo[:-1])])[: len(order)]
            lead_row = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
            first = (doc_o == doc_o[lead_row]) & (start_o == start_o[lead_row])  # also a repeated row of that document
            later = np.sort(order[~first])
            begin = np.concatenate([[True], (np.diff(start[later]) != 1) | (np.diff(doc[later]) != 0)])[: len(later)]
            begin = np.flatnonzero(begin)
            runs, length = later[begin], np.diff(np.append(begin, len(later)))
            some = np.concatenate([order[head], runs])
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[some].view(np.int64)), pa.array(node_b[some].astype(np.int64)), pa.array(doc[some]), pa.array(start[some]),
                 pa.array(np.concatenate([np.zeros(head.sum(), np.int64), length]))],
                ["node", "node_b", "doc_id", "start", "length"],
            )

    return docs.select("doc_id", "text", "leaders").mapInArrow(run, "node long, node_b long, doc_id long, start long, length long")


def without_repeats(docs: DataFrame, depth: int = 20) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` for every row of ``docs``.

    Takes out each word inside a run of ``depth`` words that also starts
    earlier: in a document of smaller id, or further up in the same one. Runs
    are judged on the input texts. Words are separated by ASCII white space and
    compared as they are. A text that loses words has the rest joined by single
    spaces; any other text stays as it is.

    A null text stays null and has no words. Rows that repeat an id with the
    same text are judged alike and do not count as copies of each other. Rows
    without an id stay as they are. Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    lead = leaders(docs.where("doc_id is not null"), depth)
    repeated = lead.groupBy("leader").agg(F.sum("n").alias("n")).where("n > 1").select("leader")
    own = lead.join(repeated, "leader").groupBy("doc_id").agg(F.collect_set("leader").alias("leaders"))
    # A left join like the last one, so that both read one shuffle of the texts.
    led = docs.join(own.hint("shuffle_hash"), "doc_id", "left").withColumn("leaders", F.coalesce("leaders", F.array().cast("array<bigint>")))
    found = suffixes(led, depth)
    marks = found.selectExpr(
        "doc_id", "start", "length",
        "rank() over (partition by node, node_b, if(length > 0, doc_id, null), if(length > 0, start, null) order by doc_id, start) as place",
    ).where("length > 0 or place > 1")
    marks = marks.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list(F.greatest("length", F.lit(1))).alias("lengths"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts, lengths in zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)), strict=True):
                words = (text or "").encode().split()
                n_words.append(len(words))
                n_removed.append(0)
                if starts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.array(starts) + np.array(lengths) + depth - 1, -1)
                    kept = np.cumsum(edges[:-1]) == 0
                    n_removed[-1] = int(len(words) - kept.sum())
                    text = b" ".join(compress(words, kept)).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return docs.join(marks.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "starts", "lengths").mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of each text of ``documents``, with a digest of the words kept."""
    rows = without_repeats(read(spark, folder, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
