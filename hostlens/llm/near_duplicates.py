"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian
pruning of their signatures, and an exact check of the survivors.

1. A document is the set of its distinct word shingles. Documents with equal
   sets form one class, and only its smallest id goes on.
2. Each class gets a MinHash signature, cut into bands. Classes that agree on
   a whole band meet in a bucket.
3. A candidate pair's signatures are compared batch by batch. After each batch
   the posterior of the similarity (uniform prior, one Bernoulli trial per
   compared value) tells whether it can still reach the threshold; the pair is
   dropped once that probability falls below ``miss``.
4. Survivors are confirmed on their full shingle sets.

A bucket of many copies is not expanded into all its pairs. First every member
is compared with the bucket's smallest id, the hub, and the links found are
joined into components. A member that is still outside its hub's component is
then compared with all of that component, block of outsiders by block of
members, so that no link between two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.components import connected_components
from hostlens.llm.tables import read, store
from hostlens.llm.words import WHITE_SPACE, WordHasher, mix, slices, windows

BANDS, ROWS = 25, 5
#: Signature values compared between two looks at the posterior.
BATCH = 25
#: Documents in a block; a component's members and outsiders are both cut into blocks of about this size.
BLOCK = 2000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. Words are separated by
    ASCII white space and A-Z read as a-z; a text of fewer than ``size`` words
    is one shingle, one without words (or null) has none."""
    hasher = WordHasher(WHITE_SPACE, lower=True)
    for _, _, data, bounds in slices(texts):
        words = hasher(data, bounds)
        whole = windows(words.hashes, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            yield np.unique(whole[a : b - size + 1] if b - a >= size else windows(words.hashes[a:b], max(b - a, 1)))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, signature``: size, 128-bit digest
    and MinHash signature (32-bit values) of each document's shingle set."""
    multipliers = np.random.default_rng(11).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            sizes = np.array([len(s) for s in sets], np.int64)
            digests, signatures = np.zeros((2, len(sets)), np.uint64), np.full((len(sets), len(multipliers)), 0xFFFFFFFF, np.uint32)
            rows = np.flatnonzero(sizes)
            for at in np.array_split(rows, max(1, sizes.sum() >> 14)) if len(rows) else []:
                if not len(at):
                    continue
                flat = np.concatenate([sets[i] for i in at])
                first = np.cumsum(sizes[at]) - sizes[at]
                digests[0, at] = np.add.reduceat(mix(flat), first)
                digests[1, at] = np.add.reduceat(mix(~flat), first)
                for k, m in enumerate(multipliers):
                    signatures[at, k] = np.minimum.reduceat(flat * m, first) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.array([s.tobytes() for s in signatures], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def band_keys(sketches: DataFrame) -> DataFrame:
    """``key, doc_id``: one row per band of each signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for r in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, :, r])
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "doc_id"])

    return sketches.select("doc_id", "signature").mapInArrow(run, "key long, doc_id long")


def least_matches(threshold: float, miss: float, batch: int = BATCH, total: int = BANDS * ROWS) -> list[tuple[int, int]]:
    """(values compared, fewest matches to go on) after each batch: with fewer,
    the posterior probability of a similarity at or over ``threshold`` is
    below ``miss``."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(batch, total + 1, batch):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= threshold].sum() >= miss * weight.sum():
                break
        out.append((n, m))
    return out


def likely_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The pairs ``a, b`` whose signatures leave the threshold in reach."""
    looks = least_matches(threshold, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in (2, 3))
            alive, matches, done = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64), 0
            for n, least in looks:
                matches[alive] += (x[alive, done:n] == y[alive, done:n]).sum(1)
                alive, done = alive[matches[alive] >= least], n
            yield batch.select([0, 1]).take(pa.array(alive))

    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("signature").alias(f"signature_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets have a Jaccard similarity of
    at least ``percent`` / 100, in whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size), strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: docs.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, miss: float = 1e-6) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Links documents whose sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest
    id reachable over links, ``kept`` marks the document that stays.

    Documents without words (also null texts) link with nothing. Rows that
    repeat an id get that id's result each; rows without an id are left out.
    An empty table gives an empty result. Only ``doc_id`` and ``text`` are
    read, so other columns cannot clash. A pair at the threshold goes unnoticed by
    every band with a probability of 5e-5, and is pruned with at most ``miss``
    at each look.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = store(sketch(docs, size), "sketches")
    digest = ["n_shingles", "set_a", "set_b"]
    # stored, so that the join below can split the rows of a large class
    classes = store(sketches.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("class_id")), "classes")
    members = store(
        sketches.drop("signature").join(classes, digest, "left")
        .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")),
        "members",
    )
    firsts = members.where("n_shingles > 0 and doc_id = class_id").select("doc_id").distinct()
    keys = band_keys(sketches.join(firsts, "doc_id", "left_semi")).distinct()
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = store(keys.join(shared, "key"), "buckets")
    met = buckets.select("doc_id").distinct()
    signatures = store(sketches.select("doc_id", "signature").join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "signatures")
    texts = store(docs.join(met, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return confirmed(store(likely_pairs(pairs, signatures, percent / 100, miss), "likely"), texts, size, percent)

    hubs = buckets.groupBy("key").agg(F.min("doc_id").alias("hub"))
    found = store(links(buckets.join(hubs, "key").where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))), "links")
    groups = connected_components(found).select(F.col("id").alias("doc_id"), "component_id")
    grouped = met.join(groups, "doc_id", "left").select("doc_id", F.coalesce("component_id", "doc_id").alias("component"))
    hubs = hubs.join(grouped.select(F.col("doc_id").alias("hub"), F.col("component").alias("hub_component")), "hub")
    outside = store(
        buckets.join(grouped, "doc_id").join(hubs, "key").where("component <> hub_component")
        .select("doc_id", F.col("hub_component").alias("component")).distinct(),
        "outside",
    )
    rest = links_between(outside, grouped, signatures.join(texts, "doc_id"), size, percent, miss)
    groups = connected_components(found.union(rest)).select(F.col("id").alias("class_id"), "component_id")
    return members.join(groups, "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id")
    ).withColumn("kept", F.expr("doc_id = component_id"))


def block_pairs(outside: DataFrame, grouped: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """``cell, doc_id`` of the outsiders and of the documents they are compared with.

    Each outsider meets each document of its component, other outsiders
    included, in one cell, and a cell holds about ``block`` documents a side."""
    met = grouped.join(outside.select("component").distinct(), "component", "left_semi").select("doc_id", "component").union(outside)
    count = lambda rows, name: rows.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias(name))
    blocks = count(outside, "rows").join(count(met, "columns"), "component")
    own = lambda name: F.pmod(F.xxhash64("doc_id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    cell = F.xxhash64("component", "row", "column").alias("cell")
    asked = outside.join(blocks, "component").withColumn("row", own("rows")).withColumn("column", every("columns"))
    met = met.join(blocks, "component").withColumn("column", own("columns")).withColumn("row", every("rows"))
    return asked.select(cell, "doc_id"), met.select(cell, "doc_id")


def links_between(outside: DataFrame, grouped: DataFrame, content: DataFrame, size: int, percent: int, miss: float) -> DataFrame:
    """Links ``a, b`` of each document in ``outside(doc_id, component)`` with
    the component's members in ``grouped`` and with its other outsiders.

    Both sides meet in blocks, so a task's memory does not grow with the component."""
    looks = least_matches(percent / 100, miss)
    asked, met = block_pairs(outside, grouped, BLOCK)
    shards = max(1, met.count() // BLOCK)
    side = lambda rows: rows.withColumn("shard", F.pmod("cell", F.lit(shards))).join(content, "doc_id").select(
        *(F.col(c).alias(c) for c in ("shard", "cell", "doc_id", "signature", "text"))
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = [], []
        sides = []
        for table in (left, right):
            n = table.num_rows
            place = table.column("cell").to_numpy()
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(n, -1)
            sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk, size)]
            sides.append((place, signature, sets, table.column("doc_id").to_numpy()))
        (place, signature, sets, ids), (places, signatures, others, other_ids) = sides
        order = np.argsort(places, kind="stable")
        flat = np.concatenate([*others, np.empty(0, np.uint64)])
        length = np.array([len(x) for x in others], np.int64)
        first = np.cumsum(length) - length
        for i in range(len(ids)):
            alive = order[np.searchsorted(places, place[i], "left", order) : np.searchsorted(places, place[i], "right", order)]
            alive, matches, done = alive[other_ids[alive] != ids[i]], 0, 0
            for n, least in looks:
                matches = matches + (signatures[alive, done:n] == signature[i, done:n]).sum(1)
                alive, matches, done = alive[matches >= least], matches[matches >= least], n
            # sizes alone rule out pairs whose smaller set is too small
            alive = alive[100 * np.minimum(length[alive], len(sets[i])) >= percent * np.maximum(length[alive], len(sets[i]))]
            if not len(alive):
                continue
            sizes = length[alive]
            ends = np.cumsum(sizes)
            shingles = flat[np.arange(ends[-1]) + np.repeat(first[alive] - ends + sizes, sizes)]
            shared = sets[i][np.minimum(np.searchsorted(sets[i], shingles), len(sets[i]) - 1)] == shingles
            both = np.add.reduceat(shared, ends - sizes, dtype=np.int64)
            linked = alive[100 * both >= percent * (len(sets[i]) + sizes - both)]
            a += [ids[i]] * len(linked)
            b += other_ids[linked].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return side(asked).groupBy("shard").cogroup(side(met).groupBy("shard")).applyInArrow(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by four-word shingles."""
    return near_duplicates(read(spark, folder, "documents"), size=4)
