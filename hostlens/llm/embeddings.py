"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are sums of two short code vectors, one per half of the
(randomly rotated) space. So a vector's products with all ``codes`` squared
directions follow from ``2 * codes`` short ones, and the filters whose cap holds
it are listed without trying the others. Vectors that share a filter are
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.components import connected_components
from hostlens.llm.tables import read, store

#: Filters that a vector passes in a table of up to ``FEW`` vectors: those with the largest products.
#: Directions grow with the table and their caps shrink, so the filters grow by this power of it.
FILTERS, FEW, GROWTH = 32, 50_000, 0.11
#: Vectors of one filter that a task compares at once.
BLOCK = 1500


@lru_cache(4)
def _codes(dimension: int, codes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation, and the unit code vectors of both halves."""
    random = np.random.default_rng(dimension)
    rotation = np.linalg.qr(random.normal(size=(dimension, dimension)))[0]
    halves = [random.normal(size=(codes, n)) for n in (dimension // 2, dimension - dimension // 2)]
    return rotation, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)


def filter_sizes(n: int) -> tuple[int, int]:
    """(short codes per half, filters per vector) for a table of ``n`` vectors."""
    codes = max(32, 1 << math.ceil(math.log2(math.sqrt(FILTERS * max(n, 1) / 16))))
    return codes, round(FILTERS * max(1.0, n / FEW) ** GROWTH)


def cap_filters(vectors: np.ndarray, codes: int, filters: int = FILTERS) -> np.ndarray:
    """The ``filters`` closest filter directions of each unit vector, ascending."""
    rotation, left, right = _codes(vectors.shape[1], codes)
    turned = vectors @ rotation
    half = vectors.shape[1] // 2
    a, b = turned[:, :half] @ left.T, turned[:, half:] @ right.T
    n = min(filters, codes)  # the best n pairs lie among the best n of each half
    best_a, best_b = np.argpartition(-a, n - 1, 1)[:, :n], np.argpartition(-b, n - 1, 1)[:, :n]
    total = (np.take_along_axis(a, best_a, 1)[:, :, None] + np.take_along_axis(b, best_b, 1)[:, None, :]).reshape(len(a), -1)
    top = np.argpartition(-total, n - 1, 1)[:, :n]
    return np.sort(np.take_along_axis(best_a, top // n, 1) * codes + np.take_along_axis(best_b, top % n, 1), 1)


def filtered(vectors: DataFrame, codes: int, filters: int) -> DataFrame:
    """``label, size, filter, vec_id, vector, filters``: a row per vector and
    filter; ``vector`` is of length one in double precision, ``size`` its dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = [np.array(v, float) if v is not None and None not in v else np.empty(0) for v in batch.column(2).to_pylist()]
                sizes = np.array([len(v) if np.isfinite(v).all() and v.any() else 0 for v in rows])
                for size in set(sizes) - {0}:
                    some = np.flatnonzero(sizes == size)
                    unit = np.array([np.append(rows[i], np.zeros(int(size == 1))) for i in some])  # both halves need a component
                    unit /= np.abs(unit).max(1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    caps = cap_filters(unit, codes, filters)
                    each = np.repeat(np.arange(len(some)), caps.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(pa.array(some[each])), pa.array(np.full(len(each), size), pa.int32()), pa.array(caps.ravel()), batch.column(0).take(pa.array(some[each])),
                         pa.array([v.tobytes() for v in unit], pa.binary()).take(pa.array(each)), pa.array([c.astype(np.int64).tobytes() for c in caps], pa.binary()).take(pa.array(each))],
                        ["label", "size", "filter", "vec_id", "vector", "filters"],
                    )

    return vectors.select("vec_id", F.col("label").cast("long"), "embedding").where("vec_id is not null and label is not null").mapInArrow(
        run, "label long, size int, filter long, vec_id long, vector binary, filters binary"
    )


def compare_blocks(rows: DataFrame, threshold: float, shards: int) -> DataFrame:
    """``vec_id, n, tied``: links of each vector counted in one pair of blocks,
    and the smallest id that the links found there tie it to.

    A link is counted only in the first filter that both vectors share."""

    def compare(table: pa.Table) -> pa.Table:
        cell, p, q, own, name, ids = (table.column(c).to_numpy() for c in ("cell", "p", "q", "block", "filter", "vec_id"))
        vectors, filters = table.column("vector").to_pylist(), table.column("filters").to_pylist()
        order = np.lexsort((ids, q, p, cell))
        edge = np.flatnonzero(np.concatenate([[True], (np.diff(cell[order]) != 0) | (np.diff(p[order]) != 0) | (np.diff(q[order]) != 0), [True]]))
        out = [(np.empty(0, np.int64),) * 3]
        for a, b in zip(edge[:-1], edge[1:], strict=True):
            if b - a < 2:
                continue
            group = order[a:b]
            unit = np.frombuffer(b"".join([vectors[i] for i in group])).reshape(b - a, -1)
            left, right = np.flatnonzero(own[group] == p[group[0]]), np.flatnonzero(own[group] == q[group[0]])
            linked = unit[left] @ unit[right].T >= threshold
            linked &= left[:, None] != right[None, :]
            if not linked.any():
                continue
            caps = np.frombuffer(b"".join([filters[i] for i in group]), np.int64).reshape(b - a, -1)
            before = caps < name[group[0]]
            values, place = np.unique(caps[before], return_inverse=True)
            shared = np.zeros((b - a, len(values)), np.float32)
            shared[np.nonzero(before)[0], place] = 1
            first = linked & (shared[left] @ shared[right].T == 0)
            counts, root = np.zeros(b - a, np.int64), ids[group].copy()
            counts[left] += first.sum(1)
            if p[group[0]] != q[group[0]]:
                counts[right] += first.sum(0)
            big = np.iinfo(np.int64).max
            while True:  # spread the smallest id over the links
                old = root.copy()
                root[left] = np.minimum(root[left], np.where(linked, root[right][None, :], big).min(1))
                root[right] = np.minimum(root[right], np.where(linked, root[left][:, None], big).min(0))
                if (old == root).all():
                    break
            some = (counts > 0) | (root != ids[group])
            out.append((ids[group][some], counts[some], root[some]))
        return pa.table(dict(zip(("vec_id", "n", "tied"), (np.concatenate(c) for c in zip(*out, strict=True)), strict=True)))

    shard = F.pmod(F.xxhash64("cell", "p", "q"), F.lit(shards))
    return rows.withColumn("shard", shard).groupBy("shard").applyInArrow(compare, "vec_id long, n long, tied long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Links vectors of equal, non-null ``label`` and equal dimension whose cosine
    is at least ``threshold``. Vectors that are null, zero or hold null or
    non-finite components link with nothing. Rows that repeat an id share that
    id's result. At the default threshold a pair shares no filter, and so is
    missed, in well under one of a hundred cases, in tables of up to a billion vectors."""
    n = vectors.count()
    codes, filters = filter_sizes(n)
    cell = F.xxhash64("label", "size", "filter")
    rows = filtered(vectors.dropDuplicates(["vec_id"]), codes, filters).withColumn("cell", cell)
    rows = store(rows, "caps")
    sizes = rows.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).withColumn("p", F.least("block", "other")).withColumn("q", F.greatest("block", "other"))
    found = store(compare_blocks(rows, threshold, max(8, n * filters // 20_000)), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("tied").alias("b"))).withColumnRenamed("id", "vec_id")
    return vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id = component_id"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"))
