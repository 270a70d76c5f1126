"""Centroid clustering that rules out far centroids by Ptolemy's inequality.

For any four points, d(x, c) d(p, s) >= |d(x, p) d(c, s) - d(x, s) d(c, p)|. The
distances of every vector to fixed pivots are measured once and kept, so in each
round a few products give lower bounds of its distances to the moved centroids.
Only centroids whose bound lies below the best distance found are measured.
Distances and means are those of integers and therefore exact, whatever the order
in which tasks add them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store

#: Largest component after scaling; squared distances of longer vectors might not fit 64 bits.
MOST = 1 << 26
#: Pivot pairs that bound the distance to one centroid.
PAIRS = 3
#: Relative error allowed for in bounds, far above that of double arithmetic.
SLACK = 1e-9


class Pivots(NamedTuple):
    """Fixed points, each paired with the one farthest from it."""

    points: np.ndarray  #: int64, a row per pivot
    partner: np.ndarray  #: row number of each pivot's partner
    apart: np.ndarray  #: distance of each pivot to its partner


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of corresponding rows of two int64 arrays."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def pivots(points: np.ndarray) -> Pivots:
    """Pairs of the given points."""
    apart = np.array([squares(points, p) for p in points])
    partner = apart.argmax(1)
    return Pivots(points, partner, np.sqrt(apart[np.arange(len(points)), partner].astype(float)))


def lower_bounds(cached: np.ndarray, fixed: Pivots, centroids: np.ndarray) -> np.ndarray:
    """A lower bound of the squared distance of each vector (row) to each centroid.

    ``cached`` holds the vectors' distances to the pivots. A centroid uses the pairs
    of the pivots nearest to it, whose bounds are tightest."""
    bounds = np.zeros((len(cached), len(centroids)))
    for c, centroid in enumerate(centroids):
        near = np.sqrt(squares(fixed.points, centroid).astype(float))
        for p in np.argsort(near, kind="stable")[:PAIRS]:
            s = fixed.partner[p]
            if fixed.apart[p]:
                one, other = cached[:, p] * near[s], cached[:, s] * near[p]
                bound = (np.abs(one - other) - SLACK * (one + other)) / fixed.apart[p]
                np.maximum(bounds[:, c], bound, out=bounds[:, c])
    return bounds**2 * (1 - SLACK)


def nearest(vectors: np.ndarray, cached: np.ndarray, fixed: Pivots, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector (the smallest, if several
    are), its exact squared distance, and how many distances were measured."""
    bounds = lower_bounds(cached, fixed, centroids)
    cluster = bounds.argmin(1)
    distance = squares(vectors, centroids[cluster])
    first, measured = cluster.copy(), len(vectors)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, c] <= distance) & (first != c))
        found = squares(vectors[rows], centroid)
        measured += len(rows)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (c < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = c, found[closer]
    return cluster, distance, measured


def whole_vectors(vectors: DataFrame, dimension: int, scale: int) -> DataFrame:
    """``vec_id, vector``: scaled components rounded down, as 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat = lists.flatten().cast(pa.float64())
            values = np.floor(flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimension) * scale)
            good = np.flatnonzero((np.abs(values) <= MOST).all(1))
            rows = pa.array([v.tobytes() for v in values[good].astype(np.int32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(good)), rows], ["vec_id", "vector"])

    return vectors.where(F.size("embedding") == dimension).select("vec_id", "embedding").mapInArrow(run, "vec_id long, vector binary")


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def with_distances(vectors: DataFrame, fixed: Pivots) -> DataFrame:
    """Add ``cached``: the distances of each vector to the pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1), np.int32, fixed.points.shape[1]).astype(np.int64)
            cached = np.sqrt(np.array([squares(rows, p) for p in fixed.points], float).reshape(-1, len(rows)).T)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in cached], pa.binary())], ["vec_id", "vector", "cached"])

    return vectors.mapInArrow(run, "vec_id long, vector binary, cached binary")


def assigned(rows: DataFrame, fixed: Pivots, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of each vector's nearest centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), np.int32, centroids.shape[1]).astype(np.int64)
            cluster, distance, _ = nearest(vectors, _matrix(batch.column(2), float, len(fixed.points)), fixed, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved(rows: DataFrame, fixed: Pivots, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: means of their vectors, rounded down.

    Each task adds up its own vectors, so one row per task and cluster is shuffled
    and one per cluster reaches the driver."""
    size = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(1), np.int32, size).astype(np.int64)
            cluster = nearest(vectors, _matrix(batch.column(2), float, len(fixed.points)), fixed, centroids)[0]
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), pa.array(list(sums[some]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = rows.mapInArrow(run, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    after = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *exact).collect():
        after[row.cluster] = [int(row[f"s{i}"]) // row.n for i in range(size)]
    return after


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimension: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of the vectors, and the ``k`` centroids.

    Components are multiplied by ``scale`` and rounded down; ``distance`` is squared.
    The centroids start as the vectors whose ids have the smallest SHA-256 digests.
    Each round moves them to the means of their vectors; one without vectors stays.
    Of equally near centroids a vector takes the first. Vectors with another number
    of components than ``dimension``, a null or non-finite one, or one beyond
    ``MOST`` after scaling are left out. Fewer vectors than ``k`` give as many centroids.
    Rows that repeat an id count each; a null id never starts a centroid.
    """
    whole = store(whole_vectors(vectors, dimension, scale), "whole-vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = whole.where("vec_id is not null").orderBy(digest, "vector").limit(k).collect()
    if not start:
        return whole.selectExpr("vec_id", "0 as cluster", "0L as distance").where("false"), np.empty((0, dimension), np.int64)
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in start]).astype(np.int64)
    fixed = pivots(centroids)
    rows = store(with_distances(whole, fixed), "pivot-distances")
    for _ in range(rounds):
        centroids = moved(rows, fixed, centroids)
    return store(assigned(rows, fixed, centroids), "clusters"), centroids


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all ``embeddings``, each row with the inertia of its cluster and of all."""
    rows, centroids = cluster(read(spark, folder, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = rows.agg(F.sum("distance")).scalar()
    each = F.broadcast(sums.join(names, "cluster"))  # a row per centroid
    return rows.join(each, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", inertia.alias("inertia"), "centroid_sha256")
