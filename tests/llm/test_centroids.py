"""Centroid clustering against measuring every distance, over vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from hostlens.llm import centroids


def measured(rows, k, rounds, dimension, scale):
    kept = [(i, np.array([math.floor(scale * x) for x in v], object)) for i, v in rows if v and len(v) == dimension and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    digest = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    means = [v for _, v in sorted(kept, key=digest)[:k]]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(means))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        groups = [[v for (_, v), o in zip(kept, own, strict=True) if o == n] for n in range(len(means))]
        means = [sum(g) // len(g) if g else m for g, m in zip(groups, means, strict=True)]
    return sorted((str(i), *nearest(v)[::-1]) for i, v in kept), [list(m) for m in means]


@pytest.fixture(scope="module")
def rows():
    """Loose groups, many copies of one vector, ties, and vectors that can't be used."""
    random = np.random.default_rng(2)
    middle = random.normal(size=(5, 6))
    out = [(i, (middle[i % 5] + random.normal(scale=0.4, size=6)).tolist()) for i in range(300)]
    out += [(1000 + i, [0.25] * 6) for i in range(200)] + [(2000 + i, [float(i % 2), 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(20)]
    out += [(3000, None), (3001, []), (3002, [1.0] * 5), (3003, [None] + [1.0] * 5), (3004, [float("nan")] * 6), (3005, [float("inf")] * 6), (3006, [1e30] * 6)]
    return out + [(None, [0.5] * 6), (3007, [-0.001] * 6), (3008, [900.0] * 6)]


@pytest.mark.parametrize("k,rounds", [(16, 3), (5, 2), (1, 1)])
def test_clusters_equal_measuring_all(spark, rows, k, rounds):
    # The extra column bears a name that the operator uses inside.
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, means = centroids.cluster(vectors, k, rounds, dimension=6, scale=64)
    expected, expected_means = measured(rows, k, rounds, 6, 64)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found.collect()) == expected
    assert means.tolist() == expected_means


def test_few_or_no_vectors(spark, rows):
    vectors = spark.createDataFrame(rows[:3], "vec_id long, embedding array<float>")
    found, means = centroids.cluster(vectors, 16, 3, dimension=6)
    assert len(means) == 3 and {r.distance for r in found.collect()} == {0}
    found, means = centroids.cluster(vectors.where("false"), 16, 3, dimension=6)
    assert found.count() == 0 and len(means) == 0


def test_bounds_hold_and_spare_distances():
    random = np.random.default_rng(1)
    groups = random.integers(-500, 500, (16, 32))
    vectors = groups[random.integers(0, 16, 2000)] + random.integers(-60, 60, (2000, 32))
    fixed = centroids.pivots(vectors[:16])
    cached = np.sqrt(np.array([centroids.squares(vectors, p) for p in fixed.points], float).T)
    moved = groups + random.integers(-20, 20, groups.shape)
    bounds = centroids.lower_bounds(cached, fixed, moved)
    exact = np.array([centroids.squares(vectors, c) for c in moved]).T
    assert (bounds <= exact).all()
    cluster, distance, n = centroids.nearest(vectors, cached, fixed, moved)
    assert (cluster == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert n < exact.size / 2
