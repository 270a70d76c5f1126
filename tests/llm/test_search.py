"""Ranked lexical search against scores of every document, over rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hostlens.llm import search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {a: a + 32 for a in range(65, 91)}


def every_score(docs, items, k):
    counted = [(i, Counter(w.translate(UPPER) for w in TERMS.findall(t or ""))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    number, length = len(counted), sum(n for _, _, n in counted)
    held = Counter(t for _, c, _ in counted for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= {w.translate(UPPER) for w in TERMS.findall(text or "")}
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * number // length
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Texts with common and rare words, copies, one very long text and odd ones."""
    pick = random.Random(4)
    words = [f"W{i}" for i in range(300)] + ["ähnlich", "Ähnlich", "日本", "x2"]
    draw = lambda n: " ".join(words[min(int(pick.expovariate(0.02)), len(words) - 1)] for _ in range(n))
    docs = [(i, draw(pick.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, "copied words w1,w2;w250") for i in range(80)]
    docs += [(2000, draw(30_000)), (2001, None), (2002, ""), (2003, "?!"), (None, "w1 w2"), (7, "w7 w8")]
    items = [(i, draw(12)) for i in range(30)] + [(40, docs[2][1]), (41, "copied"), (42, "w250 copied W250")]
    return docs, items + [(43, None), (44, "..."), (45, "unknownword"), (46, "w3"), (46, "w4 W3"), (None, "x2 日本")]


def tables(spark, docs, items):
    # Extra columns bear names that the operator uses inside.
    return (
        spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, n int, items string").repartition(4),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, item int"),
    )


@pytest.mark.parametrize("places", [4, 1])  # crowded sketches give loose bounds, yet the same result
def test_search_equals_scoring_everything(spark, rows, places, monkeypatch):
    monkeypatch.setattr(search, "PLACES", places)
    monkeypatch.setattr(search, "BLOCK_ITEMS", 20)
    found = search.search(*tables(spark, *rows), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == every_score(*rows, 10)


def test_bounds_hold_and_prune(spark, rows):
    docs, items = tables(spark, *rows)
    found = search.index(docs)
    ids, block = next(search.blocks(search.item_terms(items, found), found))
    scores = {(i, d, s) for i, _, d, s in every_score(*rows, 10**9)}

    def reaching(least):
        rows = search.reaching_scores(found.sketches, block, np.array(least, np.float32)).collect()
        return {(ids[r.item], r.doc_id, r.score) for r in rows}

    assert reaching([1] * len(ids)) == scores
    best = [max(s for item, _, s in scores if item == i) for i in ids]
    assert len(reaching(best)) < len(scores) / 10


def test_empty_tables(spark, rows):
    docs, items = tables(spark, *rows)
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
