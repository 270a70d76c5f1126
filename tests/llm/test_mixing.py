"""Mixing sources to target weights, over small rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostlens.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, name int, weight string"


def table(spark, rows):
    # The last columns bear names that the operator uses inside.
    return spark.createDataFrame([(i, s, t, "x", 1, "y") for i, s, t in rows], SCHEMA).repartition(3)


def level_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets found by sharing out the excess again until none is above its limit."""
    left, full = share * sum(sizes.values()), set()
    while True:
        open_ = [s for s in sizes if s not in full]
        total = sum(weights[s] for s in open_)
        target = {s: left * weights[s] / total for s in open_}
        above = {s for s in open_ if target[s] > most * sizes[s]}
        if not above:
            return target | {s: most * sizes[s] for s in full}
        full |= above
        left -= sum(most * sizes[s] for s in above)


@pytest.fixture(scope="module")
def rows():
    """A source with most rows, small ones, one without a name, odd texts, repeated rows and ids."""
    out = [(i, "big", "word " * (i % 7)) for i in range(300)]
    out += [(1000 + i, s, "a\tb\nc  d " * (i + 1)) for i, s in enumerate(["a", "b", "", None, "é", None, "b"] * 3)]
    return out + [(2000, "a", None), (2001, "only empty", ""), (2002, "a", " \x0b\f "), (2003, "long", "x " * 5000), (2003, "long", "x " * 5000), (None, "a", "no id here")]


def test_targets_and_taken_words(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 40)  # several ranges of keys in each source
    docs = table(spark, rows)
    got = mixing.mix(docs, mixing.repeating_weights(docs)).collect()
    sources = sorted({s for _, s, _ in rows if s is not None}) + [None]
    sizes = {s: sum(len((t or "").split()) for _, o, t in rows if o == s) for s in sources}
    expected = level_targets(sizes, {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sources)}, 1.5, 2.0)
    source_of = {i: s for i, s, _ in rows}
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, len((t or "").split())) for i, _, t in rows)
    taken = dict.fromkeys(sources, 0)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sources)
    again = mixing.mix(docs.repartition(5), mixing.repeating_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_own_weights_and_texts(spark):
    docs = table(spark, [(i, s, f"{s}{i} two  three\tfour") for i in range(20) for s in ("x",)] + [(50, "y", "never taken"), (51, "z", "all of it ")])
    weights = spark.createDataFrame([("x", 1.0), ("z", 100.0), ("y", 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, share=0.5, most=1.0)
    texts = mixing.mixed_texts(docs, mixed).join(docs.select("doc_id", "source", F.col("text").alias("whole")), "doc_id").collect()
    assert [r.text for r in texts if r.source == "z"] == ["all of it "]
    assert not [r for r in texts if r.source == "y"]
    assert sum(len(r.text.split()) for r in texts if r.source == "x") == int(0.5 * 85 - 3)
    assert all(r.whole.startswith(r.text) for r in texts) and sum(r.whole != r.text for r in texts) == 1


def test_nothing_to_mix(spark):
    for rows in ([], [(1, "a", None), (2, None, "")]):
        docs = table(spark, rows)
        got = mixing.mix(docs, mixing.repeating_weights(docs)).collect()
        assert sorted((r.doc_id, r.size, r.taken) for r in got) == [(i, 0, 0) for i, _, _ in rows]
