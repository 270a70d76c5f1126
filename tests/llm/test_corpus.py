"""Corpus operators against brute-force versions, over small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hostlens.llm import contamination, embeddings, encode, languages, licenses, near_duplicates, packing, quality, repeats, token_files, toxicity
from hostlens.llm.tables import new_folder

SCHEMA = "doc_id long, text string, signature string, block int, key string, lang string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with near copies, shared passages, repeats within a text and odd texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[pick.choice(words) for _ in range(pick.randint(30, 120))] for _ in range(25)]
    for i in range(10):
        near = list(base[i])
        near[pick.randrange(len(near))] = "changed"
        base.append(near)
    base.append(base[3][:25] + base[4][:28] + base[3][:25])
    base.append(["again"] * 60)
    base.append(["a", "b", "c"] * 15)
    return [" ".join(b) for b in base] + [" ".join(base[0]), None, "", " \n\t ", "one", "One", "x " * 20_000, "é ü ß\n" * 9, "a  b\n"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, None, 1, "k", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({a: a + 32 for a in range(65, 91)})


def test_near_duplicates_equal_all_pairs(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = WORDS.findall(lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until it has reached everyone
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_repeats_equal_a_scan_in_order(docs, texts, nothing):
    seen, expected = set(), {}
    for i, t in texts.items():
        w = WORDS.findall(t or "")
        gone = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), " ".join(x for x, y in zip(w, gone, strict=True) if not y) if any(gone) else t)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.without_repeats(docs).collect()} == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_rows_that_repeat_an_id_keep_their_text(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(rows).collect()] == [0, 0, 0]


def test_contamination_equals_a_plain_search(spark, docs, texts, nothing, monkeypatch):
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, texts[0][:200]), (2, texts[5].upper()), (3, "one"), (4, None), (5, "..."), (6, "never seen here"), (10, texts[0][:200]), (None, "one"), (3, "one")]
    expected = {}
    for i, t in texts.items():
        w = words.findall(lower(t))
        hit, found = [False] * len(w), set()
        for item, text in items:
            v = words.findall(lower(text))
            size = min(13, len(v))
            for window in {tuple(v[k : k + size]) for k in range(len(v) - size + 1)} if v and item else ():
                for k in range(len(w) - size + 1):
                    if tuple(w[k : k + size]) == window:
                        hit[k : k + size] = [True] * size
                        found.add(str(item))
        expected[i] = (len(w), sum(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    for limit in (contamination.PASS_WORDS, 60):  # in one pass and in several
        monkeypatch.setattr(contamination, "PASS_WORDS", limit)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(docs, table).collect()} == expected
    assert contamination.contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.contamination(nothing, table).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    ids, lengths = encode.TextEncoder(path)(list(texts.values()))
    for text, own in zip(texts.values(), np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert own.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_packing_places_every_piece_without_gaps(docs, texts, nothing):
    pieces = packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 256)
    rows = packing.pack(pieces, 256).collect()
    assert len(rows) == pieces.count()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(ends.values()) // 256) + 2
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_plan_uses_exact_complements():
    counts = np.zeros(101, np.int64)
    counts[[70, 30, 50, 20, 10]] = 5, 3, 1, 1, 3
    plan = packing.plan_packing(counts, 100)
    used = np.zeros_like(counts)
    for parts, times in plan:
        assert sum(parts) <= 100
        np.add.at(used, list(parts), times)
    assert (used == counts).all() and ((70, 30), 3) in plan and ((70, 20, 10), 1) in plan


def test_token_files_round_trip(spark, docs, texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_folder(spark, "test")
    token_files.write_token_files(docs, folder, path)
    found, start = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}, 0
    for i, t in texts.items():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert (found[i].start, found[i].n_tokens, zlib.crc32(found[i].ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(found) == len(texts)


def test_token_files_with_many_chunks_and_index_entries(spark, monkeypatch):
    """Documents that begin inside a shard's last chunk come back too."""
    monkeypatch.setattr(token_files, "CHUNK", 64)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = spark.createDataFrame([(i, "word " * (i % 5) + "end") for i in range(300)], "doc_id long, text string")
        folder = new_folder(spark, "test")
        token_files.write_token_files(rows, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        found = sorted(token_files.read_token_files(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert [r.doc_id for r in found] == list(range(300))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    assert all(len(r.ids) == 4 * r.n_tokens for r in found)


def test_languages_of_unseen_texts(spark, nothing):
    pick, rows = random.Random(2), []
    for i in range(200):
        lang, parts = pick.choice([("aa", ["ka", "to", "mi"]), ("bb", ["sch", "ung", "er"])])
        rows.append((i, " ".join("".join(pick.choices(parts, k=3)) for _ in range(12)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = languages.train(table.where("doc_id < 100"))
    found = languages.identify(table.where("doc_id >= 100"), models)
    assert found.join(table, "doc_id").where("lang <> lang_pred or score < 0.5").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ! 7")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in languages.identify(odd, models).collect()} == {("und", 0.0)}
    assert languages.identify(odd, languages.train(nothing)).count() == 3


def kneser_ney(texts, text):
    """Cross-entropy of ``text`` under interpolated Kneser-Ney of ``texts``, letter by letter from the definition."""

    def runs(t):
        t = "   " + " ".join(re.findall(r"[^\W\d_]+", t.lower()))
        return [t[i : i + 4] for i in range(len(t) - 3)]

    counts = {4: Counter(r for t in texts for r in runs(t))}
    for order in (3, 2, 1):
        counts[order] = Counter(r[1:] for r in counts[order + 1])

    def probability(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        after = [n for r, n in counts[len(run)].items() if r[:-1] == run[:-1]]
        if not after:
            return probability(run[1:])
        return (max(counts[len(run)][run] - 0.75, 0) + 0.75 * len(after) * probability(run[1:])) / sum(after)

    return -np.mean([np.log(probability(r)) for r in runs(text)])


@pytest.mark.parametrize("cells", [1 << 23, 9])
def test_language_models_equal_the_definition(spark, monkeypatch, cells):
    """A letter met once counts among many thousands, in one part or in several; the texts are made up."""
    monkeypatch.setattr(languages, "CELLS", cells)
    seen = ["the cat sat on the mat"] * 3000 + ["a cat named ŋa", "then that hat"]
    models = languages.train(spark.createDataFrame([(t, "en") for t in seen], "text string, lang string"))
    assert (len(models) > 3) == (cells == 9)
    asked = {1: "the hat", 2: "ŋa ŋa", 3: "zebra that", 4: "cat"}
    rows = [*asked.items(), (4, "cat"), (4, "mat"), (None, "cat")]
    found = languages.identify(spark.createDataFrame(rows, "doc_id long, text string"), models).collect()
    expected = sorted((i or 0, kneser_ney(seen, t)) for i, t in rows)
    assert np.allclose(sorted((r.doc_id or 0, r.cross_entropy) for r in found), expected, rtol=1e-5)


def test_foreign_texts_are_rejected(spark):
    """The languages are made up."""
    pick = random.Random(4)
    text = lambda parts: " ".join("".join(pick.choices(parts, k=3)) for _ in range(12))
    rows = [(i, text(["ka", "to", "mi"]), "aa") for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    limits = languages.rejection_limits(table, share=0.01)
    asked = spark.createDataFrame([(1, text(["ka", "to", "mi"])), (2, text(["sch", "ung", "er"]))], "doc_id long, text string")
    assert {r.doc_id: r.accepted for r in languages.identify(asked, languages.train(table), limits).collect()} == {1: True, 2: False}


def test_factorization_machine_learns_pairs():
    """Only the two terms together are toxic, which no sum of weights can tell."""
    pick = np.random.default_rng(1)
    on = pick.random((2000, 2)) < 0.5
    text, slots = np.nonzero(on)
    machine = toxicity.Machine(np.arange(2))
    machine.fit(slots, text, on.all(1).astype(float), rounds=400)
    assert ((machine.score(slots, text, 2000) > 0.5) == on.all(1)).all()


def test_toxicity_of_odd_texts(docs, texts):
    scores = toxicity.toxicity(docs, None).collect()
    assert len(scores) == len(texts) and {r.score for r in scores} == {0.0}


def test_quality_selects_k_and_prefers_the_target(spark, nothing):
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(["good", "plain", "prose"] if i % 2 else ["$$", "##", "%%"], k=30))) for i in range(200)]
    table = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 100)], "doc_id long, quality int")
    chosen = quality.select_by_quality(table, labels, k=80).where("selected")
    assert chosen.count() == 80 and chosen.where("doc_id % 2 = 0").count() == 0
    assert quality.select_by_quality(nothing, labels).count() == 0


def test_quality_ranks_texts_without_words_last(spark):
    """Also below texts of negative weight; the texts are made up."""
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(["good", "plain"] if i % 2 else ["$$", "##"], k=30))) for i in range(40)]
    table = spark.createDataFrame([*rows, (900, None), (901, " "), (902, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for k, empty in ((40, 0), (42, 2)):
        chosen = quality.select_by_quality(table, labels, k=k).where("selected")
        assert (chosen.count(), chosen.where("doc_id >= 900").count()) == (k, empty)
    assert quality.select_by_quality(table, labels).where("selected and doc_id >= 900").count() == 0


def test_repeated_passages_leave_other_columns_alone(spark):
    """Extra columns bear names that the stage could use inside; the texts are made up."""
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage, "a", 7, 0), (2, f"other {passage} end", "b", 8, 0), (3, passage, "c", 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, cut int, n_chars long")
    found = corpus_pipeline.repeated_passages_removed(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, passage, "a", 7, len(passage)), (2, "other end", "b", 8, 9)]


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(12, 16))
    vectors = [centres[i % 12] + 0.09 * random_.normal(size=16) * (i % 5) for i in range(240)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, rows[0][1], None), (905, [1.0, 2.0], 0)]
    monkeypatch.setattr(embeddings, "BLOCK", 7)  # several blocks for one filter
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    links &= ~np.eye(240, dtype=bool)
    n = {r.vec_id: r.n_links for r in found}
    assert all(n[i] <= links[i].sum() for i in range(240))
    assert sum(n[i] for i in range(240)) >= 0.99 * links.sum()
    assert all(n[r[0]] == 0 for r in odd) and len(found) == 246


@pytest.mark.parametrize("n", [50_000, 100_000_000])
def test_near_vectors_share_a_filter_at_every_table_size(n):
    random_ = np.random.default_rng(5)
    one, side = random_.normal(size=(2, 500, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side -= (one * side).sum(1, keepdims=True) * one
    near = 0.93 * one + (1 - 0.93**2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)
    caps = [embeddings.cap_filters(v, *embeddings.filter_sizes(n)) for v in (one, near)]
    assert sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(*caps, strict=True)) >= 495


def test_vectors_of_one_component(spark):
    rows = [(1, [0.5], 0), (2, [2.0], 0), (3, [-1.0], 0), (4, [0.0], 0), (5, [0.5, 0.0], 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5)}


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x/LICENSE.txt", "text\nLicensed under the Apache License, Version 2.0."),
        ("a/x/y/code.txt", "nothing"), ("a/code.txt", None), ("b/code.txt", ""), ("a/x/own.txt", "Licensed under CC BY-NC 4.0."), (None, "z"),
    ]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", None), "a/x/LICENSE.txt": ("Apache-2.0", None), "a/x/y/code.txt": ("Apache-2.0", "a/x/"),
        "a/code.txt": ("MIT", "a/"), "b/code.txt": (None, None), "a/x/own.txt": ("CC-BY-NC-4.0", None), None: (None, None),
    }


def test_licence_texts_and_headers_are_recognised(spark):
    """Whole texts, headers over several lines, and notices with ordinary words around them; the names are made up."""
    texts = dict(licenses.TEXTS)
    header = "/*\n * Copyright 2020 Ann Example\n *\n" + "\n".join(f" * {x}" for x in texts["BSD-3-Clause"].split("\n")[3:]) + "\n */\nint main() { return 0; }\n" * 30
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 2 of the License, or\n# (at your option) any later version.\nimport os\n"
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2021 Ann Example\n\n{text}") for name, text in texts.items()]
    rows += [("MIT/code.c", "int x;"), ("c.c", header), ("p.py", gnu), ("s.rs", "// SPDX-License-Identifier: Apache-2.0\nfn main() {}")]
    rows += [("more.txt", "Licensed under the Apache License, Version 2.0, see the file in the project root.")]
    rows += [(f"plain/{i}", "See the file in the root of the project.\nThe limit is in the file.\nA permit has no license to submit.") for i in range(300)]
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/LICENSE"] for name in texts} == {name: name for name in texts}
    assert [found[p] for p in ("MIT/code.c", "c.c", "p.py", "s.rs", "more.txt")] == ["MIT", "BSD-3-Clause", "GPL-2.0", "Apache-2.0", "Apache-2.0"]
    assert {found[f"plain/{i}"] for i in range(300)} == {None}


def test_outsiders_of_a_component_are_cut_into_blocks(spark):
    """No cell holds much more than a block on either side, and each outsider meets each document once."""
    outside = spark.range(1000, 1900).selectExpr("id as doc_id", "1L as component")
    grouped = spark.range(0, 300).selectExpr("id as doc_id", "1L as component")
    asked, met = near_duplicates.block_pairs(outside, grouped, 100)
    for side in (asked, met):
        assert max(r["count"] for r in side.groupBy("cell").count().collect()) < 200
    pairs = asked.join(met.withColumnRenamed("doc_id", "other"), "cell")
    assert pairs.count() == pairs.distinct().count() == 900 * 1200


def test_letters_beyond_sixteen_bits():
    """Emoji are no letters, Adlam has letters in two cases."""
    keys, first = languages.character_runs(["\U0001F914 \U0001F970", "\U0001E900\U0001E901", "\U0001E922\U0001E923"])
    assert np.diff(first).tolist() == [0, 2, 2]
    assert keys[:2].tolist() == keys[2:].tolist() and keys[0] != keys[1]


def test_pipeline_keeps_one_row_of_each_id_and_texts_without_one(spark):
    """The texts are made up."""
    pick = random.Random(8)
    text = lambda: " ".join(f"w{pick.randrange(500)}" for _ in range(60))
    rows = [(i, text(), "en", "web", 1) for i in range(20)]
    rows += [rows[5]] * 3 + [(6, None, "en", "web", 1), (None, text(), "en", "web", 1), (None, None, "en", "web", 1)]
    folder = new_folder(spark, "test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        found.setdefault(r.doc_id, []).append(r.length)
    assert set(range(20)) < set(found) and len(found) == 22 and None not in found
    assert all(len(lengths) == 1 for lengths in found.values())
    assert sum(lengths == [1] for lengths in found.values()) == 1  # only the null text is empty
