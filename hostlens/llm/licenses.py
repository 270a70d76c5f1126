"""Licences of files: notices matched to templates, then inherited by path.

The lines, paragraphs and opening comment of a text, and the text as a whole,
are compared with the licence templates by the cosine of sparse TF-IDF vectors
of their words. A file without a notice of its own takes the licence of the
nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.llm.tables import store

#: Usual one-line notices and file headers by licence identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions:"""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    *(
        notice
        for name, title, version in (
            ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        )
        for notice in (
            (name, f"This work is licensed under the {title}, version {version}"),
            (name, f"Licensed under the {title}, version {version}"),
            (name, f"""This program is free software: you can redistribute it and/or modify it under the terms of the {title}
                as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""),
        )
    ),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *(
        notice
        for name, short, title in (
            ("CC-BY-4.0", "BY", "Attribution"), ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike"), ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial"),
            ("CC-BY-ND-4.0", "BY-ND", "Attribution-NoDerivatives"), ("CC-BY-NC-SA-4.0", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("CC-BY-NC-ND-4.0", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for notice in ((name, f"Licensed under CC {short} 4.0"), (name, f"This work is licensed under a Creative Commons {title} 4.0 International License"))
    ),
)
#: Full licence texts, named by identifier.
TEXTS = tuple((p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))
_GNU = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
#: Machine-readable tags, which give GNU licences a suffix.
TAGS = tuple(
    (name, f"SPDX-License-Identifier: {name}{suffix}")
    for name in sorted({name for name, _ in NOTICES + TEXTS})
    for suffix in (("", "-only", "-or-later") if name in _GNU else ("",))
)
TEMPLATES = NOTICES + TAGS + TEXTS
#: Names of files whose licence holds for their directory.
LICENSE_FILES = ("license", "licence", "copying", "notice")
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 500_000
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_PARAGRAPH = re.compile(r"\n[^a-z0-9\n]*(?=\n)")
_OPENING = re.compile(r"(?:\s*(?:/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|(?:#|//|--|;|%)[^\n]*(?:\n|$)))+", re.DOTALL)


def line_counts(files: DataFrame) -> DataFrame:
    """``word, n``: the lines of ``files(text)`` that hold each word; the empty word counts all lines with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                for line in (text or "").lower().split("\n"):
                    if words := set(_WORD.findall(line)):
                        held.update(words)
                        held[""] += 1
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return files.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def passages(text: str) -> set[str]:
    """The lower-case text, its opening comment, its paragraphs and its lines."""
    opening = _OPENING.match(text)
    return {text, opening.group() if opening else "", *_PARAGRAPH.split(text), *text.split("\n")}


def notices(files: DataFrame, templates: tuple = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Adds ``license, similarity`` of the best matching passage to ``files(path, text)``; null if none reaches ``threshold``.

    A word weighs the more the fewer lines of all files hold it, and its repeats count by their logarithm."""
    templates = sorted(templates)
    counts = [Counter(_WORD.findall(text.lower())) for _, text in templates]
    place = {w: i for i, w in enumerate(sorted({w for c in counts for w in c}))}
    lines = store(line_counts(files), "line-counts")
    own = dict(lines.where(F.col("word").isin("", *place)).collect())
    n_lines = own.pop("", 0)
    weight = lambda n: math.log((n_lines + 1) / (n + 1)) + 1
    repeats = lambda n: 1 + math.log(n)
    weights = np.array([weight(own.get(w, 0)) for w in place])
    vectors = np.zeros((len(place), len(templates)))
    for t, c in enumerate(counts):
        for w, n in c.items():
            vectors[place[w], t] = repeats(n) * weights[place[w]]
    vectors /= np.linalg.norm(vectors, axis=0)
    squares = vectors**2
    names = [name for name, _ in templates]

    def close(text: str) -> Iterator[dict]:
        """Passages that reach the threshold if all words outside the templates have the least weight, 1."""
        # The cosine is at most the length of the template's part that the text holds, also for each passage.
        at = [place[w] for w in set(_WORD.findall(text)) if w in place]
        if not at or squares[at].sum(0).max() < threshold**2:
            return
        for passage in passages(text):
            words = Counter(_WORD.findall(passage))
            known = [w for w in words if w in place]
            if not known:
                continue
            at = [place[w] for w in known]
            vector = np.array([repeats(words[w]) for w in known]) * weights[at]
            products = vector @ vectors[at]
            best, square = int(products.argmax()), float(vector @ vector)
            others = {w: repeats(n) for w, n in words.items() if w not in place}
            if products[best] >= threshold * math.sqrt(square + sum(x * x for x in others.values())) * (1 - 1e-9):
                yield {"license": names[best], "product": float(products[best]), "square": square, "words": list(others), "repeats": list(others.values())}

    kind = pa.list_(pa.struct([("license", pa.string()), ("product", pa.float64()), ("square", pa.float64()), ("words", pa.list_(pa.string())), ("repeats", pa.list_(pa.float64()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([list(close((t or "").lower())) for t in batch.column(1).to_pylist()], kind)], ["path", "close"])

    found = store(
        files.select("path", "text").mapInArrow(
            find, "path string, close array<struct<license: string, product: double, square: double, words: array<string>, repeats: array<double>>>"
        ),
        "notices",
    )
    # Only words beside a notice, such as names of authors, are looked up.
    beside = found.select(F.explode(F.flatten("close.words")).alias("word")).distinct()
    others = {w: weight(n) for w, n in lines.join(beside, "word").collect()}

    def best(passages: list[dict]) -> tuple[str | None, float | None]:
        top = min(((-p["product"] / math.sqrt(p["square"] + sum((n * others[w]) ** 2 for w, n in zip(p["words"], p["repeats"], strict=True))), p["license"]) for p in passages), default=(0.0, ""))
        return (top[1], -top[0]) if -top[0] >= threshold else (None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [best(p) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c[0] for c in chosen], pa.string()), pa.array([c[1] for c in chosen], pa.float64())], ["path", "license", "similarity"])

    return found.mapInArrow(run, "path string, license string, similarity double")


def file_licenses(files: DataFrame, templates: tuple = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """``path, license, similarity, inherited_from`` for every row of ``files(path, text)``.

    ``inherited_from`` names the directory whose licence file a file without a
    notice takes its licence from; it is null for own notices and where no
    directory above has one. Several licence files of a directory: the most
    similar counts, ties go to the first identifier. A null text has no notice, a null path inherits
    nothing. Only ``path`` and ``text`` are read."""
    own = notices(files, templates, threshold).withColumn("folder", F.regexp_replace("path", "[^/]*$", ""))
    name = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    given = own.where(name.isin(*LICENSE_FILES) & F.col("license").isNotNull()).groupBy("folder").agg(
        F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("given")
    )
    folders = own.select("folder").where("folder is not null").distinct()
    depth = F.size(F.split("folder", "/"))
    above = folders.withColumn("level", F.explode(F.sequence(F.lit(1), depth))).withColumn("above", F.when(F.col("level") == 1, "").otherwise(F.concat(F.expr("substring_index(folder, '/', level - 1)"), F.lit("/"))))
    nearest = above.join(given.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(
        F.max_by("given", "level").alias("given"), F.max_by("above", "level").alias("given_by")
    )
    return own.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "given").alias("license"), "similarity", F.when(F.col("license").isNull(), F.col("given_by")).alias("inherited_from")
    )
