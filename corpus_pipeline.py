"""A training corpus from raw documents, in five stages.

Each stage takes the documents that its predecessor kept, written as Parquet in
between, and every stage but the last returns them with their own columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.contamination import ONE_IN, contamination
from hostlens.llm.near_duplicates import near_duplicates
from hostlens.llm.packing import pack, token_pieces
from hostlens.llm.quality import select_by_quality
from hostlens.llm.repeats import without_repeats
from hostlens.llm.tables import read, store


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents selected by their importance weights.

    A document without an id gets a hash of its text as id, here and in all later stages."""
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.xxhash64(F.lit("text"), "text")))
    return _keep(docs, select_by_quality(docs, read(spark, folder, "labels")).where("selected"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each id.

    Of rows that share an id the one with the first text in order stays, null texts last."""
    others = F.struct(*(c for c in docs.columns if c != "doc_id"))
    rows = docs.groupBy("doc_id").agg(F.min_by(others, F.struct(F.col("text").isNull(), "text")).alias("row"))
    docs = store(rows.select("doc_id", "row.*").select(*docs.columns), "documents")
    return _keep(docs, near_duplicates(docs).where("kept"))


def repeated_passages_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; texts of nothing else go.

    Ids are unique here, so each text meets its own row only."""
    cut = without_repeats(docs).where("n_removed < n_words or n_words = 0").select("doc_id", "text")
    rest = docs.drop("text", "n_chars").join(cut, "doc_id")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def not_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items make up less than one word in twenty."""
    found = contamination(docs, read(spark, folder, "benchmark"))
    return _keep(docs, found.where(f"n_hit = 0 or {ONE_IN} * n_hit < n_words"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' token pieces in training sequences, with the ids' checksums."""
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeated_passages_removed),
    ("decontamination", not_contaminated),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
