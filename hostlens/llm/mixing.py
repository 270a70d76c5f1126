"""A training mix that takes each source's documents up to a target of words.

The documents of a source are put in a random order that their content fixes,
and taken in that order, over and over, until the source's budget is used up.
The order is cut into ranges of keys. Only the ranges' totals are summed up one
after the other, so a source that holds most of the corpus spreads over as many
tasks as any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostlens.llm.tables import read, store

#: Documents of one range of keys, on average.
RANGE_ROWS = 5_000
#: Weights of sources that have no own ones, in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)

_SPACE = r"\x20\x09-\x0D"
_SOURCE = ["unnamed", "name"]  # sorts null after every name


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null. Needs no more memory than the text."""
    marks = F.regexp_replace(text, f"[^{_SPACE}]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\v\f\r", "")), F.lit(0)).cast("long")


def _named(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"), *columns)


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, weight`` for each distinct ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.select("source").distinct().withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)))


def targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``unnamed, name, source_size, target``: ``share`` times all words, dealt out by weight.

    No source gets more than ``most`` times its own words; what it can't use
    goes to the others by their weights. So each gets its weight times one common
    level, or its limit. With the sources in the order in which they reach their
    limits, the level is the largest of the levels that would hold if just the
    sources before one were at theirs. The windows run over one row per source.
    """
    budget = share * F.sum("source_size").over(Window.partitionBy())
    rows = sizes.withColumn("limit", most * F.col("source_size")).withColumn("budget", budget).join(_named(weights, "weight").where("weight > 0"), _SOURCE)
    order = Window.orderBy(F.col("limit") / F.col("weight"), *_SOURCE)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / rest
    dealt = rows.withColumn("level", level).withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(Window.partitionBy())))
    return sizes.join(dealt.select(*_SOURCE, "target"), _SOURCE, "left").fillna(0.0, ["target"])


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` of a document's ``size`` words go into the mix: all of them once for
    each time that the source's budget covers the whole source, and once more for
    documents that come early in its order. The document at the very end is cut, so
    that a source's taken words are its ``target`` rounded down. Documents
    without a source form one of their own, and sources without a row in
    ``weights(source, weight)`` or with a weight of 0 get nothing. Null texts
    have size 0. Repeated rows count each. The same rows and seed give the same mix.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    sized = store(_named(docs, "doc_id", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")
    ranges = sized.count() // RANGE_ROWS + 1
    sized = sized.withColumn("range", F.shiftright(F.shiftright("key", 32) * F.lit(ranges), 31))
    totals = sized.groupBy(*_SOURCE, "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy(*_SOURCE).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    wanted = targets(totals.groupBy(*_SOURCE).agg(F.sum("words").alias("source_size")), weights, share, most)
    ranged = totals.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words").join(wanted, _SOURCE)
    order = Window.partitionBy(*_SOURCE, "range").orderBy("key", "doc_id", "size")
    placed = sized.withColumn("up_to", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(ranged, [*_SOURCE, "range"])
    budget = F.floor("target")
    left = F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0)
    again = F.greatest(F.lit(0), F.least("size", left - F.col("before") - F.col("up_to") + F.col("size")))
    times = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return placed.select("doc_id", "size", "source_size", "target", (times * F.col("size") + again).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``doc_id, epoch, text``: the texts of a mix, each as often as it is taken.

    ``mixed`` is the result of :func:`mix` for the same ``docs``, whose ids must be
    unique. A text that is taken in part ends after its last word taken.
    """
    taken = mixed.where("taken > 0").select("doc_id", "size", "taken")
    rows = docs.select("doc_id", "text").join(taken, "doc_id")
    rows = rows.withColumn("epoch", F.explode(F.expr("sequence(1L, (taken + size - 1) div size)")))
    words = F.least("size", F.expr("taken - (epoch - 1) * size"))
    pieces = F.regexp_extract_all("text", F.lit(f"[{_SPACE}]*[^{_SPACE}]+"), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")
    return rows.select("doc_id", "epoch", F.when(words < F.col("size"), cut).otherwise(F.col("text")).alias("text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of one and a half times the words of all ``documents``, sources weighed 5, 2, 1 in turn."""
    docs = read(spark, folder, "documents")
    return mix(docs, repeating_weights(docs))
