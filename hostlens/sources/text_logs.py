"""Reading raw log files: gzip or plain text, one row per line.

Spark's text source decompresses by file extension (``.gz`` and the other
Hadoop codecs) and splits plain files into blocks read in parallel. Lines are
split at line feeds only, so a carriage return or any other character stays
in the line exactly as written.

A line's position in its file is not part of the text source, so it is
computed without gathering a file into one task: within one block, rows come
in file order, so a line's position is its index within the block plus the
number of lines in the earlier blocks of the same file. Those per-block
counts form a table with one row per block.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"[*?\[{]")
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the file system that it belongs to."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(target) and fs.getFileStatus(target).isDirectory()


def _base_folder(path: str, is_folder: bool) -> str:
    """The folder that ``file_name`` values are relative to: the part before
    the first glob character for a pattern, the containing folder for a
    single file, and the path itself for a folder."""
    parts = path.rstrip("/").split("/")
    for i, part in enumerate(parts):
        if _GLOB_CHARS.search(part):
            return "/".join(parts[:i]) or "/"
    if not is_folder:
        return "/".join(parts[:-1]) or "/"
    return path.rstrip("/")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the log files under ``path`` (a folder, searched
    recursively, a glob pattern or one file).

    Columns ``file_name`` (path relative to the folder), ``line_no`` (1-based
    position in the file) and ``value`` (the line without its line feed).
    :func:`hostlens.operators.parse.parse_lines` turns them into requests.
    """
    reader = spark.read.option("lineSep", "\n")
    is_folder = not _GLOB_CHARS.search(path) and _is_folder(spark, path)
    if is_folder:
        reader = reader.option("recursiveFileLookup", "true")
    base = re.sub(_SCHEME, "", _base_folder(path, is_folder)).rstrip("/") + "/"
    lines = reader.text(path).select(
        "value",
        # The path is percent-encoded; a plus sign in it stands for itself.
        F.url_decode(F.replace(F.regexp_replace(F.col("_metadata.file_path"), _SCHEME, ""), F.lit("+"), F.lit("%2B"))).alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = lines.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = lines.join(offsets, ["_path", "_block"])
    relative = F.when(
        F.startswith(F.col("_path"), F.lit(base)), F.substring(F.col("_path"), len(base) + 1, 1 << 30)
    ).otherwise(F.col("_path"))
    return numbered.select(
        relative.alias("file_name"),
        (F.col("_row") - F.col("_first") + F.col("_before") + F.lit(1)).alias("line_no"),
        "value",
    )
