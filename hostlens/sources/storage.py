"""Where jobs write their tables, and how they write them.

Jobs take their output folders as arguments. When a caller gives none, a job
writes under the session's shared checkpoint folder (``spark.checkpoint.dir``,
which a cluster points at shared storage), or else under the session's
warehouse folder. Nothing is ever written to a machine-local temporary
folder.

Writes replace their target (``mode("overwrite")``), so a rerun gives the
same tables instead of appending twice.

A table that several reports of one run share is kept for as long as they need it
(:class:`KeptTable`) and then deleted.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


#: Reads CSV tables as they were written, line ends and quotes inside values included.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "lineSep": "\n"}


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def default_folder(spark: SparkSession, *parts: str) -> str:
    """``<shared root>/hostlens/<parts...>``."""
    return os.path.join(shared_root(spark), "hostlens", *parts)


class NotATableFolder(ValueError):
    """An output folder holds files that no table write made."""


def _looks_like_table(name: str) -> bool:
    return name.startswith(("part-", "_", ".")) or "=" in name


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the folder ``path``, which this application wrote, deleted when it ends."""
    fs, target = _file_system(spark, path)
    fs.deleteOnExit(target)


class KeptTable:
    """A table computed once for several uses and deleted after them.

    It is written to a new folder of the shared root, so it outlives lost executors and
    carries no lineage. Leaving the ``with`` block, or :meth:`release`, deletes its
    files; at the latest they go when the application ends::

        with KeptTable(requests, "requests") as rows:
            first_report(rows).write.parquet(...)
            second_report(rows).write.parquet(...)
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self.path = default_folder(self._spark, "kept", f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(self.path)
        delete_at_exit(self._spark, self.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self.path)

    def release(self) -> None:
        """Delete the table's files; ``rows`` can't be read any more."""
        fs, target = _file_system(self._spark, self.path)
        fs.delete(target, True)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.release()


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace ``path`` unless it is absent, empty, or holds only
    what a table write leaves (part files, ``_``/``.`` markers and
    ``key=value`` partition folders), so a rerun never deletes other data."""
    fs, target = _file_system(spark, path)
    if not fs.exists(target):
        return
    if fs.isFile(target):
        raise NotATableFolder(f"{path} is a file, not a table folder")
    odd = [s.getPath().getName() for s in fs.listStatus(target) if not _looks_like_table(s.getPath().getName())]
    if odd:
        raise NotATableFolder(f"{path} holds files no table write made: {sorted(odd)[:5]}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what an earlier run left there
    (see :func:`check_replaceable`)."""
    check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, quoteAll="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Default output folder of ``job`` run over the input ``folder``; inputs of
    the same name in different places have different ones."""
    name = os.path.basename(os.path.normpath(folder)) or "log"
    return default_folder(spark, job, f"{name}-{hashlib.sha256(os.path.normpath(folder).encode()).hexdigest()[:16]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several uses.

    With a checkpoint folder (shared storage on a cluster) the result is
    checkpointed there, which survives the loss of executors; otherwise it is
    kept in memory and on disk, and lost blocks are recomputed from lineage.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", by: str = "country") -> None:
    """Save a report table with one subfolder per ``by`` value
    (``country=<name>``), as Parquet or CSV with a header row, replacing
    whatever an earlier run left in ``path``."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"format must be 'parquet' or 'csv', got {fmt!r}")
    write_table(df, path, fmt, partition_by=[by])
