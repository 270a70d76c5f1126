"""Reading the corpus tables and keeping intermediate results for several uses."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from hostlens.sources.storage import default_folder, delete_at_exit


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path under the session's shared folder."""
    return default_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def store(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back.

    The result has no lineage: losing an executor loses none of it, and each
    use reads only the columns it needs. The folder is deleted when the application ends.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
