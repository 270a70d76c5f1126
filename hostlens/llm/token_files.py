"""A file format for token ids: bit planes, compressed, with a chunk index.

Ids are laid out document after document in ascending ``doc_id`` order and cut
into shards, a shard into chunks of ``CHUNK`` ids. A chunk is transposed into
byte planes (all lowest bytes, then all second bytes, ...), whose
high planes hold few distinct values, and each plane is compressed with
zstandard. Planes of zeros alone are left out.

The container is Parquet, so that Spark's own writer commits whole shards on
any shared store and a lost task is simply written again. The folder ``chunks``
holds two kinds of rows:

* a chunk: ``shard, chunk, n_ids, planes``
* an index entry: ``shard, first, doc_ids, lengths`` - documents in a row, their
  numbers of ids, and the place of the first in the shard
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.llm.encode import encoder
from hostlens.llm.tables import new_folder, read
from hostlens.llm.words import slices

#: Ids in a chunk.
CHUNK = 1 << 16


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ``ids``, lowest byte first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    used = max((k + 1 for k in range(4) if planes[k].any()), default=0)
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(planes[k].tobytes()) for k in range(used)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that :func:`to_planes` has stored."""
    out = np.zeros((n, 4), np.uint8)
    reader = zstandard.ZstdDecompressor()
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(reader.decompress(plane, max_output_size=n), np.uint8)
    return out.view("<u4").ravel()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> None:
    """Encode every text of ``docs`` and write the files to the new folder
    ``folder``. A null text is an end id alone; rows that repeat a ``doc_id``
    are written each; a null ``doc_id`` sorts first. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer), TaskContext.get().partitionId()
        waiting, held, chunk, first = [], 0, 0, 0

        def row(**columns):
            kinds = {"shard": pa.int32(), "chunk": pa.int64(), "n_ids": pa.int64(), "planes": pa.list_(pa.binary()), "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "first": pa.int64()}
            return pa.RecordBatch.from_arrays([pa.array([columns.get(k)], t) for k, t in kinds.items()], list(kinds))

        def chunks(all_of_it: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, held, chunk
            ids, at = np.concatenate([*waiting, np.empty(0, np.uint32)]), 0
            while len(ids) - at >= (1 if all_of_it else CHUNK):
                part = ids[at : at + CHUNK]
                yield row(shard=shard, chunk=chunk, n_ids=len(part), planes=to_planes(part))
                chunk, at = chunk + 1, at + len(part)
            waiting, held = [ids[at:]], len(ids) - at

        for batch in batches:
            for a, b, _, _ in slices(batch.column(1), 1 << 21):
                ids, lengths = encode(batch.column(1)[a:b].to_pylist())
                yield row(shard=shard, doc_ids=batch.column(0)[a:b].to_pylist(), lengths=lengths, first=first)
                first += len(ids)
                waiting.append(ids)
                held += len(ids)
                if held >= CHUNK:
                    yield from chunks(False)
        yield from chunks(True)

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, "shard int, chunk long, n_ids long, planes array<binary>, doc_ids array<long>, lengths array<long>, first long"
    ).write.option("compression", "none").parquet(os.path.join(folder, "chunks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files, with
    ``start`` counting the ids of all documents before it."""
    rows = spark.read.parquet(os.path.join(folder, "chunks"))
    sizes = rows.where("chunk is not null").groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = sizes.selectExpr("shard", "sum(n) over (order by shard) - n as before")  # one row per shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, documents, shard = [], [], None

        def ready() -> Iterator[pa.RecordBatch]:
            nonlocal ids
            if not documents:
                return
            flat, at, out = np.concatenate([*ids, np.empty(0, np.uint32)]), 0, []
            while documents and at + documents[0][2] <= len(flat):
                doc_id, start, n = documents.pop(0)
                out.append((doc_id, start, n, flat[at : at + n].astype("<u4").tobytes()))
                at += n
            ids = [flat[at:]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([[shard] * len(out), *zip(*out, strict=True)], [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()], strict=True)], ["shard", "doc_id", "start", "n_tokens", "ids"])

        for batch in batches:
            for r in batch.to_pylist():
                if r["shard"] != shard:
                    shard, ids, documents = r["shard"], [], []
                if r["chunk"] is None:
                    starts = r["first"] + np.cumsum([0, *r["lengths"][:-1]])
                    documents += zip(r["doc_ids"], starts.tolist(), r["lengths"], strict=True)
                else:
                    ids.append(from_planes(r["planes"], r["n_ids"]))
                # A document can begin inside a chunk that came before its index entry.
                yield from ready()

    ordered = rows.repartition("shard").sortWithinPartitions("shard", F.coalesce("first", F.col("chunk") * CHUNK), F.col("chunk").isNotNull())
    return ordered.mapInArrow(run, "shard int, doc_id long, start long, n_tokens long, ids binary").join(F.broadcast(shards), "shard").select(
        "doc_id", F.expr("start + before").alias("start"), "n_tokens", "ids"
    )


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and describe each document as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = new_folder(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), target, tokenizer)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
