"""Token ids in compact files: bit planes of fixed-size blocks, compressed with zstandard.

A store is a Parquet folder.  Each row is a chunk of whole documents in ascending order of id.  Its
``planes`` hold the chunk's token ids in blocks of ``BLOCK_IDS``: the first bytes of all ids of a
block together, then their second bytes, and so on, each compressed by itself (planes of zeros stay
empty).  The other columns are the index: which documents a chunk holds, and how many ids each has.
Spark commits the files, so a lost executor's part is written again and never twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicor.llm.paths import new_folder
from lexicor.llm.texts import small_batches
from lexicor.llm.tokens import encode_documents
from lexicor.sources.tables import read_table

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
LEVEL = 3
CHUNK = ("shard int, chunk int, before long, n_ids long, doc_ids array<long>, n_tokens array<long>, "
         "planes array<binary>")


def pack_planes(ids: np.ndarray, level: int = LEVEL) -> list[bytes]:
    """Four compressed byte planes for each block of ids; a plane of zeros is an empty string."""
    pack = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [pack(np.ascontiguousarray(p).tobytes()) if p.any() else b"" for p in block.T]
    return planes


def unpack_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``pack_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    ids = np.zeros((n_ids, 4), np.uint8)
    for k, plane in enumerate(planes):
        if plane:
            at = k // 4 * BLOCK_IDS
            data = np.frombuffer(unpack(plane), np.uint8)
            ids[at:at + len(data), k % 4] = data
    return ids.view("<u4").ravel()


def _chunks(path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, before = TaskContext.get().partitionId(), 0, 0
        docs, lengths, ids, held = [], [], [], 0

        def row() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "before": before, "n_ids": len(joined), "doc_ids": docs,
                "n_tokens": lengths, "planes": pack_planes(joined)}], schema=pa.schema([
                    ("shard", pa.int32()), ("chunk", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                    ("planes", pa.list_(pa.binary()))]))

        for batch in small_batches(batches, 1):
            found, at = encode_documents(batch.column(1), path)
            first, names = 0, batch.column(0).to_pylist()
            while first < len(names):
                # as many whole documents as the chunk still takes, at least one
                last = int(np.searchsorted(at, at[first] + CHUNK_IDS - held, "right")) - 1
                last = min(max(last, first + 1), len(names))
                docs += names[first:last]
                lengths += np.diff(at[first:last + 1]).tolist()
                ids.append(found[at[first]:at[last]])
                held += int(at[last] - at[first])
                first = last
                if held >= CHUNK_IDS or first < len(names):
                    yield row()
                    chunk, before, docs, lengths, ids, held = chunk + 1, before + held, [], [], [], 0
        if docs:
            yield row()
    return run


def write_token_ids(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode ``doc_id, text`` and store the ids in ascending order of ``doc_id`` in a new folder.

    Each document ends with ``END_ID``; a null text is an empty document.  Rows without an id come
    first, rows with equal ids stay together.
    """
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_chunks(tokenizer), CHUNK)
     .write.option("compression", "none").parquet(folder))


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` from a store: ids as little-endian unsigned 32-bit integers.

    ``start`` is the number of ids of all documents before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_planes(row["planes"], row["n_ids"]).tobytes()
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())],
                             pa.binary())], names=["doc_id", "start", "ids"])

    chunks = spark.read.schema(CHUNK).parquet(folder)
    # a chunk knows how many ids its shard has before it, so only the shards are added up
    sizes = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    shards = sizes.select("shard", F.coalesce(F.sum("ids").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("shard_start"))
    return chunks.join(F.broadcast(shards), "shard").select(
        (F.col("shard_start") + F.col("before")).alias("start"), "n_ids", "doc_ids", "n_tokens", "planes").mapInArrow(
        run, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents' token ids, read them back, and return a digest of each document.

    ``doc_id, start, n_tokens, ids_crc32``: where its ids begin, their number with the end id, and
    the CRC-32 of their bytes.
    """
    folder = new_folder(spark, "token-ids")
    write_token_ids(read_table(spark, tables_dir, "documents"), folder)
    return read_token_ids(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
