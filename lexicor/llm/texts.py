"""Arrow text columns as flat byte arrays, and the labelled samples that classifiers learn from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SPACE = np.zeros(256, np.bool_)      # ASCII white space
SPACE[[9, 10, 11, 12, 13, 32]] = True
MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)   # the first k of eight bytes

PIECES = 16      # taken from a long text for training


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array in one piece, and where each text starts and ends.

    Nothing is copied per text.  Nulls count as empty texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, at


def groups_of_bytes(at: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``limit`` bytes each, at least one text."""
    first = 0
    while first < len(at) - 1:
        last = int(np.searchsorted(at, at[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(at) - 1)
        yield first, last
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], column: int,
                  limit: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, to bound what a task holds."""
    for batch in batches:
        for first, last in groups_of_bytes(text_bytes(batch.column(column))[1], limit):
            yield batch.slice(first, last - first)


def words_in(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words between white space: a padded copy of the bytes, where each word starts and stops
    in it, and the number of the first word of each text."""
    begin, end = int(at[0]), int(at[-1])
    text = np.zeros(end - begin + 33, np.uint8)
    text[1:end - begin + 1] = flat[begin:end]
    space = SPACE[text]
    space[0] = True
    space[end - begin + 1:] = True
    edge = np.zeros(len(text), np.bool_)      # a word also ends where its text ends
    edge[at - begin + 1] = True
    starts = np.flatnonzero(~space[1:] & (space[:-1] | edge[1:])) + 1
    stops = np.flatnonzero(~space[:-1] & (space[1:] | edge[1:])) + 1
    return text, starts, stops, np.searchsorted(starts, at - begin + 1)


def word_hashes(text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a padded byte array."""
    length = stops - starts
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    mixed = length.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(3):
        part = np.clip(length - 8 * k, 0, 8)
        some = np.flatnonzero(part)
        bytes8 = eight[starts[some] + 8 * k].view("<u8").ravel() & MASKS[part[some]]
        mixed[some] = mix(mixed[some] ^ bytes8)
    for i in np.flatnonzero(length > 24).tolist():
        mixed[i] = xxh64_intdigest(text[starts[i]:stops[i]].tobytes())
    return mixed


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on every other."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no classifier learns from (null ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_text(text: Column, max_bytes: int) -> Column:
    """The text's bytes, or as many pieces from all over a text that is longer than ``max_bytes``."""
    piece = max(1, max_bytes // (4 * PIECES))       # in characters of up to four bytes
    step = (F.length(text) - piece) / (PIECES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda k: F.substring(
        text, F.floor(step * k).cast("int") + 1, F.lit(piece)))
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(F.array_join(pieces, "\n")).cast("binary")


def sample_of(docs: DataFrame, ids: DataFrame, max_bytes: int) -> DataFrame:
    """The texts of at most some thousand documents, named by ``ids`` with whatever columns it has."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select(
        *ids.columns, bounded_text(text, max_bytes).alias("text"))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    max_bytes: int) -> list[tuple[bytes, int]]:
    """At most ``rows`` labelled texts outside the held-out quarter, in a repeatable order.

    Of texts over ``max_bytes`` pieces from all over them are taken, which bounds what the driver
    receives to ``rows * max_bytes``.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("__label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = sample_of(docs, known, max_bytes).collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    return [(bytes(r["text"]), r["__label"]) for r in found]
