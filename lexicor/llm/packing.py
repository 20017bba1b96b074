"""Packing documents into fixed-length training sequences with little waste.

Only the lengths decide where a piece goes, and there are at most ``capacity`` different ones.  So
the plan is made from a histogram: how many pieces of each length there are.  Pieces longer than a
third of a sequence come at most two to a sequence and are matched greedily, the longest with the
longest that still fits.  Shorter pieces, longest first, go where they leave the least room.  Each
step of the plan places a run of equal pieces, and every piece finds its place by its number
among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lexicor.llm.texts import small_batches
from lexicor.llm.tokens import encode_documents
from lexicor.session import reliable_checkpoint
from lexicor.sources.tables import read_table

CAPACITY = 4096
PIECE = "doc_id long, piece int, start long, length long, ids binary, shard int, nth long"


class PackingPlan:
    """Runs of equal pieces: ``(length, first number) -> sequence, pieces in each, offset``."""

    def __init__(self, lengths: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self._used: Counter = Counter()
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)   # room: (first, count)
        self._rooms: list[int] = []
        self._match_large({n: c for n, c in lengths.items() if 3 * n > capacity and c})
        for length in sorted((n for n, c in lengths.items() if 3 * n <= capacity and c), reverse=True):
            self._best_fit(length, lengths[length])

    def _open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _leave(self, room: int, first: int, count: int) -> None:
        if room and count:
            if room not in self._gaps:
                insort(self._rooms, room)
            self._gaps[room].append((first, count))

    def _place(self, length: int, count: int, first: int, each: int, offset: int) -> None:
        self.runs.append((length, self._used[length], first, each, offset))
        self._used[length] += count

    def _match_large(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            long = lengths[-1]
            at = bisect_left(lengths, self.capacity - long + 1) - 1
            if at < 0:
                count, room = left[long], self.capacity - long
                first = self._open(count)
                self._place(long, count, first, 1, 0)
                left[long] = 0
            else:
                if lengths[at] == long and left[long] == 1 and at:
                    at -= 1      # the last piece of a length goes with the next shorter one
                other = lengths[at]
                if other == long:
                    count = left[long] // 2 or 1
                    pair = 2 if left[long] > 1 else 1
                    first = self._open(count)
                    self._place(long, count * pair, first, pair, 0)
                    left[long] -= count * pair
                    room = self.capacity - pair * long
                else:
                    count = min(left[long], left[other])
                    first = self._open(count)
                    self._place(long, count, first, 1, 0)
                    self._place(other, count, first, 1, long)
                    left[long] -= count
                    left[other] -= count
                    room = self.capacity - long - other
                    if not left[other]:
                        lengths.pop(at)
            self._leave(room, first, count)
            if not left[long]:
                lengths.pop()

    def _best_fit(self, length: int, left: int) -> None:
        while left:
            at = bisect_left(self._rooms, length)
            if at == len(self._rooms):
                each = self.capacity // length
                self._leave(self.capacity, self._open(-(-left // each)), -(-left // each))
                continue
            room = self._rooms[at]
            first, count = self._gaps[room].pop()
            if not self._gaps[room]:
                del self._gaps[room], self._rooms[at]
            each = room // length
            filled = min(count, left // each)
            if filled:
                self._place(length, filled * each, first, each, self.capacity - room)
                self._leave(room - each * length, first, filled)
                left -= filled * each
            if filled < count:
                rest = first + filled
                if left:
                    self._place(length, left, rest, left, self.capacity - room)
                    self._leave(room - left * length, rest, 1)
                    left, rest = 0, rest + 1
                self._leave(room, rest, first + count - rest)

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        keys = runs[:, 0] << 48 | runs[:, 1]
        run = runs[np.searchsorted(keys, length << 48 | number, "right") - 1]
        within = number - run[:, 1]
        return run[:, 2] + within // run[:, 3], run[:, 4] + within % run[:, 3] * length


def _pieces(tokenizer: str | None, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in small_batches(batches, 1):
            ids, at = encode_documents(batch.column(1), tokenizer)
            n = np.diff(at)
            pieces = -(-n // capacity)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, n[row] - start)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            nth = np.empty_like(length)
            nth[order] = np.arange(len(row)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(length, minlength=capacity + 1)
            first = at[row] + start
            offsets = np.append(first, first[-1] + length[-1]).astype(np.int64) * 4
            yield pa.record_batch([
                batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length),
                # pieces follow one another in the ids, so the ids' bytes serve as they are
                pa.Array.from_buffers(pa.large_binary(), len(row), [
                    None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary()),
                pa.array(np.full(len(row), shard, np.int32)), pa.array(nth)],
                names=["doc_id", "piece", "start", "length", "ids", "shard", "nth"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids, shard, nth``: documents as pieces of token ids.

    Only documents over ``capacity`` ids (with the end id) are cut.  ``ids`` are little-endian
    unsigned 32-bit integers; ``shard, nth`` number the pieces of each length within a task.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, capacity), PIECE)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id, offset`` in place of ``shard, nth``.

    The pieces are written to the checkpoint folder first, so their numbers stay as they are.
    What the driver receives is the count of each length, at most ``capacity`` numbers.
    """
    pieces = reliable_checkpoint(pieces)
    counts = pieces.groupBy("length", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(histogram, capacity)

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = plan.place(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays(map(pa.array, found), ["sequence_id", "offset"])

    numbered = pieces.join(offsets, ["length", "shard"]).withColumn(
        "__place", place("length", F.col("nth") + F.col("base")))
    return numbered.select(*[c for c in pieces.columns if c not in ("shard", "nth")], "__place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids``: the packed sequences, each at most ``capacity`` ids long."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: where each piece goes.

    Null texts are empty documents of one id; repeated rows are packed each for itself.
    """
    pieces = token_pieces(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "shard", "nth")
    return pack(pieces)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pack_documents`` for the whole documents table."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
