"""Near-copies by SimHash: fingerprints, linked by BK-trees within a few differing bits.

A text's fingerprint has 64 bits; a bit is set if more than half of the hashes of the text's word
shingles set it, so similar texts get fingerprints that differ in few bits.

Linking all pairs within ``radius`` bits needs no comparison of all pairs.  The bits are split into
``radius + 2`` blocks.  Two fingerprints within the radius agree on at least two whole blocks, so
each distinct fingerprint goes to one shard for every pair of blocks, named by the bits there.  A
task keeps a shard's fingerprints in a BK-tree: a child hangs on its parent by an edge numbered
with their distance, and a search follows only edges within the radius of its own distance.

The trees stay in the tasks that hold their shards, because the fingerprints of a corpus have no
size bound that would allow broadcasting them.  A shard with more than ``TREE_NODES`` fingerprints
is not searched: two fingerprints are within two bits exactly if some value is within one bit of
both, so its members are grouped by those values (at most 65 members each) instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from lexicor.operators.components import connected_components
from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TREE_NODES = 4096
HASHES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 21
BROADCAST_IDS = 1_000_000     # some 30 MB

_PLACES = (np.arange(8) * 256).astype(np.int64)
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: lower-case A-Z, split at ASCII white space, shingles of ``words``.

    Repeated shingles count each time.  A shorter text is one shingle; one without words gives 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    counts = np.zeros((8, 256), np.int64)
    n = len(found) - words + 1
    for at in range(0, n, HASHES_AT_ONCE):
        upto = min(n, at + HASHES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:upto].tolist(), ends[at + words - 1:upto + words - 1].tolist())],
                          "<u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + _PLACES
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ _BITS).ravel() * 2 > n
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprint(words: int = SHINGLE_WORDS):
    """A column function: text column to its fingerprint as a signed 64-bit number (nulls: empty)."""
    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words)
                  for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return of


class BKTrees:
    """One BK-tree for each shard, all built and searched together, level by level."""

    def __init__(self, values: np.ndarray, shards: np.ndarray):
        """``values`` are unsigned; ``shards`` numbers each value's shard in ascending order."""
        self.values = values
        n = len(values)
        self.roots = np.flatnonzero(np.append(True, shards[1:] != shards[:-1]))[shards]
        edge_keys, children = [], []
        placed = np.zeros(n, np.bool_)
        placed[self.roots] = True
        waiting = np.flatnonzero(~placed)
        parent = self.roots[waiting]
        while len(waiting):
            key = parent * 65 + np.bitwise_count(values[waiting] ^ values[parent])
            keys, first, group = np.unique(key, return_index=True, return_inverse=True)
            child = waiting[first]
            edge_keys.append(keys)
            children.append(child)
            placed[child] = True
            stays = ~placed[waiting]
            parent, waiting = child[group][stays], waiting[stays]
        keys = np.concatenate(edge_keys) if edge_keys else np.zeros(0, np.int64)
        order = np.argsort(keys)
        self.edges = keys[order]
        self.children = (np.concatenate(children) if children else np.zeros(0, np.int64))[order]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, other) of positions whose values differ in at most ``radius`` bits."""
        node = self.roots[queries]
        found = []
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (queries != node)
            found.append((queries[near], node[near]))
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            queries, node = np.repeat(queries, n), self.children[at]
        return tuple(map(np.concatenate, zip(*found)))


def _smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest one that the links lead to."""
    label = np.arange(n)
    while len(left):
        before = label.copy()
        np.minimum.at(label, left, label[right])
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def _shard_links(values: np.ndarray, shards: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the smallest value it is connected to inside its shard."""
    trees = BKTrees(values, shards)
    size = np.bincount(shards)[shards]
    chunk = np.cumsum(size) // PAIRS_AT_ONCE
    left, right = [], []
    for queries in np.split(np.arange(len(values)), np.flatnonzero(np.diff(chunk)) + 1):
        a, b = trees.within(queries, radius)
        left.append(a)
        right.append(b)
    label = _smallest_reachable(len(values), np.concatenate(left), np.concatenate(right))
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def _search_shards(radius: int, tree_nodes: int):
    """Rows ``shard, value`` ordered by shard to links ``a, b``; ``b`` is null in large shards."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def as_batch(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        signed = pa.array(a.view(np.int64))
        return pa.record_batch([signed, pa.nulls(len(a), pa.int64()) if b is None
                                else pa.array(b.view(np.int64))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        large = None          # the shard whose first fingerprints have gone out already
        for batch in chain(batches, [None]):
            if batch is not None:
                shards = np.append(shards, batch.column(0).to_numpy())
                values = np.append(values, batch.column(1).to_numpy().view(np.uint64))
            if not len(shards):
                continue
            names, first, number, size = np.unique(shards, return_index=True, return_inverse=True,
                                                   return_counts=True)
            over = (size > tree_nodes) | (names == large)
            last = len(names) - 1
            whole = np.ones(len(names), np.bool_)
            if batch is not None:
                whole[last] = over[last]      # an unfinished shard waits, unless it is large
                large = names[last] if over[last] else None
            out = over[number]
            if out.any():
                yield as_batch(values[out], None)
            search = (whole & ~over & (size > 1))[number]
            if search.any():
                dense = np.unique(number[search], return_inverse=True)[1]
                a, b = _shard_links(values[search], dense, radius)
                if len(a):
                    yield as_batch(a, b)
            rest = ~whole[number]
            shards, values = shards[rest], values[rest]
    return run


def fingerprint_links(values: DataFrame, radius: int = RADIUS, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (column ``value``) within ``radius`` bits.

    Not every close pair is listed, but any two are connected through the links.  ``radius`` is
    at most 2, the distance that large shards are grouped for.
    """
    if not 0 <= radius <= 2:
        raise ValueError("fingerprints are linked within 0, 1 or 2 bits")
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(b)) - (1 << int(a))) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shard = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("value").bitwiseAND(F.lit(m)))
                                for k, m in enumerate(signed)]))
    found = reliable_checkpoint(
        values.select(shard.alias("shard"), "value").repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(_search_shards(radius, tree_nodes), "a long, b long"))
    steps = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)])
    members = (found.filter("b is null").select("a").distinct()
               .select("a", F.explode(steps).alias("step"))
               .groupBy(F.col("a").bitwiseXOR(F.col("step")).alias("middle"))
               .agg(F.collect_list("a").alias("near"))      # at most 65 values differ in one bit
               .filter(F.size("near") > 1))
    # with a radius under 2, only members that close to the smallest one may be linked directly
    grouped = members.select(F.explode("near").alias("a"), F.col("near"))
    close = F.filter("near", lambda x: (x < F.col("a")) & (F.bit_count(x.bitwiseXOR(F.col("a"))) <= radius))
    return found.filter("b is not null").union(
        grouped.select("a", F.array_min(close).alias("b")).filter("b is not null")
        if radius == 2 else grouped.select("a", F.explode(close).alias("b")))


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, value, component_id``: each document's fingerprint and the group it belongs to.

    Groups follow links of at most ``radius`` differing bits; ``component_id`` is the smallest
    ``doc_id`` in the group.  Repeated rows stay repeated.  A null text counts as empty, and rows
    without an id get the group of their fingerprint but never name it.
    """
    marked = reliable_checkpoint(docs.select("doc_id", fingerprint(words)("text").alias("value")))
    values = marked.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(values.select("value"), radius), "a", "b")
    grouped = values.join(linked, values.value == linked.node, "left").select(
        "value", "first_id", F.coalesce("component", "value").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(names, "component").select("value", "component_id"), "value").select(
        "doc_id", "value", "component_id")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near-copies: the one with the smallest id.

    Rows without an id all stay.  Where texts share an id, each is judged by itself, and of rows that
    repeat both one stays.  The texts stay where they are: only the ids to drop are joined with them.
    """
    groups = reliable_checkpoint(near_copy_groups(docs, words, radius).filter("doc_id is not null"))
    ids = reliable_checkpoint(groups.groupBy("doc_id").agg(
        F.count("*").alias("__rows"), F.min("component_id").alias("__first")).filter("__rows > 1 or __first != doc_id"))
    rest = docs.join(broadcast_if_small(ids.select("doc_id"), BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
    repeated = ids.filter("__rows > 1").select("doc_id")
    if repeated.isEmpty():
        return rest
    first = (groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.min("value").alias("__value"))
             .join(repeated, "doc_id"))
    marked = docs.withColumn("__value", fingerprint(words)("text")).join(repeated, "doc_id", "left_semi")
    return rest.union(marked.join(first, ["doc_id", "__value"], "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document; the fingerprint in hexadecimal."""
    return near_copy_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
