"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once.  The hash's top bits choose one of ``BINS`` bins, and a
bin keeps its smallest hash.  An empty bin borrows from another one, tried in an order of its own
(optimal densification, Shrivastava 2017), so short texts fill all bins too.  Only the lowest
``KEPT_BITS`` bits of each bin are stored; the share of equal bins is corrected for those that are
equal by chance, which estimates the Jaccard similarity of the two sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.llm.texts import groups_of_bytes, mix, text_bytes, word_hashes, words_in
from lexicor.sources.tables import read_table

SHINGLE_WORDS = 5
BINS = 256
KEPT_BITS = 2
BYTES_AT_ONCE = 1 << 21

_EMPTY = np.uint64((1 << 64) - 1)
_NUMBERS = mix(np.arange(1, BINS + 1, dtype=np.uint64))
_ORDER = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def fingerprints(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` small numbers for each text; texts without words get zeros."""
    out = np.zeros((len(at) - 1, BINS), np.uint8)
    for first, last in groups_of_bytes(at, BYTES_AT_ONCE):
        text, starts, stops, edges = words_in(flat, at[first:last + 1])
        hashes, n = word_hashes(text, starts, stops), np.diff(edges)
        shingles = np.maximum(np.minimum(n, 1), n - SHINGLE_WORDS + 1)
        owner = np.repeat(np.arange(last - first), shingles)
        at_word = np.arange(len(owner)) + np.repeat(edges[:-1] - np.cumsum(shingles) + shingles, shingles)
        value = np.zeros(len(owner), np.uint64)
        stop = edges[1:][owner]
        for k in range(SHINGLE_WORDS):      # a text of fewer words is one shingle
            inside = at_word + k < stop
            value[inside] = mix(value[inside] ^ hashes[at_word[inside] + k])
        bins = np.full((last - first) * BINS, _EMPTY)
        np.minimum.at(bins, owner * BINS + (value >> np.uint64(56)).astype(np.int64), value)
        bins = bins.reshape(-1, BINS)
        some = np.flatnonzero(n)
        # a bin's number is mixed in, so that bins that borrow the same value store different bits
        out[first + some] = mix(_fill(bins[some]) ^ _NUMBERS) & np.uint64((1 << KEPT_BITS) - 1)
    return out


def _fill(bins: np.ndarray) -> np.ndarray:
    """Give each empty bin the value of the first filled bin in its own order of all bins."""
    filled = bins != _EMPTY
    text, place = np.nonzero(~filled)
    result = bins.copy()
    for k in range(BINS):
        if not len(text):
            break
        other = _ORDER[place, k]
        found = filled[text, other]
        result[text[found], place[found]] = bins[text[found], other[found]]
        text, place = text[~found], place[~found]
    return result


def as_text(codes: np.ndarray) -> list[str]:
    """Fingerprints packed to ``KEPT_BITS`` for each bin, in hexadecimal."""
    bits = (codes[:, :, None] >> np.arange(KEPT_BITS, dtype=np.uint8)) & 1
    packed = np.packbits(bits.reshape(len(codes), -1), axis=1)
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row."""
    chance = 1 / (1 << KEPT_BITS)
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)


def _edited(texts: list[np.ndarray]) -> tuple[list[int], list[bytes]]:
    """Characters of each text but the last, and the text with its last quarter replaced by as many
    characters from the start of the text after it."""
    places = [np.flatnonzero((t & 0xC0) != 0x80) for t in texts]
    counts, changed = [], []
    for text, at, after, after_at in zip(texts, places, texts[1:], places[1:]):
        quarter = len(at) // 4
        kept = text[:at[len(at) - quarter]] if quarter else text
        head = after[:after_at[quarter]] if quarter < len(after_at) else after
        counts.append(len(at))
        changed.append(kept.tobytes() + head.tobytes())
    return counts, changed


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``doc_id, text, only_next`` in order; each row is compared with the one after it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        flat, at = text_bytes(table.column("text"))
        ids, only_next = table.column("doc_id").combine_chunks(), table.column("only_next").to_numpy()
        for first, last in groups_of_bytes(at[:-1], BYTES_AT_ONCE):
            texts = [flat[at[i]:at[i + 1]] for i in range(first, last + 1)]
            counts, changed = _edited(texts)
            own = fingerprints(flat, at[first:last + 2])
            edited = fingerprints(np.frombuffer(b"".join(changed), np.uint8),
                                  np.concatenate(([0], np.cumsum([len(t) for t in changed]))))
            out = pa.record_batch([
                ids[first:last], pa.array(counts, pa.int64()),
                pa.array([sha256(t).hexdigest() for t in changed]),
                pa.array(as_text(own[:-1])), pa.array(as_text(edited)),
                pa.array(likeness(own[:-1], edited)), pa.array(likeness(own[:-1], own[1:]))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       "near_edited", "near_next"])
            yield out.filter(pa.array(~only_next[first:last]))
        held = table.slice(len(table) - 1).combine_chunks().to_batches()[0]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and the next document by ``doc_id``.

    The edit replaces the last quarter of a text's characters by the start of the next document
    (after the last one comes the first).  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  A null text counts as empty, and rows without an
    id come first.

    Documents are dealt into ranges of ids, and each range also gets the first document of the next
    one.  The driver sees one id for each range.
    """
    spark = docs.sparkSession
    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("order")
    ids = docs.select(order)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(ids.approxQuantile("order", [k / ranges for k in range(1, ranges)], 0.1 / ranges))) or [0.0]
    deal = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="order", outputCol="range")
    firsts = sorted((r["range"], r["first"]) for r in deal.transform(ids).groupBy("range").agg(
        F.min("order").alias("first")).collect())
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    extra = F.broadcast(spark.createDataFrame(before, "order long, range_before double"))
    places = F.array(F.struct("range", F.lit(False).alias("only_next")),
                     F.struct(F.col("range_before").alias("range"), F.lit(True).alias("only_next")))
    dealt = (deal.transform(docs.select("doc_id", "text", order)).join(extra, "order", "left")
             .withColumn("place", F.explode(F.when(F.col("range_before").isNull(), F.slice(places, 1, 1))
                                            .otherwise(places)))
             .select("doc_id", "text", "order", "place.*"))
    return (dealt.repartition(ranges, "range").sortWithinPartitions("range", "only_next", "order")
            .select("doc_id", "text", "only_next").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``compare_with_edits`` for the whole documents table."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
