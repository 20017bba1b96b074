"""Sorted vocabularies: every term numbered densely from 0 in code-point order.

A global ``row_number`` over the whole vocabulary would run in one task.
Instead the terms are range-partitioned and sorted within partitions, the
layout is checkpointed (range bounds are sampled and could move if the plan
ran twice), and each term's index is its partition's offset plus its place
inside the partition.  Only one count per partition reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexicor.session import reliable_checkpoint

# monotonically_increasing_id() keeps the partition id in the upper 31 bits
# and the row's place within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def number_in_order(df: DataFrame, key: str, index_col: str = "term_index",
                    partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row in ``key`` order.

    ``key`` must be unique.  ``partitions`` sets the width of the range
    partitioning (default: ``spark.sql.shuffle.partitions``).
    """
    spark = df.sparkSession
    width = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(
        df.repartitionByRange(width, key)
        .sortWithinPartitions(key)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    part = F.shiftrightunsigned(F.col("_row_id"), _ROW_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the offsets table is bounded by ``width``.
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(index_col, F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_ROW_MASK)))
        .drop("_part", "_offset", "_row_id")
    )


def build_vocabulary(terms: DataFrame, partitions: int | None = None) -> DataFrame:
    """``term, term_index`` (bigint) for the distinct terms of ``terms``."""
    return number_in_order(terms.select("term").distinct(), "term", partitions=partitions)


def term_statistics(idf: DataFrame, partitions: int | None = None) -> DataFrame:
    """``term, df, idf, term_index``: the IDF table numbered in term order."""
    return number_in_order(idf, "term", partitions=partitions)


def prune(df: DataFrame, n_docs, min_df: int = 2, max_share: float = 0.5) -> DataFrame:
    """Terms with ``min_df <= df <= max_share * N`` from a ``term, df`` table."""
    return df.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_share) * n_docs))


def grow(saved: DataFrame, terms: DataFrame, partitions: int | None = None) -> DataFrame:
    """``term_index, term, added``: a saved vocabulary and, after it, the terms that it lacks.

    Saved terms keep their index, so vectors and topics made with them still decode.  New ones follow
    the largest saved index without gaps, in code-point order.
    """
    start = saved.agg(F.coalesce(F.max("term_index") + 1, F.lit(0))).scalar()
    new = build_vocabulary(terms.join(saved.select("term"), "term", "left_anti"), partitions)
    return (saved.select(F.col("term_index").cast("bigint"), "term", F.lit(False).alias("added"))
            .union(new.select((F.col("term_index") + start).cast("bigint"), "term", F.lit(True))))
