"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each estimate is one aggregation whose buffer has a fixed size, so partial
aggregation merges sketches instead of raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Items each heavy-hitter sketch tracks; the count error stays below about
# 3.5 / capacity of the stream's weight.
HEAVY_HITTER_CAPACITY = 100_000
# Items that each of the sketches behind frequent_items tracks, and into how many groups
# the sketches of all tasks are merged before each group of values is merged in one task.
FREQUENT_ITEMS_CAPACITY = 20_000
MERGED_TOGETHER = 64
# Accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ estimate of the number of distinct values."""
    return F.approx_count_distinct(col, rsd)


def heavy_hitters(df: DataFrame, group_cols: list[str], item: str, k: int,
                  capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """``*group_cols, item, count_estimate``: the k heaviest items per group.

    Uses the frequent-items sketch behind ``approx_top_k``.
    """
    sketch = F.expr(f"approx_top_k({item}, {k}, {capacity})").alias("_top")
    return (df.groupBy(*group_cols).agg(sketch)
            .select(*group_cols, F.explode("_top").alias("_e"))
            .select(*group_cols, F.col("_e.item").alias(item),
                    F.col("_e.count").cast("double").alias("count_estimate")))


def frequent_items(df: DataFrame, item: str, least: int, rows: int,
                   capacity: int = FREQUENT_ITEMS_CAPACITY) -> DataFrame:
    """``item``: every value that occurs at least ``least`` times in the ``rows`` rows, and some more.

    One sketch for all values would have to grow with the data to keep that promise.  Values are dealt by
    hash to as many sketches of a fixed capacity as it takes for the count error of each to stay below
    half of ``least``.  Sketches are merged in two stages, so no task reads one from every input task.
    """
    capacity = max(capacity, 16)
    groups = max(1, -(-7 * rows // max(1, capacity * least)))
    bucket = F.pmod(F.xxhash64(item), F.lit(groups)).alias("_bucket")
    some = (df.groupBy(bucket, (F.spark_partition_id() % MERGED_TOGETHER).alias("_some"))
            .agg(F.expr(f"approx_top_k_accumulate({item}, {capacity})").alias("_sketch")))
    merged = some.groupBy("_bucket").agg(F.expr(f"approx_top_k_combine(_sketch, {capacity})").alias("_sketch"))
    found = merged.select(F.explode(F.expr(f"approx_top_k_estimate(_sketch, {capacity})")).alias("_e"))
    return found.filter(F.col("_e.count") * 2 >= least).select(F.col("_e.item").alias(item))


def quantile_estimates(col: Column, quantiles: list[float],
                       accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values of ``col`` at the given ranks, from a Greenwald-Khanna summary."""
    return F.percentile_approx(col, quantiles, accuracy)
