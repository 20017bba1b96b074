"""Top-k and rank operators that stay distributed for very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicor.session import broadcast_if_small


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans a partial group limit before the shuffle, so no task holds
    more than k rows per group from each input partition.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, group_cols: list[str], count_col: str,
                     rank_col: str = "rank") -> DataFrame:
    """Add 1 + the number of rows of the group with a larger ``count_col``.

    Rather than a window over a whole group, the ranks come from the
    histogram of counts, which has one row per distinct count in a group
    and is joined back (broadcast after a size check, else by shuffle).
    """
    hist = df.groupBy(*group_cols, count_col).agg(F.count(F.lit(1)).alias("_same"))
    above = Window.partitionBy(*group_cols).orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(*group_cols, count_col,
                        (F.coalesce(F.sum("_same").over(above), F.lit(0)) + 1).alias(rank_col))
    return df.join(broadcast_if_small(ranks), [*group_cols, count_col])
