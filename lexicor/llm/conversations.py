"""Chat logs to training text: keep the longest state of each conversation, then render it.

Chat services often log the whole conversation again after each turn, so most logged conversations
are the beginning of a longer one.  A rolling hash over the turns describes every beginning of every
conversation.  One whose full hash is also a proper beginning of another is dropped by an anti-join,
as are repeats of the same conversation; what stays is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def said_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, a, b``: each different turn, with two 64-bit hashes of what was said by whom.

    Rows that repeat a turn exactly count once, and rows without a ``conv_id`` belong to no conversation.
    """
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b")).distinct()


def turn_prefixes(said: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, n_turns``: hashes of each conversation's first ``place`` turns.

    Turns come in order of ``turn``, nulls last, then of their hash.  A turn is hashed with its place, and
    turns are combined by exclusive or, so the running value depends on their order.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = said.select("conv_id", "a", "b", F.row_number().over(order).alias("place"),
                         F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "place", "n_turns",
                         *[F.bit_xor(F.xxhash64("place", h)).over(so_far).alias(h) for h in "ab"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies`` of conversations that are not the beginning of a longer one.

    Of equal conversations the one with the smallest id stays, and ``copies`` counts them all.  Only
    hashes of the turns are shuffled.
    """
    prefixes = reliable_checkpoint(turn_prefixes(said_turns(turns)))
    whole = prefixes.filter("place = n_turns").groupBy("a", "b", "n_turns").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    inner = prefixes.filter("place < n_turns").select("a", "b", F.col("place").alias("n_turns")).distinct()
    return whole.join(inner, ["a", "b", "n_turns"], "left_anti").select("conv_id", "n_turns", "copies")


def _harmless(said: Column) -> Column:
    """What was said, with a space in each ``<|``, so that it holds no marker of the format."""
    return F.replace(said, F.lit("<|"), F.lit("< |"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies, text``: maximal conversations as chat text, one block per turn.

    Turns come in the order of ``turn_prefixes``.  A null role is ``user`` and a null text is empty.
    Neither a role nor a text can end its turn or start another: every ``<|`` in them becomes ``< |``, and
    white space in a role one space.
    """
    kept = reliable_checkpoint(maximal_conversations(turns))
    said = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", F.xxhash64(F.lit(1), *said).alias("a"),
                    F.xxhash64(F.lit(2), *said).alias("b"), "role", "text")
    texts = (turns.join(broadcast_if_small(kept.select("conv_id")), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
             .select("conv_id", F.array_join(F.transform("turns", _block), "").alias("text")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "copies", "text")


def _block(turn: Column) -> Column:
    role = F.regexp_replace(F.coalesce(turn["role"], F.lit("user")), r"\s+", " ")
    return F.concat(F.lit(TURN_START), _harmless(role), F.lit("\n"),
                    _harmless(F.coalesce(turn["text"], F.lit(""))), F.lit(TURN_END + "\n"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``render_conversations`` for the whole conversations table."""
    return render_conversations(read_table(spark, tables_dir, "conversations"))
