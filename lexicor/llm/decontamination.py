"""Finds documents that hold passages of benchmark items, also where single words were replaced.

Spaced seeds: a mask looks at five of up to eight words and ignores the others.  The words seen through
each mask are hashed at every place of every text, and hashes of documents are joined with those of
the benchmark.  The masks are chosen so that every passage that counts as found agrees under one of
them somewhere, whichever words were replaced.  Each hit lines an item up with a document; the words
around it are then compared one by one, and the item counts as found where ``ENOUGH`` of ``WINDOW`` words
in a row agree.  Items under ``SPAN`` words are found where all their words follow each other.

Everything is DataFrame functions.  The corpus is read once for hits, and only documents with a hit
are looked at again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table

MASKS = ("11111", "111011", "11010011")
SPAN = 8
WINDOW = 15
ENOUGH = 12
LEAST_DROPPED = 5              # words of the shortest item whose documents are dropped
SEGMENT = 4096                 # words that are expanded together
BROADCAST_ROWS = 500_000       # at most some 20 MB of numbers


def word_numbers(text: Column) -> Column:
    """Hashes of a text's lower-case words; anything but letters and digits separates words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """``key, place, mask, seed``: every mask's hash at every place of ``numbers`` where it fits."""
    n = F.size("numbers")
    segments = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)), F.lit(SEGMENT)),
                           lambda at: F.struct(at.alias("at"), F.slice(
                               "numbers", at + 1, SEGMENT + SPAN - 1).alias("part")))
    parts = texts.filter(n > 0).select(key, n.alias("n"), F.explode(segments).alias("s")).select(key, "n", "s.at", "s.part")
    # words after the end are null
    columns = [F.slice("part", k + 1, SEGMENT).alias(f"w{k}") for k in range(SPAN)]
    places = parts.select(key, "n", "at", F.posexplode(F.arrays_zip(*columns)).alias("pos", "w")).select(
        key, "n", (F.col("at") + F.col("pos")).alias("place"), "w")
    hashes = [F.when(F.col("place") + len(mask) <= F.col("n"), F.xxhash64(
        F.lit(mask), *[F.col(f"w.w{k}") for k in range(len(mask)) if mask[k] == "1"])) for mask in masks]
    return places.select(key, "n", "place", F.posexplode(F.array(*hashes)).alias("mask", "seed")).filter("seed is not null")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, item_words, agreeing``: benchmark items found in documents.

    ``first_word`` is where the item's first word lies or would lie in the document (from 0), and
    ``agreeing`` how many of its ``item_words`` are the same there.  Items under ``WINDOW`` words must agree
    in the same share of their words, and items under ``SPAN`` words in all of them.  Null texts are empty,
    repeated rows count once, and rows without an id are not searched, as nothing could name them.
    """
    items = reliable_checkpoint(benchmark.filter("item_id is not null").select(
        "item_id", word_numbers(F.col("text")).alias("numbers")).distinct())
    short = [r[0] for r in items.select(F.size("numbers").alias("n")).filter(f"n between 1 and {SPAN - 1}")
             .distinct().orderBy("n").collect()]
    # a short item is only seen whole, through a mask of its own length
    masks = [*MASKS, *["1" * n for n in short]]
    own = F.coalesce(*[F.when(F.col("n") == n, F.col("mask") == len(MASKS) + k) for k, n in enumerate(short)],
                     F.col("mask") < len(MASKS))
    known = seeds(items, "item_id", masks).filter(own).select(
        "item_id", F.col("place").alias("item_place"), "seed", (F.col("n") < SPAN).alias("short")).distinct()
    texts = docs.filter("doc_id is not null").select("doc_id", word_numbers(F.col("text")).alias("numbers"))
    first = F.col("place") - F.col("item_place")
    # of a short item, which may occur very often, the first place is enough
    hits = reliable_checkpoint(
        seeds(texts, "doc_id", masks).select("doc_id", "place", "seed").join(broadcast_if_small(known, BROADCAST_ROWS), "seed")
        .groupBy("doc_id", "item_id", F.when(~F.col("short"), first).alias("_long")).agg(F.min(first).alias("first_word"))
        .drop("_long"))

    near = hits.join(broadcast_if_small(items, BROADCAST_ROWS // 50), "item_id").withColumnRenamed(
        "numbers", "item")
    named = docs.join(broadcast_if_small(hits.select("doc_id").distinct(), BROADCAST_ROWS),
                      "doc_id", "left_semi").select("doc_id", "text").distinct()
    # words of the document before its start or after its end are missing, and never agree
    begin = F.greatest(F.col("first_word"), F.lit(0))
    skipped = begin - F.col("first_word")
    lined_up = named.select("doc_id", word_numbers(F.col("text")).alias("numbers")).join(near, "doc_id").select(
        "doc_id", "item_id", "first_word", F.size("item").alias("item_words"),
        F.zip_with(F.slice("numbers", begin + 1, F.size("item") - skipped),
                   F.slice("item", skipped + 1, F.size("item")),
                   lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0))).alias("same"))
    window = F.least(F.col("item_words"), F.lit(WINDOW))
    passage = F.exists(F.sequence(F.lit(1), F.greatest(F.size("same") - window + 1, F.lit(1))), lambda at: F.size(
        F.filter(F.slice("same", at, window), lambda x: x == 1)) * WINDOW >= window * ENOUGH)
    best = F.max(F.struct(F.size(F.filter("same", lambda x: x == 1)).alias("agreeing"),
                          (-F.col("first_word")).alias("back"), "item_words"))
    return lined_up.filter(passage).groupBy("doc_id", "item_id").agg(best.alias("b")).select(
        "doc_id", "item_id", (-F.col("b.back")).alias("first_word"), "b.item_words", "b.agreeing")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_DROPPED) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``least_words`` words or more.

    An item of a word or two, such as an answer, is part of many texts that have nothing to do with it.
    """
    leaked = reliable_checkpoint(leaked_items(docs, benchmark).filter(F.col("item_words") >= least_words)
                                 .select("doc_id").distinct())
    return docs.join(broadcast_if_small(leaked, BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``leaked_items`` for the whole documents table."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
