"""Tokenising documents and removing each language's stop words.

Documents are ``doc_id, lang, text`` rows.  Tokens keep their order, their
repeats and attached punctuation.  Stop words are matched exactly against
the list of the document's own language; languages without a list keep
every token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.functions.text import counted, tokens
from lexicor.session import broadcast_if_small


def tokenized(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, tokens``: every token of each document, in order.

    Columns named in ``carry`` are passed through.
    """
    return docs.select("doc_id", "lang", *carry, tokens(F.col("text")).alias("tokens"))


def token_occurrences(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, pos, term``: one row per token, ``pos`` counted from 0."""
    return tokenized(docs, carry).select(
        "doc_id", "lang", *carry, F.posexplode("tokens").alias("pos", "term"))


def _stop_pairs(stopwords: DataFrame) -> DataFrame:
    return broadcast_if_small(stopwords.select("lang", "term").distinct())


def drop_stopwords(occurrences: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rows of ``occurrences`` whose ``(lang, term)`` is not a stop word.

    The stop-word table is broadcast after a size check, so the anti-join
    keeps the occurrences where they are, partitioned by document.
    """
    return occurrences.join(_stop_pairs(stopwords), ["lang", "term"], "left_anti")


def kept_tokens(docs: DataFrame, stopwords: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, pos, term`` for every token that is not a stop word."""
    return drop_stopwords(token_occurrences(docs, carry), stopwords).select(
        "doc_id", "lang", *carry, "pos", "term")


def term_counts(docs: DataFrame, stopwords: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, term, tf``: how often each document holds each of its kept terms.

    ``docs`` has one row for each document.  Its terms are counted where the text is, without a shuffle.
    """
    counts = tokenized(docs, carry).select(
        "doc_id", "lang", *carry, F.inline(counted(F.col("tokens"))).alias("term", "tf"))
    return drop_stopwords(counts, stopwords).select("doc_id", "lang", *carry, "term", "tf")


def flag_stopwords(docs: DataFrame, stopwords: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, lang, term, n, stop``: each document's terms with their counts, flagged when they are stop words.

    Documents without any token keep one row with a null term, counted 0 times, so
    per-document counts see them.
    """
    flags = _stop_pairs(stopwords).withColumn("stop", F.lit(True))
    return (
        tokenized(docs, carry)
        .select("doc_id", "lang", *carry, F.inline_outer(counted(F.col("tokens"))).alias("term", "n"))
        .join(flags, ["lang", "term"], "left")
        .select("doc_id", "lang", *carry, "term", F.coalesce("n", F.lit(0)).alias("n"),
                F.coalesce(F.col("stop"), F.lit(False)).alias("stop"))
    )


def preprocess(docs: DataFrame, stopwords: DataFrame) -> DataFrame:
    """``doc_id, lang, tokens``: kept tokens in text order, one row per document.

    Documents with no kept token get an empty array.  Each document meets its language's list as a
    whole, so its tokens stay together and in order.
    """
    lists = broadcast_if_small(stopwords.groupBy("lang").agg(F.collect_set("term").alias("_stop")))
    kept = F.filter("tokens", lambda t: ~F.array_contains("_stop", t))
    return tokenized(docs).join(lists, "lang", "left").select(
        "doc_id", "lang", F.when(F.col("_stop").isNull(), F.col("tokens")).otherwise(kept).alias("tokens"))
