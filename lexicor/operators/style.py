"""Who wrote it: authors compared by how often they use the commonest words (Burrows's Delta, 2002)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.operators.ranking import top_k
from lexicor.operators.tokens import token_occurrences
from lexicor.operators.weights import term_frequency
from lexicor.session import broadcast_if_small, reliable_checkpoint, reuse

BLOCK = 1000            # of 150 numbers each: 1.2 MB


def word_shares(docs: DataFrame, markers: int) -> DataFrame:
    """``doc_id, lang, author, shares``: what share of its tokens each marker of its language has.

    Markers are the language's most frequent tokens.  Documents without tokens are left out.
    """
    tf = reuse(term_frequency(token_occurrences(docs, carry=("author",)), carry=("lang", "author")))
    uses = tf.groupBy("lang", "term").agg(F.sum("tf").alias("uses"))
    common = top_k(uses, ["lang"], [F.desc("uses"), F.asc("term")], markers).select("lang", "term", "rank")
    counts = tf.join(broadcast_if_small(common), ["lang", "term"], "left").groupBy("doc_id", "lang", "author").agg(
        F.sum("tf").alias("size"),
        F.map_from_entries(F.collect_list(F.when(F.col("rank").isNotNull(), F.struct("rank", "tf")))).alias("of"))
    share = F.transform(F.sequence(F.lit(1), F.lit(markers)), lambda rank: F.coalesce(
        F.try_element_at("of", rank), F.lit(0)) / F.col("size"))
    shares = reliable_checkpoint(counts.select("doc_id", "lang", "author", share.alias("shares")))
    tf.unpersist()
    return shares


def standardised(shares: DataFrame) -> DataFrame:
    """``doc_id, lang, author, z``: how far each share lies from the language's mean, in deviations.

    Markers that have the same share in every document say nothing and are left out, and with them
    languages in which that is true of all.
    """
    spread = (shares.select("lang", F.posexplode("shares").alias("at", "share")).groupBy("lang", "at")
              .agg(F.avg("share").alias("mean"), F.stddev_pop("share").alias("deviation"),
                   F.min("share").alias("low"), F.max("share").alias("high"))
              .filter("low < high").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("at", "mean", "deviation"))).alias("spread")))
    z = F.transform("spread", lambda s: (F.get("shares", s["at"]) - s["mean"]) / s["deviation"])
    return shares.join(broadcast_if_small(spread), "lang").select("doc_id", "lang", "author", z.alias("z"))


def _nearest_profiles(books: pd.DataFrame, profiles: pd.DataFrame) -> pd.DataFrame:
    """For each book, the closest of some authors and, if it is among them, the distance to its own."""
    rows = []
    if len(books) and len(profiles):
        profiles = profiles.sort_values("other")
        totals, counts = np.stack(profiles["totals"]), profiles["books"].to_numpy()
        names = profiles["other"].tolist()
        place, means = {name: i for i, name in enumerate(names)}, totals / counts[:, None]
        for doc_id, author, z in zip(books["doc_id"], books["author"], books["z"]):
            delta, own = np.abs(means - z).mean(axis=1), place.get(author)
            if own is not None:
                delta[own] = np.abs((totals[own] - z) / (counts[own] - 1) - z).mean() if counts[own] > 1 else np.inf
            delta = delta.round(9)
            best = delta.argmin()
            if np.isfinite(delta[best]):
                rows.append((doc_id, delta[best], names[best],
                             None if own is None or np.isinf(delta[own]) else delta[own]))
    return pd.DataFrame(rows, columns=["doc_id", "delta", "other", "author_delta"])


def closest_authors(docs: DataFrame, markers: int = 150) -> DataFrame:
    """``doc_id, lang, author, nearest_author, nearest_delta, author_delta`` of ``doc_id, lang, author, text``.

    Each document is compared with every author of its language by the mean distance of their z scores.
    An author's profile is the mean of their documents, always without the one being judged, so an author
    of a single document has none for it.  Ties go to the first name in code-point order.  Null authors
    have no profile.

    Books and profiles meet in blocks of about ``BLOCK`` each, however many a language has, and a block
    passes on only the closest author of each book.
    """
    shares = word_shares(docs, markers)
    books = reliable_checkpoint(standardised(shares))
    profiles = reliable_checkpoint(
        books.filter(F.col("author").isNotNull()).select("lang", "author", F.posexplode("z").alias("at", "z"))
        .groupBy("lang", "author", "at").agg(F.sum("z").alias("total"), F.count(F.lit(1)).alias("books"))
        .groupBy("lang", F.col("author").alias("other"), "books")
        .agg(F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("totals")))

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    def dealt(rows: DataFrame, key: str, mine: str, theirs: str) -> DataFrame:
        """Each row in one block of its own side, for all blocks of the other side."""
        return rows.join(sizes, "lang").select(
            *[c for c in rows.columns if c != "lang"], F.col("lang").alias("language"),
            F.pmod(F.xxhash64(key), mine).alias(mine),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(theirs) - 1)).alias(theirs))

    sizes = broadcast_if_small(blocks(books, "of_books").join(blocks(profiles, "of_profiles"), "lang"))
    left = dealt(books, "doc_id", "of_books", "of_profiles").withColumnRenamed("of_profiles", "met")
    right = dealt(profiles, "other", "of_profiles", "of_books").withColumnRenamed("of_profiles", "met")
    keys = ["language", "of_books", "met"]
    nearest = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
               .applyInPandas(_nearest_profiles, "doc_id long, delta double, other string, author_delta double")
               .groupBy("doc_id").agg(F.min(F.struct("delta", "other")).alias("nearest"),
                                      F.max("author_delta").alias("author_delta")))
    return shares.select("doc_id", "lang", "author").join(nearest, "doc_id", "left").select(
        "doc_id", "lang", "author", F.col("nearest.other").alias("nearest_author"),
        F.col("nearest.delta").alias("nearest_delta"), "author_delta")
