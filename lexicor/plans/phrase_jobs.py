"""Two-word phrases that occur more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.functions.text import counted
from lexicor.operators.tokens import tokenized
from lexicor.plans import inputs
from lexicor.plans.inputs import DEFAULT_LIBRARY_ROOT
from lexicor.plans.sql_parts import current_corpus_cte
from lexicor.session import broadcast_if_small, reliable_checkpoint


def token_pairs(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, first, second, n``: each document's tokens with the next one, null after the last, and counts."""
    n = F.size("tokens")
    following = F.slice("tokens", F.lit(2), F.greatest(n - 1, F.lit(0)))
    return tokenized(docs).select("doc_id", "lang", F.inline(counted(
        F.arrays_zip(F.col("tokens").alias("first"), following.alias("second")))).alias("p", "n")).select(
        "doc_id", "lang", "p.first", "p.second", "n")


def key_phrases(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """``lang, first, second, occurrences, docs, lift`` of neighbouring kept tokens.

    ``lift`` compares a phrase's occurrences with those expected if its words fell at random among
    the language's kept tokens.  The texts are read once: counts of single words are sums over the
    pairs that they begin.
    """
    stop = broadcast_if_small(inputs.stop_terms(spark, tables_dir).select("lang", "term").distinct())
    pairs = token_pairs(inputs.corpus(spark, tables_dir)).join(
        stop.withColumnRenamed("term", "first"), ["lang", "first"], "left_anti")
    counts = reliable_checkpoint(
        pairs.groupBy("lang", "first", "second").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("docs")))
    words = counts.groupBy("lang", "first").agg(F.sum("occurrences").alias("uses"))
    totals = counts.groupBy("lang").agg(F.sum("occurrences").cast("double").alias("total"))
    phrases = counts.filter((F.col("occurrences") >= min_count) & F.col("second").isNotNull()).join(
        stop.withColumnRenamed("term", "second"), ["lang", "second"], "left_anti")
    return (phrases.join(words.withColumnRenamed("uses", "first_uses"), ["lang", "first"])
            .join(words.select("lang", F.col("first").alias("second"), F.col("uses").alias("second_uses")),
                  ["lang", "second"])
            .join(F.broadcast(totals), "lang")       # one row for each language folder
            .select("lang", "first", "second", "occurrences", "docs",
                    (F.col("occurrences") * F.col("total")
                     / (F.col("first_uses").cast("double") * F.col("second_uses"))).alias("lift")))


# Reference SQL (DuckDB) stating what the job returns.
KEY_PHRASES_SQL = f"""WITH {current_corpus_cte(DEFAULT_LIBRARY_ROOT)},
words AS (SELECT lang, term, count(*) AS uses FROM kept GROUP BY lang, term),
totals AS (SELECT lang, count(*) AS total FROM kept GROUP BY lang),
phrases AS (
  SELECT a.lang, a.term AS first, b.term AS second, count(*) AS occurrences,
         count(DISTINCT a.doc_id) AS docs
  FROM kept a JOIN kept b ON b.doc_id = a.doc_id AND b.pos = a.pos + 1
  GROUP BY 1, 2, 3 HAVING count(*) >= 5)
SELECT p.lang, p.first, p.second, p.occurrences, p.docs,
       p.occurrences * t.total::DOUBLE / (f.uses::DOUBLE * s.uses) AS lift
FROM phrases p JOIN totals t ON t.lang = p.lang
JOIN words f ON f.lang = p.lang AND f.term = p.first
JOIN words s ON s.lang = p.lang AND s.term = p.second
"""
