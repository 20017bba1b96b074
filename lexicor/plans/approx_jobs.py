"""Approximate statistics in one pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.operators import sketches as sk
from lexicor.operators import tokens as tok
from lexicor.plans import inputs
from lexicor.session import broadcast_if_small, reliable_checkpoint, reuse

def approx_distinct_terms_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, terms_estimate``: HyperLogLog++ count of distinct kept terms."""
    docs = inputs.all_documents(spark, tables_dir)
    estimates = tok.kept_tokens(docs, inputs.stop_terms(spark, tables_dir)).groupBy("lang").agg(
        sk.distinct_estimate(F.col("term")).alias("_est"))
    langs = docs.select("lang").distinct()
    return langs.join(estimates, langs["lang"].eqNullSafe(estimates["lang"]), "left").select(
        langs["lang"], F.coalesce(F.col("_est"), F.lit(0)).cast("double").alias("terms_estimate"))


def approx_top_terms_per_language(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``lang, term, count_estimate``: each language's k heaviest terms from a sketch."""
    kept = inputs.kept(spark, tables_dir)
    return sk.heavy_hitters(kept, ["lang"], "term", k)


def approx_document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, p50, p90, p99`` of token counts from a quantile summary."""
    docs = inputs.all_documents(spark, tables_dir)
    lengths = tok.tokenized(docs).select("lang", F.size("tokens").alias("len"))
    q = lengths.groupBy("lang").agg(sk.quantile_estimates(F.col("len"), [0.5, 0.9, 0.99]).alias("q"))
    return q.select("lang", *[F.col("q")[i].cast("bigint").alias(name)
                              for i, name in enumerate(["p50", "p90", "p99"])])


def approx_frequent_terms(spark: SparkSession, tables_dir: str,
                          min_share: float = 0.01) -> DataFrame:
    """``term, df_estimate`` for terms in at least ``min_share`` of the documents.

    Frequent-items sketches over (document, term) pairs nominate the terms that may reach that share,
    whatever the length of the documents; only those are counted.
    """
    docs = inputs.all_documents(spark, tables_dir)
    pairs = reuse(inputs.tf(spark, tables_dir, docs).select("doc_id", "term"))
    n_docs, n_pairs = docs.count(), pairs.count()
    nominated = reliable_checkpoint(sk.frequent_items(pairs, "term", max(1, int(min_share * n_docs)), n_pairs))
    counted = pairs.join(broadcast_if_small(nominated), "term").groupBy("term").agg(
        F.count(F.lit(1)).cast("double").alias("df_estimate"))
    frequent = reliable_checkpoint(counted.filter(F.col("df_estimate") >= min_share * n_docs))
    pairs.unpersist()
    return frequent
