"""Full-text search by TF-IDF: the documents whose words point the same way as a request's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.functions.text import tokens
from lexicor.operators import weights as w
from lexicor.operators.ranking import top_k
from lexicor.session import broadcast_if_small, reliable_checkpoint, reuse

COMMON = 0.001          # share of the documents from which on a term counts as common


def _length(weight: str):
    return F.sqrt(F.sum(F.col(weight) * F.col(weight)))


def _weighted(tf: DataFrame, idf: DataFrame, n_docs) -> DataFrame:
    """``tf`` with its weights, of which only rows of rare terms are shuffled.

    Common terms make up most rows.  There are at most mean distinct terms of a document / COMMON of them,
    whatever the size of the corpus, so their weights go to the rows.
    """
    common = F.col("df") >= COMMON * n_docs
    often = broadcast_if_small(idf.filter(common))
    rare = tf.join(often.select("term"), "term", "left_anti")
    return w.tf_idf(tf, often).unionByName(w.tf_idf(rare, idf.filter(~common)))


def best_matches(docs: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score, matched``: the ``k`` documents closest to each request.

    ``docs`` has ``doc_id, text`` and ``requests`` has ``item_id, text``, both with unique ids; null texts
    are empty.  ``score`` is the cosine of the TF-IDF vectors (no document scores zero or less) and
    ``matched`` the number of different words of the request in the document.

    A document's weights are gathered once, of which only words that some request asks for are kept.
    They meet the requests where they are, so pairs of documents and requests are not shuffled: each
    task passes on its ``k`` best for a request.
    """
    n_docs = w.corpus_size(docs)
    # texts are smaller than their counted words, and dealt out by document they are counted in place
    docs = docs.repartition("doc_id")
    tf = reuse(w.term_frequency(docs.select("doc_id", F.explode(tokens(F.col("text"))).alias("term"))))
    idf = reuse(w.inverse_document_frequency(w.document_frequency(tf), n_docs))

    words = requests.select("item_id", F.explode(tokens(F.col("text"))).alias("term")).groupBy(
        "item_id", "term").agg(F.count(F.lit(1)).alias("n"))
    wanted = reliable_checkpoint(idf.join(broadcast_if_small(words), "term").select(
        "item_id", "term", (F.col("n") * F.col("idf")).alias("weight")))
    lengths = wanted.groupBy("item_id").agg(_length("weight").alias("length")).filter("length > 0")
    wanted = broadcast_if_small(wanted.join(lengths, "item_id").select(
        "item_id", "term", (F.col("weight") / F.col("length")).alias("weight")))

    asked = broadcast_if_small(wanted.select("term").distinct().withColumn("asked", F.lit(True)))
    vectors = _weighted(tf, idf, n_docs).join(asked, "term", "left").groupBy("doc_id").agg(
        _length("tf_idf").alias("length"),
        F.collect_list(F.when(F.col("asked"), F.struct("term", "tf_idf"))).alias("found")).filter("length > 0")
    hits = (vectors.select("doc_id", "length", F.inline("found")).join(wanted, "term")
            .groupBy("doc_id", "length", "item_id")
            .agg(F.sum(F.col("tf_idf") * F.col("weight")).alias("product"), F.count(F.lit(1)).alias("matched"))
            .withColumn("score", F.col("product") / F.col("length")).filter("score > 0"))
    best = reliable_checkpoint(
        top_k(hits, ["item_id"], [F.desc(F.round("score", 12)), F.asc("doc_id")], k)
        .select("item_id", F.col("rank").cast("int"), "doc_id", "score", "matched"))
    idf.unpersist()
    tf.unpersist()
    return best
