"""Term frequency, document frequency and unsmoothed TF-IDF.

tf is the raw count of a term in a document, df the number of documents
holding it, N the number of documents (including those left without terms),
idf = ln(N / df) and tf_idf = tf * idf, with no smoothing or normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicor.session import broadcast_if_small


def term_frequency(kept: DataFrame, doc_col: str = "doc_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, term, tf`` from one row per kept token.

    Input partitioned by document needs no shuffle here: hash partitioning on
    the document satisfies the grouping on (document, term).  ``carry`` names
    columns that depend on the document only (such as its language) and are
    kept in the result.
    """
    return kept.groupBy(doc_col, *carry, "term").agg(F.count(F.lit(1)).alias("tf"))


def distinct_doc_terms(tf: DataFrame, doc_col: str = "doc_id") -> DataFrame:
    """``doc_id, term``: the distinct terms of each document."""
    return tf.select(doc_col, "term")


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df`` from term-frequency rows (one per document and term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_size(docs: DataFrame) -> Column:
    """N as a scalar subquery over the document table, empty documents included."""
    return docs.agg(F.count(F.lit(1))).scalar()


def idf_column(n_docs: Column, df: Column) -> Column:
    """Unsmoothed ln(N / df) with true division."""
    return F.log(n_docs.cast("double") / df.cast("double"))


def inverse_document_frequency(df: DataFrame, n_docs: Column) -> DataFrame:
    """``term, df, idf`` with idf = ln(N / df)."""
    return df.select("term", "df", idf_column(n_docs, F.col("df")).alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Join term frequencies to the corpus's own IDF: adds ``df, idf, tf_idf``.

    Every term of ``tf`` is in ``idf``, so the join is inner.  Adaptive
    execution splits the partitions of very common terms.
    """
    return tf.join(idf, "term").withColumn("tf_idf", F.col("tf") * F.col("idf"))


def tf_idf_with_supplied_idf(tf: DataFrame, supplied: DataFrame) -> DataFrame:
    """Score with a supplied ``term, idf`` table; absent terms get idf 0.0.

    The supplied table is broadcast when a size check allows, else joined by
    shuffle; every row of ``tf`` is kept.
    """
    table = broadcast_if_small(supplied.select("term", "idf"))
    return (
        tf.join(table, "term", "left")
        .withColumn("idf", F.coalesce(F.col("idf"), F.lit(0.0)))
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
    )
