"""The document-term matrix of a corpus: statistics, vocabulary and vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicor.operators import vectors as vec
from lexicor.operators import weights as w
from lexicor.operators.tokens import term_counts
from lexicor.operators.vocabulary import prune, term_statistics
from lexicor.session import reuse


@dataclass
class TermSpace:
    """A corpus weighted by TF-IDF over its own sorted vocabulary.

    ``tf``: ``doc_id, term, tf`` (persisted, read by several branches);
    ``stats``: ``term, df, idf, term_index`` (checkpointed);
    ``vocab_size``: V.
    """

    tf: DataFrame
    stats: DataFrame
    vocab_size: int

    def scores(self) -> DataFrame:
        """``doc_id, term, tf, df, idf, term_index, tf_idf``.

        One shuffle by term attaches both the IDF and the index.
        """
        return self.tf.join(self.stats, "term").withColumn(
            "tf_idf", F.col("tf") * F.col("idf"))

    def entries(self) -> DataFrame:
        """``doc_id, entries``: (term_index, score) pairs ascending by index."""
        return vec.gather_entries(self.scores(), score_col="tf_idf")

    def vectors(self) -> DataFrame:
        """``doc_id, size, indices, weights``; term-less documents have no row."""
        return vec.entries_to_arrays(self.entries(), F.lit(self.vocab_size))


def term_space(docs: DataFrame, stopwords: DataFrame, partitions: int | None = None,
               min_df: int = 1, max_share: float = 1.0) -> TermSpace:
    """Tokenise, weight and index ``docs`` (``doc_id, lang, text``).

    Terms in fewer than ``min_df`` documents or in more than ``max_share`` of
    them are left out, which bounds V; by default every term stays.
    """
    return weighted(term_counts(docs, stopwords).select("doc_id", "term", "tf"), w.corpus_size(docs), partitions, min_df, max_share)


def weighted(tf: DataFrame, n_docs: Column, partitions: int | None = None, min_df: int = 1,
             max_share: float = 1.0) -> TermSpace:
    """The term space of ``n_docs`` documents given by their ``doc_id, term, tf`` rows."""
    tf = reuse(tf)
    idf = w.inverse_document_frequency(w.document_frequency(tf), n_docs)
    if min_df > 1 or max_share < 1:
        idf = prune(idf, n_docs, min_df, max_share)
    stats = term_statistics(idf, partitions)
    return TermSpace(tf=tf, stats=stats, vocab_size=stats.count())
