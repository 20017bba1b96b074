"""Jobs that build vocabularies and sparse document vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.operators import vectors as vec
from lexicor.operators import weights as w
from lexicor.operators.vocabulary import grow, number_in_order, prune
from lexicor.plans import inputs
from lexicor.plans.sql_parts import current_corpus_cte
from lexicor.plans.sql_parts import documents_cte as _docs
from lexicor.plans.features import TermSpace, term_space
from lexicor.session import broadcast_if_small, output_dir
from lexicor.sources.tables import read_table


def corpus_term_space(spark: SparkSession, tables_dir: str) -> TermSpace:
    """The term space of all deliveries."""
    return term_space(inputs.all_documents(spark, tables_dir), inputs.stop_terms(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, term_index``: every kept term numbered in code-point order."""
    df = w.document_frequency(inputs.tf(spark, tables_dir))
    return number_in_order(df.select("term"), "term").select(
        "term", F.col("term_index").cast("int"))


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vocab_size``: the number of distinct kept terms."""
    return inputs.tf(spark, tables_dir).agg(F.count_distinct("term").alias("vocab_size"))


def document_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, entries``: each document's (term_index, TF-IDF) list by index."""
    return corpus_term_space(spark, tables_dir).entries()


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, indices, weights``: the document-term matrix."""
    return corpus_term_space(spark, tables_dir).vectors()


def export_term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return ``term, term_index, df, n_docs, idf`` for later scoring.

    Two tables are written: the vocabulary (``term, term_index``) and the IDF
    table (``term, df, n_docs, idf``), both as Parquet.
    """
    docs = inputs.all_documents(spark, tables_dir)
    space = term_space(docs, inputs.stop_terms(spark, tables_dir))
    stats = space.stats.select(
        "term", F.col("term_index").cast("bigint"), "df",
        w.corpus_size(docs).alias("n_docs"), "idf")
    vocabulary, idf = output_dir(spark, "vocabulary"), output_dir(spark, "idf")
    stats.select("term", "term_index").write.parquet(vocabulary)
    stats.select("term", "df", "n_docs", "idf").write.parquet(idf)
    space.tf.unpersist()
    return spark.read.parquet(vocabulary).join(spark.read.parquet(idf), "term")


def encode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, term_index, tf`` for terms found in a saved vocabulary."""
    vocab = broadcast_if_small(read_table(spark, tables_dir, "vocab_terms").select("term", "term_index"))
    return inputs.tf(spark, tables_dir).join(vocab, "term").select(
        "doc_id", "term", "term_index", "tf")


def vectorize_with_supplied_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse vectors over ``vocab_terms`` weighted by ``idf_weights``.

    Documents whose terms are all unknown keep a row with empty arrays.
    """
    vocab = read_table(spark, tables_dir, "vocab_terms")
    scored = w.tf_idf_with_supplied_idf(
        inputs.tf(spark, tables_dir), read_table(spark, tables_dir, "idf_weights"))
    entries = vec.document_entries(scored, vocab, keep_unknown_docs=True, small_vocabulary=True)
    return vec.entries_to_arrays(entries, vocab.agg(F.count(F.lit(1))).scalar())


def pruned_vocabulary(spark: SparkSession, tables_dir: str, min_df: int = 2,
                      max_share: float = 0.5) -> DataFrame:
    """``term, df, term_index``: terms with min_df <= df <= max_share * N, renumbered."""
    docs = inputs.all_documents(spark, tables_dir)
    df = w.document_frequency(inputs.tf(spark, tables_dir, docs))
    kept = prune(df, w.corpus_size(docs), min_df, max_share)
    return number_in_order(kept, "term").select("term", "df", F.col("term_index").cast("int"))


def grow_vocabulary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``term_index, term, added``: ``vocab_terms`` with the library's new terms, written as a table."""
    docs = inputs.corpus(spark, tables_dir)
    terms = inputs.kept(spark, tables_dir, docs).select("term").distinct()
    out = out or output_dir(spark, "grown_vocabulary")
    grow(read_table(spark, tables_dir, "vocab_terms"), terms).write.parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) stating what each job above returns.
_INDEXED = "ix AS (SELECT term, df, idf, (row_number() OVER (ORDER BY term) - 1) AS term_index FROM idf)"

BUILD_VOCABULARY_SQL = f"WITH {_docs()}, {_INDEXED} SELECT term, term_index::INTEGER AS term_index FROM ix"

VOCABULARY_SIZE_SQL = f"WITH {_docs()} SELECT count(*) AS vocab_size FROM dfreq"

_ENTRIES = f"""WITH {_docs()}, {_INDEXED},
e AS (SELECT s.doc_id, ix.term_index::INTEGER AS term_index, s.tf_idf AS score
      FROM scores s JOIN ix USING (term))"""

DOCUMENT_ENTRIES_SQL = f"""{_ENTRIES}
SELECT doc_id, list({{'term_index': term_index, 'score': score}} ORDER BY term_index) AS entries
FROM e GROUP BY doc_id
"""

DOCUMENT_VECTORS_SQL = f"""{_ENTRIES}
SELECT doc_id, (SELECT count(*) FROM ix)::INTEGER AS size,
       list(term_index ORDER BY term_index) AS indices, list(score ORDER BY term_index) AS weights
FROM e GROUP BY doc_id
"""

EXPORT_TERM_STATISTICS_SQL = f"""WITH {_docs()}, {_INDEXED}
SELECT term, term_index::BIGINT AS term_index, df, n_docs, idf FROM ix, n
"""

ENCODE_TERMS_SQL = f"""WITH {_docs()}
SELECT doc_id, term, v.term_index, tf FROM tf JOIN vocab_terms v USING (term)
"""

VECTORIZE_WITH_SUPPLIED_VOCABULARY_SQL = f"""WITH {_docs()},
e AS (SELECT tf.doc_id, v.term_index::INTEGER AS term_index, tf.tf * coalesce(w.idf, 0.0) AS weight
      FROM tf LEFT JOIN vocab_terms v USING (term) LEFT JOIN idf_weights w USING (term))
SELECT doc_id, (SELECT count(*) FROM vocab_terms)::INTEGER AS size,
       coalesce(list(term_index ORDER BY term_index) FILTER (WHERE term_index IS NOT NULL), []) AS indices,
       coalesce(list(weight ORDER BY term_index) FILTER (WHERE term_index IS NOT NULL), []) AS weights
FROM e GROUP BY doc_id
"""

PRUNED_VOCABULARY_SQL = f"""WITH {_docs()},
k AS (SELECT term, df FROM dfreq, n WHERE df >= 2 AND df <= 0.5 * n_docs)
SELECT term, df, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index FROM k
"""

GROW_VOCABULARY_SQL = f"""WITH {current_corpus_cte(inputs.DEFAULT_LIBRARY_ROOT)},
new AS (SELECT term FROM dfreq WHERE term NOT IN (SELECT term FROM vocab_terms))
SELECT term_index, term, false AS added FROM vocab_terms
UNION ALL
SELECT (SELECT coalesce(max(term_index) + 1, 0) FROM vocab_terms) + row_number() OVER (ORDER BY term) - 1, term, true
FROM new
"""
