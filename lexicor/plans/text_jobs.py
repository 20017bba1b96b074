"""Jobs from delivered files to tokens, frequencies and TF-IDF scores.

Documents here are all distinct deliveries (``doc_id`` = ``file_id``); the
jobs of :mod:`lexicor.plans.topic_jobs` use the current corpus instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.functions import paths
from lexicor.operators import tokens as tok
from lexicor.operators import weights as w
from lexicor.plans import inputs
from lexicor.plans.sql_parts import documents_cte as _docs
from lexicor.session import DEFAULT_BROADCAST_ROWS, reuse
from lexicor.sources.stopwords import stopword_table as distinct_stopwords


def language_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with the language named by its parent folder."""
    files = inputs.files(spark, tables_dir).select("file_id", "path").dropDuplicates(["file_id"])
    return files.select("file_id", "path", paths.language_from_path(F.col("path")).alias("lang"))


def stopword_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word dimension table: distinct ``(lang, term)`` as stored."""
    return distinct_stopwords(inputs.stop_terms(spark, tables_dir))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, lang, tokens`` with every token, before stop-word removal."""
    return tok.tokenized(inputs.all_documents(spark, tables_dir))


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, pos, term`` for each kept token; ``pos`` is its place before removal."""
    return inputs.kept(spark, tables_dir).select("doc_id", F.col("pos").cast("int"), "term")


def preprocess_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, lang, tokens`` after stop-word removal, one row per document."""
    return tok.preprocess(inputs.all_documents(spark, tables_dir), inputs.stop_terms(spark, tables_dir))


def word_doc_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term``: one row per kept token occurrence."""
    return inputs.kept(spark, tables_dir).select("doc_id", "term")


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, tf``: raw counts after stop-word removal."""
    return inputs.tf(spark, tables_dir)


def distinct_doc_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term``: the distinct kept terms of each document."""
    return w.distinct_doc_terms(inputs.tf(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, df``: exact document counts of every kept term."""
    return w.document_frequency(inputs.tf(spark, tables_dir))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_docs, n_without_terms`` in one pass over the documents."""
    docs = inputs.all_documents(spark, tables_dir)
    kept_per_doc = inputs.kept(spark, tables_dir, docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("kept"))
    return (
        docs.select("doc_id")
        .join(kept_per_doc, "doc_id", "left")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count(F.when(F.col("kept").isNull(), F.lit(1))).alias("n_without_terms"),
        )
    )


def _idf_table(spark: SparkSession, tables_dir: str, docs: DataFrame, tf: DataFrame) -> DataFrame:
    return w.inverse_document_frequency(w.document_frequency(tf), w.corpus_size(docs))


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, df, idf`` with idf = ln(N / df)."""
    docs = inputs.all_documents(spark, tables_dir)
    return _idf_table(spark, tables_dir, docs, inputs.tf(spark, tables_dir, docs))


def scores(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """``doc_id, term, tf, df, idf, tf_idf`` for the given documents.

    The term frequencies feed both the document frequencies and the join, so
    they are persisted rather than tokenised twice.
    """
    tf = reuse(inputs.tf(spark, tables_dir, docs))
    return w.tf_idf(tf, _idf_table(spark, tables_dir, docs, tf))


def tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, term, tf, idf, tf_idf`` for every delivery."""
    return scores(spark, tables_dir, inputs.all_documents(spark, tables_dir)).select(
        "doc_id", "term", "tf", "idf", "tf_idf")


def first_documents(docs: DataFrame, n: int) -> DataFrame:
    """The ``n`` documents with the smallest ``doc_id``; all of them when ``n`` is 0.

    The ids are picked first, without reading any text, and only their documents are read.
    """
    if n == 0:
        return docs
    chosen = docs.select("doc_id").orderBy("doc_id").limit(n)
    return docs.join(F.broadcast(chosen) if n <= DEFAULT_BROADCAST_ROWS else chosen, "doc_id", "left_semi")


def corpus_subset(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """TF-IDF of the first ``n`` documents by id, with N and df of that subset."""
    subset = first_documents(inputs.all_documents(spark, tables_dir), n)
    return scores(spark, tables_dir, subset).select("doc_id", "term", "tf", "df", "tf_idf")


def score_with_supplied_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the ``idf_weights`` table; terms it lacks get idf 0.0."""
    from lexicor.sources.tables import read_table

    supplied = read_table(spark, tables_dir, "idf_weights")
    return w.tf_idf_with_supplied_idf(inputs.tf(spark, tables_dir), supplied).select(
        "doc_id", "term", "tf", "idf", "tf_idf")


def empty_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with no kept token: ``doc_id, path, n_tokens`` (before removal)."""
    flagged = tok.flag_stopwords(inputs.all_documents(spark, tables_dir),
                                 inputs.stop_terms(spark, tables_dir), carry=("path",))
    return flagged.groupBy("doc_id", "path").agg(
        F.sum("n").alias("n_tokens"),
        F.count_if(F.col("term").isNotNull() & ~F.col("stop")).alias("_kept")).filter(
        "_kept = 0").select("doc_id", "path", "n_tokens")


# Reference SQL (DuckDB) stating what each job above returns.

LANGUAGE_FROM_PATH_SQL = """
SELECT file_id, any_value(path) AS path, string_split(any_value(path), '/')[-2] AS lang
FROM corpus_files GROUP BY file_id
"""

STOPWORD_TABLE_SQL = "SELECT DISTINCT lang, term FROM stop_terms"

TOKENIZE_DOCUMENTS_SQL = f"WITH {_docs()} SELECT doc_id, lang, tokens FROM docs"

REMOVE_STOPWORDS_SQL = f"WITH {_docs()} SELECT doc_id, pos::INTEGER AS pos, term FROM kept"

PREPROCESS_DOCUMENTS_SQL = f"""WITH {_docs()},
grouped AS (SELECT doc_id, list(term ORDER BY pos) AS tokens FROM kept GROUP BY doc_id)
SELECT d.doc_id, d.lang, coalesce(g.tokens, []) AS tokens
FROM docs d LEFT JOIN grouped g ON g.doc_id = d.doc_id
"""

WORD_DOC_PAIRS_SQL = f"WITH {_docs()} SELECT doc_id, term FROM kept"

TERM_FREQUENCY_SQL = f"WITH {_docs()} SELECT doc_id, term, tf FROM tf"

DISTINCT_DOC_TERMS_SQL = f"WITH {_docs()} SELECT doc_id, term FROM tf"

DOCUMENT_FREQUENCY_SQL = f"WITH {_docs()} SELECT term, df FROM dfreq"

CORPUS_SIZE_SQL = f"""WITH {_docs()}
SELECT (SELECT count(*) FROM docs) AS n_docs,
       (SELECT count(*) FROM docs WHERE doc_id NOT IN (SELECT doc_id FROM kept)) AS n_without_terms
"""

INVERSE_DOCUMENT_FREQUENCY_SQL = f"WITH {_docs()} SELECT term, df, idf FROM idf"

TFIDF_SCORES_SQL = f"WITH {_docs()} SELECT doc_id, term, tf, idf, tf_idf FROM scores"

CORPUS_SUBSET_SQL = f"WITH {_docs(first_n=100)} SELECT doc_id, term, tf, df, tf_idf FROM scores"

SCORE_WITH_SUPPLIED_IDF_SQL = f"""WITH {_docs()}
SELECT doc_id, term, tf, coalesce(w.idf, 0.0) AS idf, tf * coalesce(w.idf, 0.0) AS tf_idf
FROM tf LEFT JOIN idf_weights w USING (term)
"""

EMPTY_DOCUMENTS_SQL = f"""WITH {_docs()}
SELECT doc_id, path, len(tokens)::BIGINT AS n_tokens FROM docs
WHERE doc_id NOT IN (SELECT doc_id FROM kept)
"""
