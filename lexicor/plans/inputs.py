"""Shared inputs of the jobs: the tables of a library folder and its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicor.operators.tokens import kept_tokens, term_counts
from lexicor.sources.deliveries import current_corpus, documents
from lexicor.sources.tables import read_table

# Root of the library folder in the delivered paths; override it with the
# session setting below.
DEFAULT_LIBRARY_ROOT = "file:/srv/library/texts"
LIBRARY_ROOT_CONF = "lexicor.library.root"


def library_root(spark: SparkSession) -> str:
    return spark.conf.get(LIBRARY_ROOT_CONF, None) or DEFAULT_LIBRARY_ROOT


def files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_files")


def stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_terms")


def all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct delivery as a document."""
    return documents(files(spark, tables_dir))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current document of each path the library scan reads."""
    return current_corpus(files(spark, tables_dir), library_root(spark))


def kept(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = all_documents(spark, tables_dir) if docs is None else docs
    return kept_tokens(docs, stop_terms(spark, tables_dir))


def tf(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    docs = all_documents(spark, tables_dir) if docs is None else docs
    return term_counts(docs, stop_terms(spark, tables_dir)).select("doc_id", "term", "tf")
