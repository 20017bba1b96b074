"""From raw documents to packed training sequences, one operator after the other.

Each stage takes the documents that the one before it kept and decides on every one of them.  Its
result is written before the next stage starts, so a failure costs one stage at most.

Null texts are judged as empty ones, rows without an id are never dropped as copies or leaks, and
repeated rows are judged alike except that one of each group of copies stays.  Columns beside
``doc_id`` and ``text`` are carried along.  Without labelled texts to learn from, a classifier's stage
keeps everything and logs a warning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.llm import decontamination, packing, quality, simhash, toxicity
from lexicor.llm.paths import new_folder
from lexicor.sources.tables import read_table

_log = logging.getLogger(__name__)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text the quality network accepts; without examples, keep all."""
    model = quality.learn_quality(read_table(spark, tables_dir, "documents"),
                                  read_table(spark, tables_dir, "labels"))
    if not model.trained:
        _log.warning("no texts are labelled both good and poor; quality is not judged")
        return docs
    return docs.filter(quality.quality_score(model)(F.col("text")) >= quality.ACCEPT)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents whose text is probably toxic; without examples, keep all."""
    model = toxicity.learn_toxicity(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "labels"))
    if not model.trained:
        _log.warning("too few texts are labelled toxic; toxicity is not judged")
        return docs
    return docs.filter(toxicity.toxicity_score(model)(F.col("text")) < toxicity.REJECT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.drop_near_copies(docs, words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document, or piece of a long one, its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to a folder of its own."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
