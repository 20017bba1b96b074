"""The whole job on a library folder: files to a CSV topic report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.operators import topics as tp
from lexicor.plans.features import term_space
from lexicor.plans.topic_jobs import report_columns
from lexicor.sources.library import scan_library
from lexicor.sources.results import write_topic_report


def folder_topic_report(spark: SparkSession, root: str, stopwords: DataFrame, out: str,
                        k: int = 10, max_iter: int = 10, num_words: int = 10, seed: int = 42,
                        min_df: int = 1, max_share: float = 1.0) -> DataFrame:
    """Scan ``<root>/<Language>/*.txt``, fit LDA on TF-IDF vectors, write the report to ``out``.

    Returns ``topic, termWords, termWeights, termWordsStr, termWeightsStr``.
    ``min_df`` and ``max_share`` bound the vocabulary as in ``term_space``.
    A second report in the same folder takes the place of the first.
    """
    docs = scan_library(spark, root).select("doc_id", "lang", "text")
    space = term_space(docs, stopwords, min_df=min_df, max_share=max_share)
    model = tp.fit_lda(space.vectors(), k=k, max_iter=max_iter, seed=seed)
    described = tp.describe_topics(model, num_words)
    decoded = tp.decode_indices(described, space.stats, ["topic"], "termIndices", "termWords",
                                small_topics=True)
    report = report_columns(decoded.select("topic", "termWords", "termWeights"))
    write_topic_report(report, out)
    return report.orderBy(F.col("topic"))
