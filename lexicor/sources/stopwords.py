"""Stop-word lists as a ``lang, term`` dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Folder names of the languages whose lists Spark ships, with the name
# StopWordsRemover uses for each.
SPARK_LIST_NAMES = {
    "English": "english",
    "German": "german",
    "French": "french",
    "Spanish": "spanish",
    "Italian": "italian",
    "Dutch": "dutch",
}


def stopword_table(stop_terms: DataFrame) -> DataFrame:
    """One row per distinct ``(lang, term)``, both exactly as stored."""
    return stop_terms.select("lang", "term").distinct()


def spark_default_stopwords(spark: SparkSession) -> DataFrame:
    """The six lists bundled with Spark ML, keyed by language folder name."""
    from pyspark.ml.feature import StopWordsRemover

    rows = [
        (lang, word)
        for lang, name in SPARK_LIST_NAMES.items()
        for word in StopWordsRemover.loadDefaultStopWords(name)
    ]
    return spark.createDataFrame(rows, "lang string, term string").distinct()
