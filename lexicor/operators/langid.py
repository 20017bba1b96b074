"""Language identification: multinomial naive Bayes on hashed token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.functions.text import tokens

# Hashed feature space of the classifier; collisions only blur counts.
NUM_FEATURES = 1 << 20


def _features(docs: DataFrame):
    from pyspark.ml.feature import HashingTF

    with_tokens = docs.withColumn("_tokens", tokens(F.col("text")))
    return HashingTF(inputCol="_tokens", outputCol="features", numFeatures=NUM_FEATURES).transform(
        with_tokens)


def train_language_model(labelled: DataFrame, label_col: str = "label"):
    """Fit on ``text`` and a string label; returns (model, labels by index)."""
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(inputCol=label_col, outputCol="_label_index",
                            stringOrderType="alphabetAsc").fit(labelled)
    data = indexer.transform(_features(labelled))
    model = NaiveBayes(featuresCol="features", labelCol="_label_index", smoothing=1.0,
                       modelType="multinomial").fit(data)
    return model, list(indexer.labels)


def predict_language(model, labels: list[str], docs: DataFrame) -> DataFrame:
    """``docs`` with a ``predicted`` language name."""
    names = F.array(*[F.lit(name) for name in labels])
    scored = model.transform(_features(docs))
    return scored.withColumn("predicted", names[F.col("prediction").cast("int")]).drop(
        "features", "_tokens", "rawPrediction", "probability", "prediction")
