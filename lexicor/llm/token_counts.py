"""Token counts by source, language and tokenizer, kept up to date by signed changes.

Totals are sums, so a batch of changes needs no look at the rest of the corpus: an added document
counts plus one and its tokens, a deleted one minus one and minus its tokens, and a revised one both.
A ledger folder keeps the sums of each batch.  A batch counts once its name is in the list of
commits, and only the first commit of a name counts, so a batch can safely be sent again after a
failure.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lexicor.llm.texts import text_bytes
from lexicor.llm.tokens import TOKENIZER_FILE, encoder, tokenizer_path

GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str | None = None, version: str = TOKENIZER_FILE) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` for each row; a null text has no tokens."""
    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder(tokenizer_path(tokenizer)).encode(*text_bytes(texts))[1]))
    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count("text").alias("tokens"))


def signed_totals(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Changes of the totals by ``GROUP``, from the token counts of added and removed documents.

    A revised document is in both: removed with its old count and group, added with its new one.
    """
    signed = [counts.select(*GROUP, F.lit(sign).cast("long").alias("documents"),
                            (F.col("tokens") * sign).alias("tokens"))
              for counts, sign in ((added, 1), (removed, -1)) if counts is not None]
    if not signed:
        raise ValueError("a batch needs added or removed documents")
    changes = signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])
    return changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _commits(spark: SparkSession, ledger: str) -> dict[str, str]:
    """The folder that counts for each committed batch."""
    try:
        rows = spark.read.schema("batch string, folder string, at timestamp").parquet(f"{ledger}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["batch"]: r["folder"] for r in sorted(rows, key=lambda r: (r["at"], r["folder"]), reverse=True)}


def commit_batch(changes: DataFrame, ledger: str, batch: str) -> bool:
    """Add ``signed_totals`` to the ledger under a batch name; false if that batch is there already."""
    spark = changes.sparkSession
    if batch in _commits(spark, ledger):
        return False
    folder = uuid4().hex
    changes.write.parquet(f"{ledger}/changes/{folder}")
    spark.range(1).select(F.lit(batch).alias("batch"), F.lit(folder).alias("folder"),
                          F.current_timestamp().alias("at")).write.mode("append").parquet(f"{ledger}/commits")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.

    Groups whose documents are all gone have no row.
    """
    folders = [f"{ledger}/changes/{folder}" for folder in _commits(spark, ledger).values()]
    if not folders:
        return spark.createDataFrame([], DELTA)
    return (spark.read.schema(DELTA).parquet(*folders).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents != 0 or tokens != 0"))
