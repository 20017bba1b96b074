"""Judging saved topics by the library's books, and following themes from fit to fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicor.operators import weights as w
from lexicor.operators.similarity import documents_together
from lexicor.plans import inputs
from lexicor.plans.inputs import DEFAULT_LIBRARY_ROOT
from lexicor.plans.sql_parts import current_corpus_cte
from lexicor.plans.topic_jobs import distinct_topics
from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table


def _listed_words(topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``run_id, topic, words``: each topic's known words, heaviest first, without repeats."""
    vocab = broadcast_if_small(vocabulary.select(F.col("term_index").cast("int").alias("_index"), "term"))
    named = topics.select("run_id", "topic", F.posexplode_outer("term_indices").alias("_pos", "_index")).join(
        vocab, "_index", "left")
    word = F.when(F.col("term").isNotNull(), F.struct("_pos", "term"))
    return named.groupBy("run_id", "topic").agg(F.array_distinct(F.transform(
        F.array_sort(F.collect_list(word)), lambda e: e["term"])).alias("words"))


def topic_coherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, topic, words, pairs, coherence``: do a saved topic's words share books?

    The UMass measure of Mimno et al. (2011), as a mean over the pairs of a topic's words whose
    heavier word occurs in the corpus.
    """
    topics = reliable_checkpoint(_listed_words(
        distinct_topics(spark, tables_dir), read_table(spark, tables_dir, "vocab_terms")))
    listed = topics.select(F.explode("words").alias("term")).distinct()
    tf = inputs.tf(spark, tables_dir, inputs.corpus(spark, tables_dir))
    doc_terms = reliable_checkpoint(
        tf.join(broadcast_if_small(listed), "term", "left_semi").select("doc_id", "term"))
    df = w.document_frequency(doc_terms)

    later = F.transform("words", lambda v, i: F.transform(
        F.slice("words", i + 2, F.size("words")), lambda x: F.struct(v.alias("v"), x.alias("w"))))
    pairs = topics.select("run_id", "topic", F.explode(F.flatten(later)).alias("p")).select(
        "run_id", "topic", "p.v", F.least("p.v", "p.w").alias("a"), F.greatest("p.v", "p.w").alias("b"))
    together = documents_together(doc_terms, pairs.select("a", "b").distinct())
    scored = (pairs.join(df.select(F.col("term").alias("v"), "df"), "v").join(together, ["a", "b"], "left")
              .groupBy("run_id", "topic").agg(
                  F.count(F.lit(1)).alias("pairs"),
                  F.avg(F.log((F.coalesce("together", F.lit(0)) + 1) / F.col("df"))).alias("coherence")))
    return topics.join(scored, ["run_id", "topic"], "left").select(
        "run_id", "topic", F.size("words").alias("words"),
        F.coalesce("pairs", F.lit(0)).cast("int").alias("pairs"), "coherence")


def topic_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fit's topics matched with those of the series' fit before it, by shared top words.

    Columns ``series_id, fit_no, previous_fit, topic, previous_topic, status, shared, overlap``.
    Two topics match (``kept``) when each is the other's closest; the rest are ``new`` or ``gone``.
    """
    topics = read_table(spark, tables_dir, "topic_history").dropDuplicates(
        ["series_id", "fit_no", "topic"]).select(
        "series_id", "fit_no", "topic", F.array_distinct("term_words").alias("words"))
    order = Window.partitionBy("series_id").orderBy("fit_no")
    steps = topics.select("series_id", "fit_no").distinct().withColumn(
        "previous_fit", F.lag("fit_no").over(order)).filter("previous_fit is not null")
    later = topics.join(steps, ["series_id", "fit_no"])
    earlier = topics.select("series_id", F.col("fit_no").alias("previous_fit"), F.col("topic").alias(
        "previous_topic"), F.col("words").alias("previous_words")).join(steps, ["series_id", "previous_fit"])

    fit = ["series_id", "fit_no", "previous_fit"]
    shared = F.size(F.array_intersect("words", "previous_words"))
    close = later.join(earlier, fit).withColumn("shared", shared).filter("shared > 0").withColumn(
        "overlap", F.col("shared") / (F.size("words") + F.size("previous_words") - F.col("shared")))
    nearest = Window.partitionBy(*fit, "topic").orderBy(F.desc("overlap"), "previous_topic")
    nearest_back = Window.partitionBy(*fit, "previous_topic").orderBy(F.desc("overlap"), "topic")
    kept = reliable_checkpoint(
        close.select(*fit, "topic", "previous_topic", "shared", "overlap")
        .withColumn("_to", F.row_number().over(nearest)).withColumn("_back", F.row_number().over(nearest_back))
        .filter("_to = 1 and _back = 1").drop("_to", "_back"))

    def row(df: DataFrame, topic, previous_topic, status: str, shared, overlap) -> DataFrame:
        return df.select(*fit, topic.cast("int").alias("topic"), previous_topic.cast("int").alias(
            "previous_topic"), F.lit(status).alias("status"), shared.alias("shared"), overlap.alias("overlap"))

    none, zero = F.lit(None), (F.lit(0), F.lit(0.0))
    return (row(kept, F.col("topic"), F.col("previous_topic"), "kept", F.col("shared"), F.col("overlap"))
            .unionAll(row(later.join(kept, [*fit, "topic"], "left_anti"), F.col("topic"), none, "new", *zero))
            .unionAll(row(earlier.join(kept, [*fit, "previous_topic"], "left_anti"),
                          none, F.col("previous_topic"), "gone", *zero)))


# Reference SQL (DuckDB) stating what each job returns.
TOPIC_COHERENCE_SQL = f"""WITH {current_corpus_cte(DEFAULT_LIBRARY_ROOT)},
t AS (SELECT run_id, topic, any_value(term_indices) AS ti FROM topic_terms GROUP BY run_id, topic),
e AS (SELECT run_id, topic, unnest(ti) AS idx, generate_subscripts(ti, 1) AS p FROM t),
l AS (SELECT run_id, topic, v.term, min(p) AS p FROM e JOIN vocab_terms v ON v.term_index = e.idx GROUP BY 1, 2, 3),
dt AS (SELECT DISTINCT doc_id, term FROM tf WHERE term IN (SELECT term FROM l)),
d AS (SELECT term, count(*) AS df FROM dt GROUP BY term),
both_terms AS (SELECT a.term AS v, b.term AS w, count(*) AS n FROM dt a JOIN dt b USING (doc_id) GROUP BY 1, 2),
s AS (SELECT a.run_id, a.topic, count(*) AS pairs, avg(ln((coalesce(n, 0) + 1.0) / df)) AS coherence
      FROM l a JOIN l b ON b.run_id = a.run_id AND b.topic = a.topic AND a.p < b.p
      JOIN d ON d.term = a.term LEFT JOIN both_terms x ON x.v = a.term AND x.w = b.term GROUP BY 1, 2),
c AS (SELECT run_id, topic, count(*) AS words FROM l GROUP BY 1, 2)
SELECT t.run_id, t.topic, coalesce(words, 0)::INTEGER AS words, coalesce(pairs, 0)::INTEGER AS pairs, coherence
FROM t LEFT JOIN c USING (run_id, topic) LEFT JOIN s USING (run_id, topic)
"""

TOPIC_DRIFT_BETWEEN_RUNS_SQL = """
WITH t AS (SELECT series_id, fit_no, topic, list_distinct(any_value(term_words)) AS words
           FROM topic_history GROUP BY 1, 2, 3),
f AS (SELECT series_id, fit_no, lag(fit_no) OVER (PARTITION BY series_id ORDER BY fit_no) AS previous_fit
      FROM (SELECT DISTINCT series_id, fit_no FROM t)),
pairs AS (
  SELECT f.*, a.topic, b.topic AS previous_topic, len(list_intersect(a.words, b.words)) AS shared,
         len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS overlap
  FROM f JOIN t a ON a.series_id = f.series_id AND a.fit_no = f.fit_no
  JOIN t b ON b.series_id = f.series_id AND b.fit_no = f.previous_fit),
kept AS (
  SELECT * FROM pairs p WHERE shared > 0
  AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.series_id = p.series_id AND q.fit_no = p.fit_no
    AND q.topic = p.topic AND (q.overlap > p.overlap OR q.overlap = p.overlap AND q.previous_topic < p.previous_topic))
  AND NOT EXISTS (SELECT 1 FROM pairs q WHERE q.series_id = p.series_id AND q.fit_no = p.fit_no
    AND q.previous_topic = p.previous_topic AND (q.overlap > p.overlap OR q.overlap = p.overlap AND q.topic < p.topic)))
SELECT series_id, fit_no, previous_fit, topic, previous_topic, 'kept' AS status, shared, overlap FROM kept
UNION ALL
SELECT series_id, fit_no, previous_fit, topic, NULL, 'new', 0, 0.0 FROM t JOIN f USING (series_id, fit_no)
WHERE previous_fit IS NOT NULL AND (series_id, fit_no, topic) NOT IN (SELECT (series_id, fit_no, topic) FROM kept)
UNION ALL
SELECT f.series_id, f.fit_no, f.previous_fit, NULL, t.topic, 'gone', 0, 0.0
FROM f JOIN t ON t.series_id = f.series_id AND t.fit_no = f.previous_fit
WHERE (f.series_id, f.fit_no, t.topic) NOT IN (SELECT (series_id, fit_no, previous_topic) FROM kept)
"""
