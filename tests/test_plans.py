"""Physical plans: no Python in the hot path, no shuffle where partitioning
already serves, pruned scans, and no one-task window over the vocabulary."""

from lexicor.plans import feature_jobs, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tfidf_plan_stays_in_the_jvm(spark, data_root):
    plan = _plan(text_jobs.tfidf_scores(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "LeftAnti" in plan


def test_term_frequency_needs_no_shuffle_after_deduplication(spark, data_root):
    plan = _plan(text_jobs.term_frequency(spark, f"{data_root}/sf0.001"))
    counting = plan.index("Generate inline(")
    dedup = plan.index("SortAggregate(key=[file_id")
    assert "Exchange" not in plan[counting:dedup]
    assert "HashAggregate(keys=[doc_id" not in plan


def test_vocabulary_numbering_avoids_a_global_window(spark, data_root):
    plan = _plan(feature_jobs.build_vocabulary(spark, f"{data_root}/sf0.001"))
    assert "row_number" not in plan


def test_only_contents_delivered_twice_are_shuffled(spark):
    from lexicor.sources.deliveries import current_corpus, documents

    root = "file:/srv/library/texts"
    files = spark.range(0, 60, 1, 3 * spark.sparkContext.defaultParallelism).selectExpr(
        "id % 50 as file_id", f"concat('{root}/English/', id % 50 div 2, ' - A.txt') as path",
        "timestamp'2026-01-01' + make_interval(0, 0, 0, 0, 0, 0, id % 50) as modified_at",
        "cast(concat('text ', id % 50) as binary) as content", "7L as length")
    docs = documents(files)
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(i, f"text {i}") for i in range(50)]
    once = _plan(docs).rsplit("LeftAnti", 1)[1].split("BroadcastExchange")[0]
    assert "Exchange" not in once and "Aggregate" not in once
    assert sorted(r.doc_id for r in current_corpus(files, root).collect()) == list(range(1, 50, 2))
