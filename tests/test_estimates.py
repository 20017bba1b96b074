"""Jobs without a fixed answer: error bounds against exact counts, held-out
accuracy, and round trips of written reports."""

import glob

import pytest

from lexicor.plans import approx_jobs, stats_jobs, text_jobs
from lexicor.plans.inputs import corpus
from lexicor.functions.text import tokens


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_heavy_hitters_within_bounds(spark, folder):
    kept = text_jobs.remove_stopwords(spark, folder)
    docs = text_jobs.tokenize_documents(spark, folder).select("doc_id", "lang")
    exact = kept.join(docs, "doc_id").groupBy("lang", "term").count().collect()
    counts, totals = {}, {}
    for r in exact:
        counts.setdefault(r.lang, {})[r.term] = r["count"]
        totals[r.lang] = totals.get(r.lang, 0) + r["count"]
    got = {}
    for r in approx_jobs.approx_top_terms_per_language(spark, folder).collect():
        got.setdefault(r.lang, {})[r.term] = r.count_estimate
    for lang, terms in counts.items():
        t = totals[lang]
        c20 = sorted(terms.values(), reverse=True)[min(19, len(terms) - 1)]
        returned = got.get(lang, {})
        assert len(returned) <= 20
        assert all(abs(v - terms[term]) <= 0.001 * t for term, v in returned.items())
        assert all(term in returned for term, c in terms.items() if c >= c20 + 0.002 * t)
        assert all(terms[term] >= c20 - 0.002 * t for term in returned)


def test_quantile_estimates_within_rank_error(spark, folder):
    lengths = {}
    for r in text_jobs.tokenize_documents(spark, folder).collect():
        lengths.setdefault(r.lang, []).append(len(r.tokens))
    for r in approx_jobs.approx_document_length_quantiles(spark, folder).collect():
        values = lengths[r.lang]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            below = sum(1 for x in values if x < v) / len(values)
            assert below - 0.01 <= q <= share + 0.01


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {r.lang: r.terms for r in stats_jobs.language_corpus_stats(spark, folder).collect()}
    for r in approx_jobs.approx_distinct_terms_per_language(spark, folder).collect():
        assert abs(r.terms_estimate - exact[r.lang]) <= 0.05 * max(exact[r.lang], 1)
