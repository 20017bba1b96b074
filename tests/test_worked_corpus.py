"""The five-document worked corpus and the edge cases of weighting and indexing."""

import math

import pytest
from lexicor.operators import weights as w
from lexicor.operators.tokens import kept_tokens, preprocess
from lexicor.operators.vocabulary import number_in_order
from lexicor.plans.features import term_space

DOCS = [
    (1, "English", "The cat  sat.\nThe CAT ran"),
    (2, "English", "the dog, the cat"),
    (3, "German", "Die Katze und the cat"),
    (4, "Ukrainian", "і кіт і"),
    (5, "English", "The the"),
]
STOP = [("English", "the"), ("German", "die"), ("German", "und")]


@pytest.fixture()
def worked(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, lang string, text string")
    stop = spark.createDataFrame(STOP, "lang string, term string")
    return docs, stop


def test_vectors_of_worked_corpus(worked):
    docs, stop = worked
    space = term_space(docs, stop, partitions=3)
    vocab = [r.term for r in space.stats.orderBy("term_index").collect()]
    assert vocab == ["cat", "dog,", "katze", "ran", "sat.", "the", "кіт", "і"]
    assert space.vocab_size == 8
    got = {r.doc_id: dict(zip(r.indices, r.weights)) for r in space.vectors().collect()}
    ln53, ln5 = math.log(5 / 3), math.log(5)
    want = {1: {0: 2 * ln53, 3: ln5, 4: ln5}, 2: {0: ln53, 1: ln5},
            3: {0: ln53, 2: ln5, 5: ln5}, 4: {6: ln5, 7: 2 * ln5}}
    assert got.keys() == want.keys()
    for doc, entries in want.items():
        assert got[doc].keys() == entries.keys()
        for i, v in entries.items():
            assert got[doc][i] == pytest.approx(v, rel=1e-12)
    for r in space.vectors().collect():
        assert list(r.indices) == sorted(r.indices)


def test_preprocess_keeps_every_document(worked):
    docs, stop = worked
    got = {r.doc_id: list(r.tokens) for r in preprocess(docs, stop).collect()}
    assert got == {1: ["cat", "sat.", "cat", "ran"], 2: ["dog,", "cat"], 3: ["katze", "the", "cat"],
                   4: ["і", "кіт", "і"], 5: []}


def test_term_in_every_document_scores_zero(spark):
    docs = spark.createDataFrame([(1, "X", "a b"), (2, "X", "a c")], "doc_id bigint, lang string, text string")
    stop = spark.createDataFrame([], "lang string, term string")
    space = term_space(docs, stop)
    scores = {(r.doc_id, r.term): r.tf_idf for r in space.scores().collect()}
    assert scores[(1, "a")] == 0.0 and scores[(2, "a")] == 0.0
    assert "a" in [r.term for r in space.stats.collect()]


def test_code_point_order_and_numbering(spark):
    # Made-up terms spread over several range partitions, including U+FF5E and U+1F600.
    terms = ["\U0001f600", "～", "zebra", "Zebra", "ärger", "a", "кіт", "i̇", "b,", "10", "9"]
    terms += [f"w{i:04d}" for i in range(300)]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    numbered = {r.term: r.term_index for r in number_in_order(df, "term", partitions=7).collect()}
    assert sorted(numbered.values()) == list(range(len(terms)))
    assert [t for t, _ in sorted(numbered.items(), key=lambda kv: kv[1])] == sorted(terms)
    assert numbered["～"] < numbered["\U0001f600"]


def test_subset_of_zero_means_all_documents(worked):
    from lexicor.plans.text_jobs import first_documents

    docs, _ = worked
    assert first_documents(docs, 0).count() == 5
    assert [r.doc_id for r in first_documents(docs, 2).collect()] == [1, 2]


def test_default_stop_lists_cover_six_languages(spark):
    from lexicor.sources.stopwords import SPARK_LIST_NAMES, spark_default_stopwords

    table = spark_default_stopwords(spark)
    langs = {r.lang for r in table.select("lang").distinct().collect()}
    assert langs == set(SPARK_LIST_NAMES)
    english = {r.term for r in table.filter("lang = 'English'").collect()}
    assert {"the", "and", "of"} <= english
    assert table.count() == table.distinct().count()
