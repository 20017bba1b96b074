"""Search, authorship and passages on made-up books."""

import math
import random
from collections import Counter
from statistics import fmean

import pytest

from lexicor.operators import style
from lexicor.operators.search import best_matches
from lexicor.operators.style import closest_authors


def test_search_finds_the_closest_documents(spark):
    docs = {1: "red boat", 2: "Red boat, red sail", 3: "blue sail", 4: None, 5: "", 6: "red boat", 7: "stone"}
    requests = {1: "BOAT red", 2: "red boat", 3: "unseen words", 4: None, 5: "sail sail stone"}
    found = best_matches(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                         spark.createDataFrame(list(requests.items()), "item_id long, text string"), k=2).collect()
    got = {(r.item_id, r.rank): (r.doc_id, r.matched) for r in found}
    assert got == {(1, 1): (1, 2), (1, 2): (6, 2), (2, 1): (1, 2), (2, 2): (6, 2), (5, 1): (7, 1), (5, 2): (3, 1)}
    assert [r.score for r in found if r.item_id < 3] == pytest.approx([1] * 4)
    sail, stone, blue = 2 * math.log(7 / 2), math.log(7), math.log(7)
    length = math.hypot(sail, stone)
    scores = {r.doc_id: r.score for r in found if r.item_id == 5}
    assert scores == pytest.approx({7: stone / length, 3: sail / length * (sail / 2) / math.hypot(sail / 2, blue)})


def test_search_in_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    requests = docs.withColumnRenamed("doc_id", "item_id")
    assert best_matches(docs, requests).count() == 0        # a word that all documents hold says nothing
    assert best_matches(docs.limit(0), requests).count() == 0
    assert best_matches(docs, requests.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1000, 2])
def test_authors_are_told_by_their_commonest_words(spark, monkeypatch, block):
    monkeypatch.setattr(style, "BLOCK", block)
    rng = random.Random(3)
    habits = {"Ann": "the the the of and", "Bo": "of of of the and", "Cy": "and and and of the"}
    books = [(i, "X", author, " ".join(rng.choices(words.split(), k=200)))
             for i, (author, words) in enumerate(list(habits.items()) * 4)]
    books += [(50, "X", None, " ".join(rng.choices(habits["Bo"].split(), k=200))), (51, "X", "Di", "the of and"),
              (52, "X", "Ann", ""), (60, "Y", "Ann", "the of")]
    got = {r.doc_id: r for r in closest_authors(
        spark.createDataFrame(books, "doc_id long, lang string, author string, text string"), markers=3).collect()}
    assert set(got) == {b[0] for b in books} - {52}
    assert all(got[i].nearest_author == got[i].author and got[i].nearest_delta == got[i].author_delta for i in range(12))
    assert got[50].nearest_author == "Bo" and got[50].author_delta is None
    assert got[51].nearest_author is not None and got[51].author_delta is None
    assert got[60][3:] == (None, None, None)

    share = {b[0]: [Counter(b[3].split())[m] / len(b[3].split()) for m in ("the", "of", "and")]
             for b in books if b[1] == "X" and b[3]}
    mean = [fmean(s) for s in zip(*share.values())]
    deviation = [math.sqrt(fmean((x - m) ** 2 for x in s)) for s, m in zip(zip(*share.values()), mean)]
    z = {i: [(x - m) / d for x, m, d in zip(s, mean, deviation)] for i, s in share.items()}
    others = [fmean(column) for column in zip(z[3], z[6], z[9])]
    assert got[0].author_delta == pytest.approx(fmean(abs(a - b) for a, b in zip(z[0], others)), abs=2e-9)
