"""Related books, saved topic models, growing vocabularies and frequent items on made-up rows."""

import math
import random

import pytest
from pyspark.sql import functions as F
from lexicor.operators.sketches import frequent_items
from lexicor.operators.tokens import kept_tokens
from lexicor.operators.vocabulary import grow


def test_grown_vocabulary_keeps_saved_numbers(spark):
    saved = spark.createDataFrame([(0, "b"), (1, "z")], "term_index long, term string")
    terms = spark.createDataFrame([(t,) for t in ["ж", "a", "b", "a", "B"]], "term string")
    grown = grow(saved, terms, partitions=3)
    want = [(0, "b", False), (1, "z", False), (2, "B", True), (3, "a", True), (4, "ж", True)]
    assert sorted(map(tuple, grown.collect())) == want
    again = grow(grown, terms)
    assert sorted((r.term_index, r.term) for r in again.collect()) == [w[:2] for w in want]
    assert [r.term_index for r in grow(saved.limit(0), terms).orderBy("term").collect()] == [0, 1, 2, 3]


def test_no_frequent_item_is_missed_when_sketches_overflow(spark):
    rng = random.Random(1)
    often = {f"often{k}": 120 + 10 * k for k in range(9)}
    items = [i for i, n in often.items() for _ in range(n)] + [f"rare{rng.randint(0, 9000)}" for _ in range(20_000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(i,) for i in items], "term string").repartition(7)
    found = {r.term for r in frequent_items(df, "term", 100, len(items), capacity=64).collect()}
    assert set(often) <= found and len(found) < 50
    assert frequent_items(df.filter(F.lit(False)), "term", 1, 0).count() == 0
