"""Decoding, lower-casing, tokenising and path rules against plain Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexicor.functions import paths
from lexicor.functions.text import counted, decode_utf8, tokens

SEPARATORS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
# Made-up text fragments for the tests, mixing scripts, case and punctuation.
PIECES = ["cat", "CAT", "the,", "İstanbul", "ΣΟΦΟΣ", "ΟΔΟΣ.", "кіт", "a​b", "﻿x", "~",
          "\U0001f600", "dog!", "�", "ß"]


def _tokens_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.tok for r in df.orderBy("i").select(tokens(F.col("t")).alias("tok")).collect()]


def test_tokens_match_python_split(spark):
    texts = ["", "   ", "The cat  sat.\nThe CAT ran", " lead and trail　",
             "a​b c﻿d", "ΣΟΦΟΣ ΟΔΟΣ.", "İ i", "x\u0085y\u001fz", None]
    got = _tokens_of(spark, texts)
    assert got == [(t or "").lower().split() for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(PIECES), st.text(alphabet=SEPARATORS, max_size=3)), max_size=12))
def test_tokens_law(spark, parts):
    text = "".join(p + s for p, s in parts)
    [got] = _tokens_of(spark, [text])
    assert got == text.lower().split()
    assert all(t and not any(c in SEPARATORS for c in t) for t in got)
    assert "".join(got) == "".join(c for c in text.lower() if c not in SEPARATORS)


def test_decoding_replaces_maximal_invalid_subparts(spark):
    cases = [b"ok", b"\xe2\x82", b"a\xe2\x82b", b"\xf0\x80\x80", b"\xed\xa0\x80", b"\xff\xfe",
             b"\xef\xbb\xbfbom", b"caf\xe9", b"\xe2\x82\xe2\x82\xac", b""]
    df = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(cases)], "i int, b binary")
    got = [r.t for r in df.orderBy("i").select(decode_utf8(F.col("b")).alias("t")).collect()]
    assert got == [c.decode("utf-8", "replace") for c in cases]


def test_language_from_path(spark):
    rows = [("texts/German/myfile.txt", "German"), ("file:/srv/library/texts/Old Norse/a+b c.txt", "Old Norse"),
            ("nofolder.txt", None), ("file:/srv/library/texts/top.txt", "texts")]
    df = spark.createDataFrame(rows, "p string, want string")
    for r in df.select(paths.language_from_path(F.col("p")).alias("got"), "want").collect():
        assert r.got == r.want


def test_skip_reasons(spark):
    root = "file:/srv/library/texts"
    rows = [
        (f"{root}/top.txt", "root"), (f"{root}/English/deep/d.txt", "nested"),
        (f"{root}/English/_u.txt", "hidden"), (f"{root}/English/.h.txt", "hidden"),
        (f"{root}/English/X.TXT", "not_txt"), (f"{root}/English/desktop.ini", "not_txt"),
        (f"{root}/English/Title, (x) - Au Thor.txt", None), ("file:/elsewhere/a/b.txt", "outside_root"),
    ]
    df = spark.createDataFrame(rows, "p string, want string")
    for r in df.select(paths.skip_reason(F.col("p"), root).alias("got"), "want").collect():
        assert r.got == r.want


def test_author_from_path(spark):
    rows = [("file:/x/English/Tale [3] - Ana B. Cole.txt", "Ana B. Cole"),
            ("file:/x/English/A - B - C.txt", "C"), ("file:/x/English/NoAuthor.txt", None)]
    df = spark.createDataFrame(rows, "p string, want string")
    for r in df.select(paths.author_from_path(F.col("p")).alias("got"), "want").collect():
        assert r.got == r.want


def test_values_are_counted_within_their_row(spark):
    rows = spark.createDataFrame([(["b", "a", "b"],), ([],), (["a"],)], "items array<string>")
    got = [[tuple(x) for x in r.c] for r in rows.select(counted("items").alias("c")).collect()]
    assert got == [[("a", 1), ("b", 2)], [], [("a", 1)]]
