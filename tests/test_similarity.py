"""Set-similarity operators against brute force on small made-up sets."""
from fractions import Fraction
from itertools import combinations
from random import Random
from lexicor.operators.components import connected_components
from lexicor.operators.weights import document_frequency

# Made-up term sets: copies, near copies, a chain and unrelated documents.
SETS = {
    1: set("abcdefghij"), 2: set("abcdefghij"), 3: set("abcdefghik"), 4: set("abcdefghkl"),
    5: set("abcdefgkl"), 6: set("uvwxyz"), 7: set("uvwxyq"), 8: {"solo"}, 9: {"solo"},
    10: set("mnopqrst"), 11: set("mnopqrsu"),
}


def _doc_terms(spark):
    rows = [(d, t) for d, ts in SETS.items() for t in ts]
    return spark.createDataFrame(rows, "doc_id bigint, term string")


def _brute(t):
    out = {}
    for a, b in combinations(sorted(SETS), 2):
        j = Fraction(len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b]))
        if j >= t:
            out[(a, b)] = float(j)
    return out


def _library(spark, tmp_path, texts):
    """Tables with one made-up English file for each text, numbered from 1."""
    path = "file:/srv/library/texts/English/{}.txt"
    spark.createDataFrame([(i, path.format(i), bytearray(t, "utf-8")) for i, t in enumerate(texts, 1)],
                          "file_id bigint, path string, content binary").write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame([("English", "the")], "lang string, term string").write.parquet(f"{tmp_path}/stop_terms.parquet")
    return str(tmp_path)


def test_components_follow_chains(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (10, 11), (20, 20)],
                                  "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 10: 10, 11: 10}
