"""The filter audit against applying the filters to small made-up documents in every order."""

import re
from itertools import permutations

import pytest

from lexicor.llm.filter_audit import adjacent_swaps, audit_orders, failure_counts

DOCS = "doc_id long, text string, lang string, good string, mask int"


def plain_failures(rows, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}


def plain_audit(rows, labels):
    failures = [(lang or "", *labels.get(i, (None, None)), plain_failures(rows, i, t)) for i, t, lang in rows]
    out = {}
    for part in {f[0] for f in failures}:
        mine, total = [f for f in failures if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                removed = [f for f in left if f[3][name]]
                left = [f for f in left if not f[3][name]]
                total[name] += len(removed)
                failing = [f for f in mine if f[3][name]]
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(sum(f[3].values()) == 1 for f in failing),
                    sum(f[1] == 1 for f in removed), sum(f[2] == 1 for f in removed), name]
        for key in [k for k in out if k[0] == part]:
            out[key][-1] = total[out[key][-1]]
    return out


def test_swaps_show_every_order_once():
    order, seen = list("abcde"), {"abcde"}
    for k in adjacent_swaps(5):
        order[k], order[k + 1] = order[k + 1], order[k]
        seen.add("".join(order))
    assert len(seen) == 120 == len(list(adjacent_swaps(5))) + 1


@pytest.mark.parametrize("empty", [False, True])
def test_every_order_equals_filtering_in_turn(spark, empty):
    long = " ".join(f"w{k}" for k in range(250))
    texts = [long, long, long, long + " A|b", "SHOUT " * 220, "two words", "two words", "", None, " \t ", "x" * 50_000,
             "ß Ä " * 300, long + " " + "Z" * 90, "a # b", "a # b", "\u0000"]
    rows = [(3 * k % 17, t, [None, "en", "de", ""][k % 4]) for k, t in enumerate(texts)]
    rows += [(40, "two words", "en"), (41, long, "de"), (41, long, "de"), (None, long, "en"), (0, long, None)]
    rows = [] if empty else rows
    labels = {0: (1, 0), 3: (0, 1), 6: (1, None), 40: (1, 1), 41: (None, 1), 99: (1, 1)}
    docs = spark.createDataFrame([(*r, "clash", 7) for r in rows], DOCS).repartition(3)
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: list(r)[3:] for r in audit_orders(failure_counts(docs, marks)).collect()}
    assert found == plain_audit(rows, labels)
