"""Personal data against plain regular expressions; all names and numbers are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from lexicor.llm.personal_data import find_personal_data, luhn, seed_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def written(text):
    return [f"{('email', 'ip', 'card', 'phone')[k]}:{a}:{b}" for k, a, b in seed_spans(text)]


def card(rng):
    """A made-up number that passes the card check."""
    start = "".join(rng.choices("0123456789", k=15))
    return next(start + d for d in "0123456789" if luhn(start + d))


def test_seeds_equal_plain_patterns():
    rng = random.Random(11)
    parts = ["a", "b.c", "@", "@", "x-y", ".", "1", "23", "255", "256", ".", ".", " ", "-", "+", "(", ")", "é", "_",
             "4111 1111 1111 1111", "10.0.0.1", "a@b.c", "+49 (30) 555-0199", "007", "%", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(20_000)]
    for text in [*texts, card(rng), "a@b.c.@d.e", "x@a.b_c@d.e", "1.2.3.4.5.6.7.8", ""]:
        assert written(text) == plain_spans(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@", "a@", "+1", "+1 ", "a@b.", "(at)", "1:", "1 ", "::1"])
def test_long_runs_take_linear_time(unit):
    from lexicor.llm.personal_data import possible_spans

    text = unit * 200_000
    possible_spans(text, seed_spans(text))


def test_contexts_lead_to_values_of_other_forms(spark, scratch):
    rng = random.Random(4)
    filler = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    some = lambda n: " ".join(rng.choices(filler, k=n))
    phone = lambda: f"{rng.randint(200, 999)} 555 {rng.randint(1000, 9999)}"
    rows = [f"{some(9)} please call me at +1 {phone()} {some(9)}" for _ in range(12)]
    rows += [f"{some(9)} write to us: {chr(97 + k)}.{k}@mail.example {some(9)}" for k in range(12)]
    odd = {100: f"{some(5)} call me at 555 0123 987 {some(5)}", 101: f"{some(5)} to us: jo (at) mail (dot) example",
           102: f"{some(5)} order 555 0124 987 {some(5)}", 103: "", 104: None, 105: f"€ {some(3)} order 555 0123 987 now",
           106: f"{rows[0]} and the number 555 0125 987"}
    copied = f"{some(4)} see file +1 202 555 0100"       # one value, however often it is repeated
    rows += [copied] * 30 + ["see file 555 0126 987"]
    table = [*enumerate(rows), *odd.items(), (None, "a@b.example"), (100, odd[100])]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in table], "doc_id long, text string, spans string, kind int")
    found = find_personal_data(docs.repartition(4), scratch + "/found").collect()
    assert len(found) == len(table)
    added = {}
    for r in found:
        text = next(t or "" for i, t in table if i == r.doc_id)
        seeds = plain_spans(text)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in seeds) for k in PATTERNS]
        assert r.base_sha256 == sha256(",".join(seeds).encode()).hexdigest()
        spans = [s.split(":") for s in r.spans.split(",") if s]
        new = [(k, text[int(a):int(b)]) for k, a, b in spans if f"{k}:{a}:{b}" not in seeds]
        assert len(new) + len(seeds) == len(spans)
        if new:
            added[r.doc_id] = new
    assert added == {100: [("phone", "555 0123 987")], 101: [("email", "jo (at) mail (dot) example")],
                     105: [("phone", "555 0123 987")]}
    assert find_personal_data(docs.limit(0), scratch + "/none").count() == 0
