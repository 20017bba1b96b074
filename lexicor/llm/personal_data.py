"""Personal data in texts: what its form gives away, and what the words around it do.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual forms are found in every
text; they are the seeds.  The words around them are patterns ("call me at _").  Patterns and values
form a graph that Spark scores in rounds: a pattern is trusted for a kind when enough different values
of that kind, and few others, are found with it; a value of unknown form that a trusted pattern points
to is believed as much as its best pattern, and supports other patterns in the next round.  Copies of a
text add nothing, since each value counts once for a pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.llm.paths import new_folder
from lexicor.llm.texts import small_batches
from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

ROUNDS = 3
LEAST_VALUES = 5            # different believed values that a pattern must be found with
LEAST_TRUST = 0.6           # of a pattern, and so of the values that it points to
UNKNOWN_WEIGHT = 0.5        # how much a value of unknown kind speaks against a pattern
BROADCAST_VALUES = 500_000

CONTEXT = 60                # characters searched for the words before and after a value

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match starts at the first digit of a run, which keeps the search linear in very long runs.
_FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser forms of the same things, which count only with the right words around them.
_AT = re.compile(r"@|\(at\)|\[at\]")
_LOOSE_HOST = re.compile(r" ?[A-Za-z0-9-]{1,63}(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{1,63})*+")
_LOOSE_IP = re.compile(r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7}+(?![0-9A-Za-z:])")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20().:/-]{0,2}[0-9])++(?![0-9A-Za-z])")
_NUMBER = re.compile("[0-9]+")

FOUND = ("row long, doc_id long, found array<struct<kind: int, begin: int, stop: int, value: string, "
         "before: string, around: string, may_be: int>>")


def luhn(digits: str) -> bool:
    """The check that card numbers pass: every second digit from the right counts double."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _count_digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def _byte_value(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def seed_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, begin, stop`` of everything that its form gives away, by kind and place."""
    spans, at, done = [], text.find("@"), 0
    while at >= 0:
        begin = done + len(text[done:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if begin < at else None
        if host:
            spans.append((EMAIL, begin, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    spans += [(IP, *m.span()) for m in _FOUR_NUMBERS.finditer(text) if all(map(_byte_value, m[0].split(".")))]
    for m in _DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append((CARD, *m.span()))
    if "+" in text:
        spans += [(PHONE, *m.span()) for m in _PLUS_NUMBER.finditer(text) if 9 <= _count_digits(m[0]) <= 15]
    return spans


def possible_spans(text: str, seeds: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """``kinds, begin, stop`` of what may be personal data beside the seeds; bit k stands for kind k."""
    text = _without(text, seeds)
    spans, done = [], 0
    for at in _AT.finditer(text):
        left = text[done:at.start()]
        left = left[:-1] if left.endswith(" ") and at[0] != "@" else left
        begin = done + len(left.rstrip(_LOCAL))
        host = _LOOSE_HOST.match(text, at.end()) if begin < done + len(left) else None
        if host and (at[0] != "@" or host[0][0] != " "):
            spans.append((1 << EMAIL, begin, host.end()))
        done = host.end() if host else at.end()
    text = _without(text, spans)
    if text.count(":") > 2:
        spans += [(1 << IP, *m.span()) for m in _LOOSE_IP.finditer(text)]
        text = _without(text, spans)
    for m in _LOOSE_NUMBER.finditer(text):
        digits = _count_digits(m[0])
        kinds = (7 <= digits <= 15) << PHONE | (12 <= digits <= 19) << CARD
        if kinds:
            spans.append((kinds, *m.span()))
    return spans


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with other characters in place of the spans, which may overlap."""
    parts, done = [], 0
    for begin, stop in sorted(s[1:] for s in spans):
        if stop > done:
            begin = max(begin, done)
            parts += [text[done:begin], "\0" * (stop - begin)]
            done = stop
    return "".join([*parts, text[done:]]) if parts else text


def _patterns(text: str, begin: int, stop: int) -> tuple[str | None, str | None]:
    """The two words before a span, and the words on both sides; numbers in them are all alike."""
    left = _NUMBER.sub("0", text[max(0, begin - CONTEXT):begin].lower()).split()[-2:]
    right = _NUMBER.sub("0", text[stop:stop + CONTEXT].lower()).split()[:1]
    return (" ".join(left) + " _" if len(left) == 2 else None,
            f"{left[-1]} _ {right[0]}" if left and right else None)


def find_in_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Seeds (``kind`` 0 to 3) and possible values (-1) of every text, written to the new folder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("found", pa.list_(pa.struct(
            [("kind", pa.int32()), ("begin", pa.int32()), ("stop", pa.int32()), ("value", pa.string()),
             ("before", pa.string()), ("around", pa.string()), ("may_be", pa.int32())])))])
        for batch in small_batches(batches, 1):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                seeds = seed_spans(text)
                spans = [(kind, 1 << kind, a, b) for kind, a, b in seeds]
                spans += [(-1, may_be, a, b) for may_be, a, b in possible_spans(text, seeds)]
                found = []
                for kind, may_be, a, b in spans:
                    value = text[a:b].lower() if may_be & 3 else "".join(_NUMBER.findall(text[a:b]))
                    before, around = _patterns(text, a, b)
                    found.append({"kind": kind, "begin": a, "stop": b, "value": value, "before": before,
                                  "around": around, "may_be": may_be})
                out.append({"row": row, "doc_id": doc_id, "found": found})
                row += 1
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    docs.select("doc_id", "text").mapInArrow(run, FOUND).write.parquet(folder)
    return docs.sparkSession.read.schema(FOUND).parquet(folder)


def trusted_patterns(links: DataFrame, believed: DataFrame) -> DataFrame:
    """``pattern, kind, trust`` of patterns that point to one kind, given what is believed so far."""
    votes = links.join(believed, "value", "left").groupBy("pattern").agg(
        F.count("*").alias("values"), F.count("kind").alias("known"), F.coalesce(F.sum("belief"), F.lit(0)).alias("all"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("belief"))), F.lit(0)).alias(f"sum{k}") for k in range(4)],
        *[F.count(F.when(F.col("kind") == k, 1)).alias(f"n{k}") for k in range(4)])
    against = (F.col("values") - F.col("known")) * UNKNOWN_WEIGHT + F.lit(0.5)
    best = F.array_max(F.array(*[F.struct(F.col(f"sum{k}").alias("sum"), F.col(f"n{k}").alias("n"),
                                          F.lit(k).alias("kind")) for k in range(4)]))
    return votes.select("pattern", best.alias("b"), (F.col("all") + against).alias("weight")).select(
        "pattern", "b.kind", (F.col("b.sum") / F.col("weight")).alias("trust"), "b.n").filter(
        (F.col("n") >= LEAST_VALUES) & (F.col("trust") >= LEAST_TRUST)).drop("n")


def believed_values(found: DataFrame) -> DataFrame:
    """``value, kind, belief`` of all seeds and of what patterns have led to, after ``ROUNDS`` rounds."""
    each = found.select(F.explode("found").alias("f")).select("f.*")
    seeds = reliable_checkpoint(each.filter("kind >= 0").groupBy("value").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("belief")))
    links = reliable_checkpoint(each.select(F.explode(F.array("before", "around")).alias("pattern"), "value", "may_be")
                                .filter("pattern is not null").groupBy("pattern", "value")
                                .agg(F.bit_or("may_be").alias("may_be")))
    believed = seeds
    for _ in range(ROUNDS):
        patterns = reliable_checkpoint(trusted_patterns(links, believed))
        led_to = (links.join(broadcast_if_small(patterns, BROADCAST_VALUES), "pattern")
                  .filter(F.expr("may_be & shiftleft(1, kind)") != 0)
                  .groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("b"))
                  .select("value", "b.kind", F.col("b.trust").alias("belief")))
        believed = reliable_checkpoint(seeds.union(led_to.join(seeds, "value", "left_anti")))
    return believed


def personal_spans(found: DataFrame, believed: DataFrame) -> DataFrame:
    """``row, doc_id, seeds, spans``: arrays of ``kind, begin, stop`` by kind and place.

    ``spans`` has all seeds, and the possible values that are believed to be personal data.
    """
    span = "struct(f.kind as kind, f.begin as begin, f.stop as stop)"
    seeds = F.array_sort(F.expr(f"transform(filter(found, f -> f.kind >= 0), f -> {span})"))
    possible = found.select("row", F.explode(F.filter("found", lambda f: f["kind"] < 0)).alias("f")).select(
        "row", "f.value", "f.begin", "f.stop", "f.may_be")
    added = (possible.join(broadcast_if_small(believed, BROADCAST_VALUES), "value")
             .filter(F.expr("may_be & shiftleft(1, kind)") != 0)
             .groupBy("row").agg(F.collect_list(F.struct("kind", "begin", "stop")).alias("added")))
    return found.select("row", "doc_id", seeds.alias("seeds")).join(added, "row", "left").select(
        "row", "doc_id", "seeds",
        F.coalesce(F.array_sort(F.concat("seeds", "added")), F.col("seeds")).alias("spans"))


def _written(spans: str):
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["begin"].cast("string"), s["stop"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, the number of seeds of each kind, their hash, and all ``spans`` as text.

    Spans are written ``kind:begin:stop``, counted in characters.  Null texts are empty; each row is
    judged by itself, repeated or not; rows without an id keep their null.
    """
    found = find_in_texts(docs, folder)
    spans = personal_spans(found, believed_values(found))
    counts = [F.size(F.expr(f"filter(seeds, s -> s.kind = {k})")).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_written("seeds").cast("binary"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``find_personal_data`` for the whole documents table."""
    return find_personal_data(read_table(spark, tables_dir, "documents"), new_folder(spark, "personal-data"))
