"""How text filters overlap: what each one removes in every possible order.

A corpus is counted once by failure mask (which filters a document fails), language part and label.
Each part's masks form a decision diagram: a level for each filter, an edge for passing and one for
failing it, and in each node the number of documents that reach it.  The path along the passing edges
gives the steps of one filter order.  Swapping neighbouring levels, which only touches the nodes of
the two, turns the diagram into that of the next order until all have been seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.session import reliable_checkpoint
from lexicor.sources.tables import read_table

FILTERS = "ABCDE"
WORD_BREAKS = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
ODD_CHARACTERS = "[#$%&*|]"

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """Bits 0 to 3 for the filters A to D: too short, repetitive, shouting, odd characters."""
    words = F.array_remove(F.split(text, WORD_BREAKS), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [F.size(words) < LEAST_WORDS,
              F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
              capitals.cast("long") * 100 > F.length(text).cast("long") * MOST_CAPITALS_PERCENT,
              text.rlike(ODD_CHARACTERS)]
    mask = F.lit(0)
    for bit, fails in enumerate(failed):
        mask = mask + fails.cast("int") * (1 << bit)
    return mask


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by the filters that they fail.

    Bit 4 of ``mask`` is filter E: the text is also that of a document with a smaller id.  Copies
    have the same other bits, so the first document of each text says how many pass E, and no group
    of copies is ever gathered.  Null texts are empty and null languages are the part ``""``.  A row
    without an id has no smaller one and passes E; so do all rows that repeat the first one exactly.
    Of rows that share id and text but not the language, the first language counts as the original.
    """
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("__good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("__toxic"))
    text = F.coalesce("text", F.lit(""))
    seen = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("mask"),
                       F.unhex(F.md5(text.cast("binary"))).alias("text_key"))
    seen = reliable_checkpoint(seen.join(known, "doc_id", "left").select(
        "doc_id", "part", "mask", "text_key", F.coalesce("__good", F.lit(False)).alias("good"),
        F.coalesce("__toxic", F.lit(False)).alias("toxic")))
    group = ["part", "mask", "good", "toxic"]
    rows = seen.groupBy("doc_id", "text_key", *group).agg(F.count("*").alias("n"))
    first = (rows.filter("doc_id is not null").groupBy("text_key")
             .agg(F.min(F.struct("doc_id", *group, "n")).alias("f")).select("f.*").drop("doc_id")
             .unionByName(rows.filter("doc_id is null").select(*group, "n")))
    passing = first.groupBy(*group).agg(F.sum("n").alias("n"))
    everything = seen.groupBy(*group).agg(F.count("*").alias("n"))
    copy = (F.col("mask") + 16).alias("mask")
    signed = (passing.select("part", "mask", "good", "toxic", "n")
              .union(everything.select("part", copy, "good", "toxic", "n"))
              .union(passing.select("part", copy, "good", "toxic", -F.col("n"))))
    return signed.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


class Node(NamedTuple):
    """Documents, good and toxic ones that reach a node, and where passing and failing lead."""
    counts: tuple[int, int, int]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """The failure masks of one part under an order of the filters; equal nodes are kept once."""

    def __init__(self, counts: dict[int, tuple[int, int, int]], names: str):
        self.order = list(names)
        self.nodes: dict[tuple, Node] = {}
        level = [self._only(counts.get(mask, (0, 0, 0))) for mask in range(1 << len(names))]
        while len(level) > 1:      # from the last filter, the highest bit, up to the first
            half = len(level) // 2
            level = [self._only(None, p, f) for p, f in zip(level[:half], level[half:])]
        self.root = level[0]

    def _only(self, counts: tuple | None, passed: Node | None = None, failed: Node | None = None) -> Node:
        if counts is None:
            counts = tuple(a + b for a, b in zip(passed.counts, failed.counts))
        key = (counts, id(passed), id(failed))
        return self.nodes.setdefault(key, Node(counts, passed, failed))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the one below it."""
        done: dict[int, Node] = {}

        def changed(node: Node, above: int) -> Node:
            if id(node) not in done:
                passed, failed = node.passed, node.failed
                if above:
                    new = self._only(None, changed(passed, above - 1), changed(failed, above - 1))
                else:
                    new = self._only(None, self._only(None, passed.passed, failed.passed),
                                     self._only(None, passed.failed, failed.failed))
                done[id(node)] = new
            return done[id(node)]

        self.root = changed(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[str, tuple[int, int, int], int]]:
        """For each filter in order: its name, the counts that it removes, the documents it keeps."""
        found, node = [], self.root
        for name in self.order:
            found.append((name, node.failed.counts, node.passed.counts[0]))
            node = node.passed
        return found


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, to see every order of n things once."""
    if n < 2:
        return
    at_top = False                 # the last thing sweeps through the others' order, down and up
    for inner in [*adjacent_swaps(n - 1), None]:
        yield from range(n - 1) if at_top else range(n - 2, -1, -1)
        at_top = not at_top
        if inner is not None:
            yield inner + at_top


def order_steps(counts: dict[int, tuple[int, int, int]], names: str = FILTERS) -> list[tuple]:
    """``order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley`` rows.

    ``redundant`` documents fail the filter but were removed before it; ``unique_fails`` fail no other
    filter; ``shapley`` adds up what the filter removes over all orders.
    """
    diagram = Diagram(counts, names)
    orders = [("".join(diagram.order), diagram.steps())]
    for level in adjacent_swaps(len(names)):
        diagram.swap(level)
        orders.append(("".join(diagram.order), diagram.steps()))
    fails, alone, total = {}, {}, dict.fromkeys(names, 0)
    for _, steps in orders:
        fails[steps[0][0]] = steps[0][1][0]       # nothing was removed before the first
        alone[steps[-1][0]] = steps[-1][1][0]     # the last removes what passed all others
        for name, removed, _ in steps:
            total[name] += removed[0]
    return [(order, step, kept, removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2],
             total[name])
            for order, steps in orders for step, (name, removed, kept) in enumerate(steps, 1)]


def audit_orders(counts: DataFrame) -> DataFrame:
    """The steps of every filter order for each part of ``failure_counts``."""
    columns = [c.split()[0] for c in STEPS.split(", ")]

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        masks = {int(r.mask): (int(r.documents), int(r.good), int(r.toxic)) for r in part.itertuples()}
        return pd.DataFrame([(part["part"].iloc[0], *row) for row in order_steps(masks)], columns=columns)

    return counts.groupBy("part").applyInPandas(audit, STEPS)      # at most 32 rows for each part


def audit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``audit_orders`` for the whole documents table; an empty table has no parts and no rows."""
    return audit_orders(failure_counts(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "labels")))
