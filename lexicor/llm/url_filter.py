"""Allow and block lists for URLs, as a trie over reversed host labels and path segments.

A rule such as ``example.com/en/`` fits its host and all subdomains, where the path starts with the
rule's.  The walk goes down the host from its last label, and at each rule host down the path; of all
rules that fit, the one with the most host labels and then the longest path decides.  Of two rules
for the same place, blocking wins.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lexicor.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
         (BLOCK, "net/es/"), (BLOCK, "net/fr/"))
MAX_RULES = 1_000_000
_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass
class _Node:
    """A host label or a whole path segment; ``ends`` holds rules that end inside the next one."""

    next: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


class UrlTrie:
    def __init__(self, rules: Iterable[tuple[str, str]] = RULES, default: str = ALLOW):
        self.default, self.root = default, _Node()
        for n, (verdict, rule) in enumerate(rules):
            if n >= MAX_RULES:
                raise ValueError(f"over {MAX_RULES} rules do not fit into every executor's memory")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, rest = (slash + path).split("/")
            for segment in whole:
                node = node.next.setdefault(segment, _Node())
            if node.ends.get(rest, ("", ""))[1] != BLOCK:
                node.ends[rest] = (rule, verdict)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        """Host, path, the rule that decides (or None) and the verdict."""
        host, path = split_url(url)
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            if node.paths is not None:
                found = _longest(node.paths, path) or found
        return (host, path, *(found or (None, self.default)))


def _longest(node: _Node, path: str) -> tuple[str, str] | None:
    """The rule with the longest path that ``path`` starts with."""
    found, at = None, 0
    while node is not None:
        fits = [rest for rest in node.ends if path.startswith(rest, at)]
        if fits:
            found = node.ends[max(fits, key=len)]
        end = path.find("/", at)
        if end < 0:
            return found
        node, at = node.next.get(path[at:end]), end + 1
    return found


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z) and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def judge_urls(pages: DataFrame, trie: UrlTrie) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for the column ``url``.

    Existing columns of these names are replaced.  A URL that no rule fits, a null one included,
    has a null rule and the trie's default verdict.
    """
    names = ["host", "path", "rule", "verdict"]
    rules = pages.sparkSession.sparkContext.broadcast(trie)      # at most MAX_RULES rules

    @arrow_udf("struct<host: string, path: string, rule: string, verdict: string>")
    def judged(urls: pa.Array) -> pa.Array:
        rows = [rules.value.judge(u) for u in urls.to_pylist()]
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names)

    return pages.drop(*names).withColumn("__judged", judged("url")).select("*", "__judged.*").drop("__judged")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page, by the default rules."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), UrlTrie()).select(
        "page_id", "host", "path", "rule", "verdict")
