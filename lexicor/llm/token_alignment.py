"""Which tokens of two tokenizers stand for the same bytes, and how often each pair does.

Tokens are byte ranges.  All ranges of both tokenizers are sorted by start, and the running maximum of
their ends shows where a group closes: at the next start that reaches it.  Within a group the ranges
that overlap are expanded into pairs, and those that also end together are links.

Neither tokenizer merges across a space between two words, so a group never does either.  A process
therefore aligns each word once, many new ones at a time, and remembers the result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexicor.llm.paths import new_folder
from lexicor.llm.texts import small_batches
from lexicor.session import broadcast_if_small, reliable_checkpoint
from lexicor.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_WORDS = 500_000            # words a process remembers, and their characters in all; over
KNOWN_CHARACTERS = 20_000_000    # either it starts afresh
BLOCK = 1 << 22                  # characters of a text taken apart together
BROADCAST_PAIRS = 1_000_000      # at most some 50 MB

# A word follows its space.  A space after another one or before other white space starts none.
_WORD = re.compile(r" ([^ ]*+(?:(?:(?<= ) | (?!\S))[^ ]*+)*+)")
_NEXT_WORD = re.compile(r"(?<=[^ ]) (?=\S)")

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, times array<int>")

_aligners: dict[tuple[str, str], "Aligner"] = {}


def group_numbers(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each byte range, numbered by place; ranges that touch only at a border part."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reached[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    return groups


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping ranges of two gapless sequences, given by where their ranges end."""
    borders = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    borders = borders[np.diff(borders, append=-1) != 0]
    return np.searchsorted(a_ends, borders), np.searchsorted(b_ends, borders)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Aligns texts with a space before them, as encoded by a byte-level and a piece tokenizer."""

    def __init__(self, byte_path: str, piece_path: str):
        self.by_bytes = Tokenizer.from_file(byte_path)
        self.by_bytes.encode_special_tokens = True
        self.by_pieces = SentencePieceProcessor(model_file=piece_path)
        alphabet = _byte_alphabet()
        n_a, n_b = self.by_bytes.get_vocab_size(), self.by_pieces.get_piece_size()
        pieces = [self.by_pieces.id_to_piece(i) for i in range(n_b)]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{piece_path}: pieces reach across spaces, so words can't be aligned alone")
        self.a_bytes = [bytes(alphabet.get(c, 32) for c in self.by_bytes.id_to_token(i) or "") for i in range(n_a)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.by_pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # how an id is written: an A id inside and at the end of its group's A ids, then the same for B
        self.written = [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]
        self.written_size = np.array(list(map(len, self.written)))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}              # words without the space before them
        self.characters = 0
        self.groups: list[str] = []                  # each word's groups as text
        self.sizes = np.zeros((0, 4), np.int64)      # numbers of A tokens, B tokens, groups, links
        self.first = np.zeros(0, np.int64)           # of a word's links in pairs
        self.pairs = np.zeros(0, np.int64)           # A id << 32 | B id

    def prepare(self, texts: list[str]) -> None:
        """Learn most new words of many texts at once, which is faster than text by text."""
        words = set(" ".join(texts).split(" "))
        self._learn_new([w for w in words if w and not w[0].isspace()])

    def _learn_new(self, words: list[str]) -> None:
        new = set(words).difference(self.known)
        if new and (len(self.known) > KNOWN_WORDS or self.characters > KNOWN_CHARACTERS):
            self._forget()
            new = set(words)
        if new:
            self._learn(list(new))

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All A ids, all B ids, and how many B ids each word has.

        The A ids of words are those of their text in one piece, unless one ends in white space.
        """
        if any(w[-1:].isspace() for w in words):
            a = [i for w in words for i in self.by_bytes.encode(" " + w, add_special_tokens=False).ids]
        else:
            a = self.by_bytes.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids
        b = self.by_pieces.encode(words, num_threads=1)
        n_b = np.fromiter(map(len, b), np.int64, len(b))
        return np.array(a, np.int64), np.fromiter(chain.from_iterable(b), np.int64, n_b.sum()), n_b

    def _learn(self, words: list[str]) -> None:
        spaced = [w for w in words if w[-1:].isspace()]
        if spaced and len(spaced) < len(words):
            self._learn(spaced)
            words = [w for w in words if not w[-1:].isspace()]
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a, b, n_b = self._encode(words)
        spelled = (" " + " ".join(words)).encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            if len(words) > 1:
                half = len(words) // 2
                self._learn(words[:half])
                self._learn(words[half:])
                return
            a, b, n_b = a[:0], b[:0], np.zeros(1, np.int64)      # a word that can't be aligned
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        group = group_numbers(np.concatenate([a_ends - self.a_size[a], b_ends - self.b_size[b]]),
                              np.concatenate([a_ends, b_ends]))
        last = np.concatenate([np.diff(g, append=-1) != 0 for g in (group[:len(a)], group[len(a):])])
        n_a, of_b = len(self.a_bytes), np.repeat((0, 1), (len(a), len(b)))
        codes = np.concatenate([a + last[:len(a)] * n_a, b + 2 * n_a + last[len(a):] * len(self.b_bytes)])
        codes = codes[np.lexsort((of_b, group))]
        text = "".join(map(self.written.__getitem__, codes.tolist()))
        # the groups of a word end where its last B token ends
        tokens = np.searchsorted(a_ends, word_ends, "right") + np.cumsum(n_b)
        at = np.concatenate(([0], np.cumsum(self.written_size[codes])))[np.concatenate(([0], tokens))].tolist()
        links_a, links_b = overlaps(a_ends, b_ends)
        together = a_ends[links_a] == b_ends[links_b]
        links_a, links_b = links_a[together], links_b[together]
        group_ends = a_ends[last[:len(a)]]
        counts = [np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0)
                  for ends in (a_ends, b_ends, group_ends, a_ends[links_a])]
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += [text[i:j - 1] for i, j in zip(at, at[1:])]
        self.characters += len(spelled)
        self.first = np.append(self.first, len(self.pairs) + np.cumsum(counts[3]) - counts[3])
        self.pairs = np.append(self.pairs, a[links_a] << 32 | b[links_b])
        self.sizes = np.concatenate([self.sizes, np.stack(counts, axis=1)])

    def align(self, text: str | None) -> tuple[np.ndarray, str, np.ndarray, np.ndarray]:
        """Numbers of A tokens, B tokens, groups and links; the groups' hash; linked pairs, how often.

        All are zero or empty for an empty text, and where the bytes of either tokenizer's tokens
        are not those of the text.
        """
        nothing = np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return nothing
        sizes, digest, pairs, times = np.zeros(4, np.int64), sha256(), [], []
        for words in _blocks(" " + text):
            self._learn_new(words)
            numbers = list(map(self.known.__getitem__, words))
            found = self.sizes[numbers]
            if not found[:, 0].all():
                return nothing
            if sizes[0]:
                digest.update(b";")
            digest.update(";".join(map(self.groups.__getitem__, numbers)).encode())
            n = found[:, 3]
            after = np.cumsum(n)
            links = self.pairs[np.repeat(self.first[numbers] - (after - n), n) + np.arange(after[-1])]
            once, count = np.unique(links, return_counts=True)
            sizes += found.sum(axis=0)
            pairs.append(once)
            times.append(count)
        if len(pairs) > 1:
            once, where = np.unique(np.concatenate(pairs), return_inverse=True)
            return sizes, digest.hexdigest(), once, np.bincount(where, np.concatenate(times)).astype(np.int64)
        return sizes, digest.hexdigest(), pairs[0], times[0]


def _blocks(text: str) -> Iterator[list[str]]:
    """The words of a text that starts with a space, some megabytes at a time."""
    begin = 0
    while begin < len(text):
        cut = _NEXT_WORD.search(text, begin + BLOCK) if len(text) - begin > BLOCK else None
        end = cut.start() if cut else len(text)
        yield _WORD.findall(text[begin:end] if begin or cut else text)
        begin = end


def aligner(folder: str | None = None) -> Aligner:
    """The process's aligner for the two tokenizer files of a folder, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def align_documents(docs: DataFrame, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align every text, write the result to the new folder, and return it as a table.

    One row for each row of ``docs`` (``row`` numbers them): how many tokens, groups and links it has, the
    SHA-256 of its groups written as ``a1,a2|b1;a3|b2``, and its linked ids ``a`` and ``b`` with how
    many ``times`` each pair occurs.  Null and empty texts have no tokens and an empty hash, and so have
    texts that a tokenizer does not give back byte for byte.
    """
    types = [pa.int64()] * 6 + [pa.string()] + [pa.list_(pa.int32())] * 3
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, row = aligner(tokenizers), TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, 1, 1 << 21):
            rows, texts = [], batch.column(1).to_pylist()
            if len(texts) > 1:
                both.prepare([t for t in texts if t])
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                sizes, digest, pairs, times = both.align(text)
                rows.append((row, doc_id, *sizes.tolist(), digest, (pairs >> 32).astype(np.int32),
                             (pairs & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)))
                row += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    docs.select("doc_id", "text").mapInArrow(run, ALIGNED).write.parquet(folder)
    return docs.sparkSession.read.schema(ALIGNED).parquet(folder)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: links of each id pair in all documents; is that the most for ``b``?"""
    pairs = reliable_checkpoint(_links(aligned).groupBy("a", "b").agg(F.sum("times").alias("count")))
    most = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def _links(aligned: DataFrame) -> DataFrame:
    return aligned.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("l")).select(
        "row", "l.a", "l.b", F.col("l.times").cast("long").alias("times"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are the most common for their B id, and ``count_sum``.

    The pair counts are broadcast while they are few.  Beyond that the links are joined by shuffle,
    where adaptive execution splits very common pairs.
    """
    sums = _links(aligned).join(broadcast_if_small(counts, BROADCAST_PAIRS), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the whole documents table and compare each link with the counts of the whole corpus."""
    aligned = align_documents(read_table(spark, tables_dir, "documents"), new_folder(spark, "token-alignment"))
    return score_links(aligned, reliable_checkpoint(pair_counts(aligned)))
