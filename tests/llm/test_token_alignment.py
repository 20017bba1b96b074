"""Token alignment against encoding whole texts and comparing all tokens one by one."""

import os
import random
from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from lexicor.llm import token_alignment
from lexicor.llm.token_alignment import align_documents, group_numbers, overlaps, pair_counts, score_links


@cache
def plain_tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    by_bytes = Tokenizer.from_file(folder + "/" + token_alignment.BYTE_FILE)
    by_bytes.encode_special_tokens = True
    return by_bytes, SentencePieceProcessor(model_file=folder + "/" + token_alignment.PIECE_FILE)


def plain_tokens(text):
    """Ids and ends of both tokenizers' tokens, or None where their bytes differ from the text."""
    if not text:
        return None
    by_bytes, pieces = plain_tokenizers()
    found = by_bytes.encode(" " + text, add_special_tokens=False)
    ids = pieces.encode(text)
    spelled = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in zip(ids, map(pieces.id_to_piece, ids))]
    if decoders.ByteLevel().decode(found.tokens) != " " + text or b"".join(spelled) != (" " + text).encode():
        return None
    # a byte-level token has one character for each byte
    return found.ids, np.cumsum([len(t) for t in found.tokens]).tolist(), ids, np.cumsum([len(s) for s in spelled]).tolist()


def plain_alignment(rows):
    tokens = [(i, plain_tokens(t)) for i, t in rows]
    links, counts = [], Counter()
    for _, found in tokens:
        a, a_ends, b, b_ends = found or ([], [], [], [])
        at = {end: i for i, end in zip(a, a_ends)}
        links.append([(at[end], i) for i, end in zip(b, b_ends) if end in at])
        counts.update(links[-1])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for (doc_id, found), mine in zip(tokens, links):
        a, a_ends, b, b_ends = found or ([], [], [], [])
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        out.append((doc_id, len(a), len(b), len(groups), len(mine), sum(counts[p] == most[p[1]] for p in mine),
                    sum(counts[p] for p in mine), sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


def made_up_texts():
    """Nonsense and odd characters, made up for this test."""
    rng = random.Random(5)
    parts = ["the", "house", "Ünï", "дом", "文字", "🙂", "  ", "   ", "\n", "\n\n ", "\t", " ", "　x", "<|endoftext|>",
             "don't", "3.14", "é", "\x1c", "</s>", "<0x0A>", "a" * 40, " ", "--", "naïve", "\x85", "«x»"]
    texts = [rng.choice(["", " ", "  "]).join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(250)]
    return texts + ["", None, " ", "  ", "\n", "ends in space ", "has ▁ inside", "same words", "same words",
                    " starts with one", "x" * 3000, "\u0000", "long text, " * 3000]


def test_alignment_equals_comparing_all_tokens(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 1000)
    rows = [(k // 2 if k < 6 else k, t) for k, t in enumerate(made_up_texts())] + [(None, "no id")]
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], "doc_id long, text string, a string, row int")
    aligned = align_documents(docs.repartition(3), scratch + "/aligned")
    found = score_links(aligned, pair_counts(aligned)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_alignment(rows)))
    none = align_documents(docs.limit(0), scratch + "/none")
    assert score_links(none, pair_counts(none)).count() == 0


def test_long_texts_are_aligned_in_blocks(monkeypatch):
    texts = [t for t in made_up_texts() if t]
    whole = [token_alignment.aligner().align(t) for t in texts]
    monkeypatch.setattr(token_alignment, "BLOCK", 7)
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 5)
    for text, before in zip(texts, whole):
        for x, y in zip(before, token_alignment.aligner().align(text)):
            assert np.array_equal(x, y), text


def test_groups_and_overlaps_of_ranges():
    assert group_numbers(np.array([0, 2, 5, 0, 3, 5]), np.array([2, 5, 9, 3, 5, 9])).tolist() == [0, 0, 1, 0, 0, 1]
    a, b = overlaps(np.array([2, 5, 9]), np.array([3, 5, 9]))
    assert list(zip(a, b)) == [(0, 0), (1, 0), (1, 1), (2, 2)]
