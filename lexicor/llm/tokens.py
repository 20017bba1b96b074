"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library.

Running text repeats its words, so each executor process encodes a word once and remembers its ids.
Texts are taken apart, looked up and put together again as arrays, without a Python step per word.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lexicor.llm.texts import SPACE, groups_of_bytes, text_bytes, word_hashes, words_in

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
KNOWN_WORDS = 1_000_000     # words a process remembers (some 40 MB); over that it starts afresh
KNOWN_PARTS = 200_000       # and their letter runs, which words with other punctuation share
BYTES_AT_ONCE = 1 << 22

# The tokenizer's own split pattern for text in ASCII and Latin-1 letters, which need no other
# normalising than lower case.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the words it has met by a 64-bit hash.

    This gives the ids of encoding the whole text, for tokenizers that drop white space and never
    merge across it; any other is refused.  Where a text holds an added token such as
    ``<|endoftext|>``, it gets that token's id, as in plain encoding.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        spaced = any(re.search(r"\s", t) for t in added)
        if spaced or self.ids("a b\tc\nd") != [i for w in "abcd" for i in self.ids(w)]:
            raise ValueError(f"{path}: this tokenizer keeps white space; words can't be encoded alone")
        # the vocabulary writes each byte as one printable character
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.parts: dict[str, list[int]] = {}
        probe = "Été, it's 12 ÜBER-naïve don't!"
        self.simple = [i for w in probe.split() for i in self._simple_ids(w)] == self.ids(probe)
        self._forget()

    def _forget(self) -> None:
        self.parts = {}
        self.hashes = np.zeros(0, np.uint64)      # sorted; entry k has ids[first[k]:first[k] + n[k]]
        self.first = np.zeros(0, np.int64)
        self.n = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _simple_ids(self, word: str) -> list[int]:
        """Ids of a word that matches ``_SIMPLE``, by the tokenizer's model alone."""
        out: list[int] = []
        for part in _PARTS.findall(word.lower()):
            ids = self.parts.get(part)
            if ids is None:
                if len(self.parts) >= KNOWN_PARTS:
                    self.parts.clear()
                spelled = "".join([self.letters[b] for b in part.encode()])
                ids = self.parts[part] = [t.id for t in self.model.tokenize(spelled)]
            out += ids
        return out

    def _word_ids(self, word: bytes) -> list[int]:
        text = word.decode("utf-8", "replace")
        if self.simple and _SIMPLE.fullmatch(text) and not self.added.search(text.lower()):
            return self._simple_ids(text)
        return self.ids(text)

    def encode(self, flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a flat byte array in one piece, and where each text's ids start."""
        parts, counts = [], np.zeros(len(at) - 1, np.int64)
        for first, last in groups_of_bytes(at, BYTES_AT_ONCE):
            for cut in _cuts(flat, at[first:last + 1]):
                ids, n = self._encode(flat, cut)
                parts.append(ids)
                counts[first:last] += n
        return (np.concatenate(parts) if parts else np.zeros(0, np.uint32),
                np.concatenate(([0], np.cumsum(counts))))

    def _encode(self, flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, starts, stops, texts = words_in(flat, at)
        hashes = word_hashes(text, starts, stops)
        unique, where, number = np.unique(hashes, return_index=True, return_inverse=True)
        slot = self._slots(unique, text, starts[where], stops[where])
        slot = slot[number]
        n = self.n[slot]
        after = np.concatenate(([0], np.cumsum(n)))
        ids = self.pool[np.repeat(self.first[slot] - after[:-1], n) + np.arange(after[-1])]
        return ids, np.diff(after[texts])

    def _slots(self, unique: np.ndarray, text: np.ndarray, starts: np.ndarray,
               stops: np.ndarray) -> np.ndarray:
        """The entry of each word, given its hash in ascending order; new words get one."""
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        slot = np.searchsorted(self.hashes, unique)
        known = np.zeros(len(unique), np.bool_)
        inside = slot < len(self.hashes)
        known[inside] = self.hashes[slot[inside]] == unique[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = text.tobytes()
            found = [self._word_ids(raw[a:b]) for a, b in zip(starts[new].tolist(), stops[new].tolist())]
            n = np.fromiter(map(len, found), np.int64, len(found))
            first = len(self.pool) + np.cumsum(n) - n
            self.pool = np.append(self.pool, np.fromiter((i for ids in found for i in ids), np.uint32))
            at = slot[new]
            self.hashes = np.insert(self.hashes, at, unique[new])
            self.first = np.insert(self.first, at, first)
            self.n = np.insert(self.n, at, n)
            slot = np.searchsorted(self.hashes, unique)
        return slot


def _cuts(flat: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """``at`` itself, or the pieces of a single very long text, cut at white space."""
    begin, end = int(at[0]), int(at[-1])
    if len(at) > 2 or end - begin <= BYTES_AT_ONCE:
        return [at]
    cuts = [begin]
    while end - cuts[-1] > BYTES_AT_ONCE:
        cut = cuts[-1] + BYTES_AT_ONCE
        while cut < end and not SPACE[flat[cut]]:
            cut += 1
        cuts.append(cut)
    return [np.array(c) for c in zip(cuts, [*cuts[1:], end]) if c[0] < c[1]]


def encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR to its folder")
    return os.path.join(folder, TOKENIZER_FILE)


def encode_documents(texts: pa.Array, path: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of an Arrow text array, ``END_ID`` after each text, and where each text's ids start."""
    ids, at = encoder(tokenizer_path(path)).encode(*text_bytes(texts))
    return np.insert(ids, at[1:], END_ID).astype("<u4", copy=False), at + np.arange(len(at))
