"""Toxicity from positive and unlabelled texts: a numpy classifier trained on a corrected risk.

Confirmed toxic texts are few, and the rest of a corpus is unlabelled rather than clean.  The
non-negative positive-unlabelled risk of Kiryo et al. (2017) allows for that: with the share of
toxic texts in the corpus (the class prior), the loss of unlabelled texts taken as clean is
reduced by what the toxic ones among them add to it, and never taken below zero.

Each word is seen through hashes of its first 4, 5, 6 and 8 bytes in lower case, so that inflected
forms and compounds share what their stem has taught.  A word that makes up the share ``p`` of a
text counts ``sqrt(p)`` times its learned weight, and a logistic unit adds these up; so one word
repeated over and over does not outweigh the rest, and long and short texts are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lexicor.llm.texts import groups_of_bytes, held_out, sample_of, text_bytes, training_sample
from lexicor.sources.tables import read_table

BITS = 18
PREFIXES = (4, 5, 6, 8)
PIECE = 1 << 20              # bytes looked at together; longer texts are cut between words

TRAINING_TOXIC = 4000
TRAINING_UNLABELLED = 8000
TRAINING_TEXT_BYTES = 32768
LEAST_TEXTS = 2              # toxic texts that a prefix must occur in to get a weight
ENTRIES_AT_ONCE = 1 << 20    # sample entries that a training step works on together
REJECT = 0.3

_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.ones(256, np.bool_)      # bytes outside words: ASCII other than letters and digits
_BREAK[48:58] = _BREAK[65:91] = _BREAK[97:123] = _BREAK[128:] = False


@dataclass
class ToxicityModel:
    weights: np.ndarray
    offset: float

    @property
    def trained(self) -> bool:
        """False if there was nothing to learn from, so that all texts score alike."""
        return bool(self.weights.any())


def word_features(flat: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (a row each), the words' first bytes, each text's first word."""
    begin, end = int(at[0]), int(at[-1])
    text = np.zeros(end - begin + 9, np.uint8)
    text[1:end - begin + 1] = _LOWER[flat[begin:end]]
    outside = _BREAK[text]
    cut = np.zeros(len(text), np.bool_)      # a word also ends where its text ends
    cut[at - begin + 1] = True
    starts = np.flatnonzero(~outside[1:] & (outside[:-1] | cut[1:])) + 1
    stops = np.flatnonzero(~outside[:-1] & (outside[1:] | cut[1:])) + 1
    length = np.minimum(stops - starts, 8)
    head = np.lib.stride_tricks.sliding_window_view(text, 8)[starts].copy().view("<u8").ravel()
    features = np.empty((len(starts), len(PREFIXES)), np.int32)
    for k, size in enumerate(PREFIXES):
        prefix = head & _MASKS[np.minimum(length, size)]
        mixed = (prefix ^ (prefix >> np.uint64(31)) ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        features[:, k] = mixed >> np.uint64(64 - BITS)
    return features, head & _MASKS[length], np.searchsorted(starts, at - begin + 1)


def _cut_between_words(flat: np.ndarray, begin: int, end: int) -> list[int]:
    """Where to cut a text so that no piece is much longer than PIECE bytes."""
    cuts = [begin]
    while end - cuts[-1] > PIECE:
        limit = cuts[-1] + PIECE
        breaks = np.flatnonzero(_BREAK[flat[limit - 4096:limit]])
        cuts.append(limit - 4096 + int(breaks[-1]) if len(breaks) else limit)
    return [*cuts, end]


def _shares(text: np.ndarray, word: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row for each distinct word of each text: where it first stands, and sqrt of its share."""
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(text), np.bool_)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(text)))
    return order[first], np.sqrt(count / n_words[text[first]])


def score_texts(model: ToxicityModel, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of toxicity for each text of a flat byte array."""
    texts, words, values = [], [], []
    n_words = np.zeros(len(at) - 1, np.int64)
    for first, last in groups_of_bytes(at, PIECE):
        if last - first > 1 or at[last] - at[first] <= PIECE:
            pieces = [(np.arange(first, last), at[first:last + 1])]
        else:
            cuts = _cut_between_words(flat, int(at[first]), int(at[last]))
            pieces = [(np.array([first]), np.array(c)) for c in zip(cuts, cuts[1:])]
        for rows, edges in pieces:
            features, head, starts = word_features(flat, edges)
            value = model.weights[features].sum(axis=1)
            n_words[rows] += np.diff(starts)
            telling = np.flatnonzero(value)
            texts.append(rows[np.searchsorted(starts, telling, side="right") - 1]
                         if len(rows) > 1 else np.full(len(telling), rows[0]))
            words.append(head[telling])
            values.append(value[telling])
    text, word, value = map(np.concatenate, (texts, words, values)) if texts else ([], [], [])
    logit = np.full(len(n_words), model.offset)
    if len(text):
        row, share = _shares(text, word, n_words)
        logit += np.bincount(text[row], value[row] * share, minlength=len(n_words))
    return _logistic(logit)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _entries(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Feature, text number and share of every distinct word, some megabytes of text at a time."""
    at = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    for first, last in groups_of_bytes(at, PIECE):
        flat = np.frombuffer(b"".join(texts[first:last]), np.uint8)
        features, head, starts = word_features(flat, at[first:last + 1] - at[first])
        n = np.diff(starts)
        text = np.repeat(np.arange(last - first), n)
        row, share = _shares(text, head, n)
        yield (features[row].ravel(), np.repeat(text[row] + first, len(PREFIXES)),
               np.repeat(share, len(PREFIXES)))


def _telling_features(toxic: list[bytes]) -> np.ndarray:
    """The features that more than a single toxic text can teach.

    This is a number of texts and not a share, so that a rare language teaches its own words
    however many texts the others have.
    """
    in_texts = np.zeros(1 << BITS, np.int64)
    for feature, text, _ in _entries(toxic):
        pairs = np.unique(text.astype(np.int64) << BITS | feature)
        in_texts += np.bincount(pairs & ((1 << BITS) - 1), minlength=1 << BITS)
    return np.flatnonzero(in_texts >= LEAST_TEXTS)


class _Sample:
    """Texts as sparse rows: entry ``k`` is ``share[k]`` of ``feature[k]`` in text ``text[k]``.

    ``number`` renumbers the features; those numbered -1 are left out.
    """

    def __init__(self, texts: list[bytes], number: np.ndarray):
        parts = []
        for feature, text, share in _entries(texts):
            feature = number[feature]
            kept = feature >= 0
            parts.append((feature[kept].astype(np.int32), text[kept].astype(np.int32),
                          share[kept].astype(np.float32)))
        self.feature, self.text, self.share = map(np.concatenate, zip(*parts))
        self.n = len(texts)

    def logits(self, weights: np.ndarray, offset: float) -> np.ndarray:
        return offset + self._sums(self.text, weights, self.feature, self.n)

    def gradient(self, per_text: np.ndarray, size: int) -> np.ndarray:
        return self._sums(self.feature, per_text, self.text, size)

    def _sums(self, into: np.ndarray, values: np.ndarray, source: np.ndarray, size: int) -> np.ndarray:
        """Sums of ``values[source] * share`` by ``into``, without arrays as long as the sample."""
        total = np.zeros(size)
        for at in range(0, len(into), ENTRIES_AT_ONCE):
            part = slice(at, at + ENTRIES_AT_ONCE)
            total += np.bincount(into[part], values[source[part]] * self.share[part], minlength=size)
        return total


def train(toxic: list[bytes], unlabelled: list[bytes], prior: float, steps: int = 150,
          rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a logistic unit.

    ``prior`` is the share of toxic texts in the corpus.  Where the estimated loss on clean texts
    falls below zero, the step goes back up that part instead, as the method prescribes.  Without
    toxic or unlabelled texts the score is the prior for every text.
    """
    prior = min(max(prior, 1e-4), 0.9)
    offset = float(np.log(prior / (1 - prior)))
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic or not unlabelled:
        return ToxicityModel(weights, offset)
    kept = _telling_features(toxic)
    number = np.full(1 << BITS, -1, np.int64)
    number[kept] = np.arange(len(kept))
    known, rest = _Sample(toxic, number), _Sample(unlabelled, number)
    value = np.zeros(len(kept) + 1)          # the last one is the offset
    value[-1] = offset
    mean, square, average = np.zeros_like(value), np.zeros_like(value), np.zeros_like(value)
    speed = np.full(len(value), rate)
    speed[-1] = rate / 5
    for step in range(1, steps + 1):
        on_known = known.logits(value[:-1], value[-1])
        on_rest = rest.logits(value[:-1], value[-1])
        clean_loss = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_known).mean()
        up_known = prior * _logistic(on_known) / known.n
        up_rest = _logistic(on_rest) / rest.n
        if clean_loss >= 0:
            per_known, per_rest = -np.full(known.n, prior / known.n), up_rest
        else:
            per_known, per_rest = up_known, -up_rest
        slope = np.append(known.gradient(per_known, len(kept)) + rest.gradient(per_rest, len(kept))
                          + decay * value[:-1], per_known.sum() + per_rest.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        value -= speed * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        if step > steps // 2:
            average += value / (steps - steps // 2)
    weights[kept] = average[:-1]
    return ToxicityModel(weights, float(average[-1]))


def toxicity_score(model: ToxicityModel):
    """A column function: text column to the probability of toxicity (nulls count as empty)."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, *text_bytes(texts)))
    return score


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TRAINING_TOXIC,
                   unlabelled_rows: int = TRAINING_UNLABELLED,
                   max_bytes: int = TRAINING_TEXT_BYTES) -> ToxicityModel:
    """Train on confirmed toxic texts and a sample of all others, taken as unlabelled.

    ``labels`` has ``doc_id, toxic`` (1 toxic, 0 not).  Only the toxic rows outside the held-out
    quarter teach by their text; the share of toxic rows there is the class prior.  The sample
    holds at most ``toxic_rows`` toxic texts and ``unlabelled_rows`` others; of texts over ``max_bytes``
    bytes it has pieces from all over them.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior = known.agg(F.avg("toxic")).first()[0]
    toxic = training_sample(docs, known.filter("toxic = 1"), "toxic", toxic_rows, max_bytes)
    some = (docs.select("doc_id").filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled_rows))
    others = sample_of(docs, some, max_bytes).select("text").collect()
    # in an order of their own, so that the result does not depend on how the table is split
    return train([t for t, _ in toxic], sorted(bytes(r[0]) for r in others), prior or 0.0)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document: is its text toxic?

    ``predicted`` is 1 where the score reaches ``REJECT``.  Repeated rows are scored alike, each on
    its own row; a null text scores as an empty one, and a null id counts as not held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT).cast("int")))
