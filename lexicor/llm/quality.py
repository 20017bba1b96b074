"""Text quality from a byte-level convolutional network written in numpy.

Each text is cut into overlapping chunks of 32 bytes, 16 apart, from its first byte to its last.
Learned filters look at every chunk: at a learned embedding of its bytes, and at how many of them
equal the byte a few places earlier, which shows words repeated over and over.  The strongest
answer of each filter anywhere in the text is kept (max-pooling), and a logistic unit combines
these into the probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lexicor.llm.texts import groups_of_bytes, held_out, text_bytes, training_sample
from lexicor.sources.tables import read_table

STEP = 16           # bytes between the starts of two chunks; a chunk spans two steps
DEPTH = 6           # numbers that stand for a byte
LAGS = np.arange(2, 26)
GAP = 2             # empty steps after each text, so that no chunk or lag reaches the next one
PIECE = 1 << 19     # bytes looked at together; longer texts are read in overlapping pieces
OVERLAP = 4 * STEP

TRAINING_ROWS = 6000
TRAINING_TEXT_BYTES = 65536
ACCEPT = 0.7


@dataclass
class QualityModel:
    bytes: np.ndarray     # 256 x DEPTH: the embedding
    filters: np.ndarray   # inputs of one step x (2 * number of filters): both halves of a chunk
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray    # one number

    @property
    def trained(self) -> bool:
        """False if there was nothing to learn from, so that all texts score alike."""
        return bool(self.weights.any())


def _steps(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid out in steps: the bytes, the first step of each text, its number of chunks."""
    chunks = np.array([max(1, -(-len(t) // STEP)) for t in texts])
    first = np.concatenate(([0], np.cumsum(chunks + GAP)))
    laid = np.zeros(int(first[-1]) * STEP, np.uint8)
    for text, at in zip(texts, first):
        laid[at * STEP:at * STEP + len(text)] = text
    return laid, first[:-1], chunks


def _inputs(model: QualityModel, laid: np.ndarray) -> np.ndarray:
    """For each step: the embedded bytes, and the share of bytes equal to one ``lag`` before."""
    n = len(laid) // STEP
    inputs = np.empty((n, STEP * DEPTH + len(LAGS)), np.float32)
    inputs[:, :STEP * DEPTH] = model.bytes[laid].reshape(n, STEP * DEPTH)
    same = np.zeros(len(laid), np.bool_)
    for k, lag in enumerate(LAGS):
        np.equal(laid[lag:], laid[:-lag], out=same[lag:])
        same[:lag] = False
        same &= laid != 0
        words = same.view(np.uint64).reshape(n, STEP // 8)
        inputs[:, STEP * DEPTH + k] = np.bitwise_count(words).sum(axis=1, dtype=np.uint8)
    inputs[:, STEP * DEPTH:] /= STEP
    return inputs


def _answers(model: QualityModel, inputs: np.ndarray) -> np.ndarray:
    both = inputs @ model.filters
    half = both.shape[1] // 2
    return both[:-1, :half] + both[1:, half:] + model.bias


def _pieces(text: np.ndarray) -> list[np.ndarray]:
    return [text[max(0, at - OVERLAP):at + PIECE] for at in range(0, max(1, len(text)), PIECE)]


def score_texts(model: QualityModel, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text of a flat byte array."""
    scores = np.empty(len(at) - 1)
    for first, last in groups_of_bytes(at, PIECE):
        texts = [flat[at[i]:at[i + 1]] for i in range(first, last)]
        pooled = np.full((len(texts), len(model.bias)), -np.inf, np.float32)
        if len(texts) > 1 or len(texts[0]) <= PIECE:
            parts = [(np.arange(len(texts)), texts)]
        else:
            parts = [(np.zeros(1, int), [p]) for p in _pieces(texts[0])]
        for rows, part in parts:
            laid, start, chunks = _steps(part)
            answers = _answers(model, _inputs(model, laid))
            edges = np.stack([start, start + chunks], axis=1).ravel()
            best = np.maximum.reduceat(answers, np.minimum(edges, len(answers) - 1), axis=0)[::2]
            pooled[rows] = np.maximum(pooled[rows], best)
        scores[first:last] = _probability(model, pooled)
    return scores


def _probability(model: QualityModel, pooled: np.ndarray) -> np.ndarray:
    logit = np.tanh(pooled) @ model.weights + model.offset[0]
    return 1 / (1 + np.exp(-logit.astype(np.float64)))


def train(sample: list[tuple[bytes, int]], filters: int = 16, epochs: int = 14, batch: int = 32,
          rate: float = 0.004, seed: int = 7) -> QualityModel:
    """Fit the network by Adam on (text, label) pairs; one label only gives a constant score."""
    rng = np.random.default_rng(seed)
    width = STEP * DEPTH + len(LAGS)
    model = QualityModel(
        rng.normal(0, 0.3, (256, DEPTH)).astype(np.float32),
        rng.normal(0, 0.08, (width, 2 * filters)).astype(np.float32),
        np.zeros(filters, np.float32),
        rng.normal(0, 0.3, filters).astype(np.float32), np.zeros(1, np.float32))
    model.bytes[0] = 0
    share = (sum(y for _, y in sample) + 1) / (len(sample) + 2)
    model.offset[0] = np.log(share / (1 - share))
    if len({y for _, y in sample}) < 2:
        model.weights[:] = 0
        return model
    params = [model.bytes, model.filters, model.bias, model.weights, model.offset]
    means = [np.zeros_like(p) for p in params]
    squares = [np.zeros_like(p) for p in params]
    texts = [np.frombuffer(t, np.uint8) for t, _ in sample]
    labels = np.array([y for _, y in sample], np.float32)
    step, total = 0, epochs * -(-len(sample) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            # a random shift lets a pattern meet the filters at every alignment
            grads = _gradients(model, [texts[i][rng.integers(0, min(STEP, len(texts[i]) // 4 + 1)):]
                                       for i in rows], labels[rows])
            step += 1
            now = rate * min(1, 3 * (1 - step / (total + 1)))
            for p, g, m, s in zip(params, grads, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
            model.bytes[0] = 0
    return model


def _gradients(model: QualityModel, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the logistic loss; only the winning chunk of each filter passes them on."""
    laid, start, chunks = _steps(texts)
    inputs = _inputs(model, laid)
    answers = _answers(model, inputs)
    n, half = len(texts), len(model.bias)
    won = np.stack([s + answers[s:s + c].argmax(axis=0) for s, c in zip(start, chunks)])
    pooled = np.tanh(answers[won, np.arange(half)])
    error = ((_probability_of(model, pooled) - labels) / n).astype(np.float32)
    back = error[:, None] * model.weights * (1 - pooled ** 2)
    g_filters, g_bytes = np.zeros_like(model.filters), np.zeros_like(model.bytes)
    embedded = STEP * DEPTH
    for side in (0, 1):
        at = won + side
        kernels = model.filters[:, side * half:(side + 1) * half]
        g_filters[:, side * half:(side + 1) * half] = np.einsum("nf,nfi->if", back, inputs[at])
        seen = laid.reshape(-1, STEP)[at]
        np.add.at(g_bytes, seen.ravel(),
                  (back[:, :, None] * kernels[:embedded].T).reshape(-1, DEPTH))
    return [g_bytes, g_filters + 1e-5 * model.filters, back.sum(axis=0),
            pooled.T @ error + 1e-4 * model.weights, np.array([error.sum()], np.float32)]


def _probability_of(model: QualityModel, squashed: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(squashed @ model.weights + model.offset[0])))


def quality_score(model: QualityModel):
    """A column function: text column to the probability of good quality (nulls count as empty)."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, *text_bytes(texts)))
    return score


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                  max_bytes: int = TRAINING_TEXT_BYTES) -> QualityModel:
    """Train on a bounded sample of labelled texts outside the held-out quarter.

    ``labels`` has ``doc_id, quality`` (1 good, 0 poor).  At most ``rows`` texts are used, and of
    those over ``max_bytes`` bytes pieces from all over them; without any, every text scores one half.
    """
    return train(training_sample(docs, labels, "quality", rows, max_bytes))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document: is its text good?

    ``predicted`` is 1 where the score reaches ``ACCEPT``.  Repeated rows are scored alike, each on
    its own row; a null text scores as an empty one, and a null id counts as not held out.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))
