"""Text classifiers: held-out accuracy on the labelled documents, and scores of odd texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexicor.llm import quality, toxicity
from lexicor.llm.texts import text_bytes


@pytest.mark.parametrize("job, label, accuracy", [
    (quality.score_documents, "quality", 0.95), (toxicity.score_documents, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, accuracy):
    folder = data_root + "/sf0.1"
    found = (job(spark, folder).filter("held_out").join(spark.read.parquet(folder + "/labels.parquet"), "doc_id")
             .select("predicted", label).collect())
    assert len(found) > 500
    assert np.mean([r[0] == r[1] for r in found]) > accuracy


ODD = ["", None, "a", " ", "no. " * 3, "very long text. " * 100_000, "ünï" * 50, "\u0000"]


@pytest.mark.parametrize("model, score", [
    (quality.train([(b"good text here", 1), (b"%%% %%%", 0)] * 9, epochs=2), quality.score_texts),
    (toxicity.train([b"vile words here"] * 9, [b"calm words here"] * 9 + [b"vile"], 0.1), toxicity.score_texts)])
def test_a_score_does_not_depend_on_the_neighbours(model, score):
    together = score(model, *text_bytes(pa.array(ODD)))
    alone = [score(model, *text_bytes(pa.array([t], pa.string())))[0] for t in ODD]
    assert np.allclose(together, alone, atol=1e-5)
    assert ((together >= 0) & (together <= 1)).all()
    assert len(score(model, *text_bytes(pa.array([], pa.string())))) == 0


def test_training_without_examples_gives_a_constant_score():
    flat, at = text_bytes(pa.array(["a", "b c"]))
    assert np.ptp(quality.score_texts(quality.train([]), flat, at)) == 0
    assert np.allclose(toxicity.score_texts(toxicity.train([], [b"a"], 0.2), flat, at), 0.2)


def test_a_rare_language_teaches_its_own_toxic_words():
    # nonsense words made up for this test; "vile..." and "grob..." stand for insults of two languages
    rng = random.Random(4)
    common, rare = ([f"{start}{k:03d}" for k in range(300)] for start in ("word", "mots"))

    def texts(n, words, insults=()):
        return [" ".join(rng.choices(words, k=30) + rng.choices(insults, k=4 if insults else 0)).encode()
                for _ in range(n)]
    vile, grob = ["vileone", "viletwo"], ["grobuno", "grobdos"]
    toxic = texts(3905, common, vile) + texts(95, rare, grob)
    # a tenth of the unlabelled texts is toxic, in either language
    unlabelled = texts(7029, common) + texts(781, common, vile) + texts(171, rare) + texts(19, rare, grob)
    model = toxicity.train(toxic, unlabelled, 0.1)
    for words, insults in ((common, vile), (rare, grob)):
        bad, good = (toxicity.score_texts(model, *text_bytes(pa.array(t, pa.binary())))
                     for t in (texts(50, words, insults), texts(50, words)))
        assert (bad >= toxicity.REJECT).all() and (good < toxicity.REJECT).all()
