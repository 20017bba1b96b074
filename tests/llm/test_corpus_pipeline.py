"""Made-up documents on their way through all five stages."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexicor.llm.texts import bounded_text, training_sample

DOCS = "doc_id long, text string, lang string, source string, value int, a string"


def tables(spark, folder, docs, labels, items):
    """Write the tables that the pipeline reads."""
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_what_it_should(spark, scratch):
    rng = random.Random(8)
    lexicon = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n=120: " ".join(rng.choices(lexicon, k=n))
    texts = {k: prose() for k in range(600)}
    toxic, poor = range(400, 500), range(500, 600)
    for k in toxic:      # words made up to stand for toxic ones
        texts[k] = " ".join(w + rng.choice([" zzgrob", " zzvlek", "", ""]) for w in texts[k].split())
    texts |= {k: "%%% $$$ buy buy buy " * 30 for k in poor}
    labels = [(k, int(k not in poor), int(k in toxic)) for k in range(600)]
    item = prose(30)
    texts |= {1000: texts[0], 1001: f"{prose(60)} {item} {prose(60)}", 1002: None, 1003: "", 1004: prose(9000)}
    rows = [(k, t, None if k % 5 == 0 else "en", "s", k, "clash") for k, t in texts.items()]
    rows += [rows[3], rows[3], (None, prose(), "en", "s", 1, "no id")]
    tables(spark, scratch, rows, labels, [(1, item), (None, "x"), (2, None)])
    docs, seen = spark.read.parquet(scratch + "/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage-{number}")
        docs = spark.read.parquet(f"{scratch}/stage-{number}")
        seen.append([r.doc_id for r in docs.select("doc_id").collect()])
        if number < 4:
            assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
    good, calm, single, clean, packed = seen
    assert not set(good) & set(poor) and len(set(good) & set(range(500))) > 490
    assert len(set(calm) & set(toxic)) < 5 and len(set(calm) & set(range(400))) > 390
    assert 1000 in calm and 1000 not in single and single.count(3) == 1 and None in single
    assert set(single) - set(clean) == {1001}
    assert set(packed) == set(clean) and packed.count(1004) > 1


def test_empty_tables_and_missing_labels_drop_nothing(spark, scratch):
    rows = [(k, f"word{k} and more", "en", "s", 1, "") for k in range(20)]
    tables(spark, scratch + "/unlabelled", rows, [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch + "/unlabelled").collect()} == set(range(20))
    tables(spark, scratch + "/empty", [], [], [])
    assert corpus_pipeline.run(spark, scratch + "/empty").isEmpty()


@pytest.mark.parametrize("size", [10, 5000, 200_000])
def test_long_texts_teach_by_pieces_from_all_over_them(spark, size):
    text = "".join(chr(0x4e00 + k * 99 // size) for k in range(size))      # 99 letters in order
    long, none = [k for k in range(9) if zlib.crc32(str(k).encode()) % 4 != 2][:2]      # ids that may teach
    docs = spark.createDataFrame([(long, text), (none, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(long, 1), (none, 0)], "doc_id long, quality int")
    found = dict((y, t.decode()) for t, y in training_sample(docs, labels, "quality", 9, 32_768))
    assert found[0] == "" and len(found[1].encode()) <= 32_768 + 16
    assert found[1][0] == text[0] and found[1][-1] == text[-1] and (size < 100 or len(set(found[1])) > 15)
    assert docs.filter(F.col("doc_id") == long).select(bounded_text(F.col("text"), 1 << 20)).first()[0] == text.encode()
