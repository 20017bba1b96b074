"""Files that mix UTF-8 with Windows-1252, read byte by byte."""

import random

from pyspark.sql import functions as F

from lexicor.functions.text import repair_encoding


def plain_repair(data):
    text, repaired, dropped, at = [], 0, 0, 0
    while at < len(data):
        for size in range(1, 5):
            try:
                text.append(data[at:at + size].decode("utf-8"))
                break
            except UnicodeDecodeError:
                pass
        else:
            size = 1
            if data[at] >= 0xFE:
                dropped += 1
            else:
                text.append(data[at:at + 1].decode("cp1252", "replace"))
                repaired += 1
        at += size
    return "".join(text), repaired, dropped


def test_bytes_are_read_from_left_to_right(spark):
    rng = random.Random(3)
    # Made-up bytes: every kind of sequence, whole and cut short.
    parts = [b"a", b"\r\n", "ä".encode(), "ä".encode("cp1252"), "€".encode(), b"\x80", b"\x81", b"\xff", b"\xfe", b"\xe2\x82",
             "🙂".encode(), b"\xf0\x9f", b"\xed\xa0\x80", b"\xc0\xaf", b"\xef\xbb\xbf", b"\x00", b"\xf4\x90\x80\x80"]
    rows = [b"".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(600)] + [b"x" * 300_000 + b"\xe4" + "ж".encode() * 100_000]
    df = spark.createDataFrame([(k, bytearray(r)) for k, r in enumerate(rows)], "k int, content binary")
    found = {r.k: tuple(r.r) for r in df.select("k", repair_encoding(F.col("content")).alias("r")).collect()}
    assert all(found[k] == plain_repair(r) for k, r in enumerate(rows))
