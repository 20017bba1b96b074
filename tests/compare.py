"""Comparing a Spark result with reference rows from DuckDB."""

from __future__ import annotations

import math

import duckdb
import pyarrow.parquet as pq

TABLES = ["corpus_files", "documents", "benchmark", "stop_terms", "idf_weights", "vocab_terms",
          "topic_terms", "topic_csv_lines", "topic_history"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.register(name, pq.read_table(f"{tables_dir}/{name}.parquet"))
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalised(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark result and the SQL hold the same multiset of rows.

    Doubles are rounded to ``digits`` places: the engines' logarithms may
    differ in the last bit.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = normalised(spark_df.collect(), digits)
    want = normalised(expected, digits)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"only in Spark: {sorted(gs - ws, key=repr)[:3]}; only in SQL: {sorted(ws - gs, key=repr)[:3]}")
