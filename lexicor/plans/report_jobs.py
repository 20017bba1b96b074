"""Jobs over saved CSV result folders: reading part files and merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicor.session import output_dir
from lexicor.sources import results as rs
from lexicor.sources.tables import read_table


def read_result_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed report rows of every part file in ``topic_csv_lines``."""
    return rs.parse_result_lines(read_table(spark, tables_dir, "topic_csv_lines"))


def merge_topic_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each result folder's part files into one CSV report per folder.

    Writes ``merged/folder=<uri>/part-*.csv`` (one file per folder, sorted by
    topic, with one header) and the folders without any part file, and
    records that cannot be read, to ``errors``; other folders still merge.
    """
    lines = read_table(spark, tables_dir, "topic_csv_lines")
    merged = rs.parse_result_lines(lines).select("folder", "topic", "termWordsStr", "termWeightsStr")
    errors = rs.folders_without_parts(lines).unionAll(rs.malformed_records(lines))
    rs.merge_parts(merged, errors, output_dir(spark, "merged_topic_parts"))
    return merged


# Reference SQL (DuckDB) stating what each job above returns.
_FIELD = r'("(?:[^"\\]|\\.)*"|[^,"]*)'
_RECORD = r"^(-?[0-9]+)," + _FIELD + "," + _FIELD + "$"


def _unquote_sql(group: int) -> str:
    f = f"regexp_extract(line, '{_RECORD}', {group})"
    return (f"CASE WHEN starts_with({f}, '\"') AND ends_with({f}, '\"') AND length({f}) >= 2 "
            f"THEN replace({f}[2:-2], '\\\"', '\"') ELSE {f} END")


READ_RESULT_PARTS_SQL = f"""
SELECT folder, file_name, line_no::INTEGER AS line_no,
       regexp_extract(line, '{_RECORD}', 1)::INTEGER AS topic,
       {_unquote_sql(2)} AS termWordsStr, {_unquote_sql(3)} AS termWeightsStr
FROM topic_csv_lines
WHERE starts_with(file_name, 'part-') AND ends_with(file_name, '.csv') AND line_no > 1
  AND line IS NOT NULL AND regexp_matches(line, '{_RECORD}')
"""

MERGE_TOPIC_PARTS_SQL = f"""
SELECT folder, topic, termWordsStr, termWeightsStr FROM ({READ_RESULT_PARTS_SQL})
"""
