"""Delivered files: one row per delivery, the current corpus and the scan rule.

A delivery table has the columns ``file_id, path, collection, modified_at,
length, content, arrived_at``.  Rows that share a ``file_id`` are identical
copies of one delivery.  A path may be delivered again under a new
``file_id``; the newest version (latest ``modified_at``, then largest
``file_id``) is the current document of that path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicor.functions.paths import in_library_scan, language_from_path, skip_reason
from lexicor.functions.text import decode_utf8
from lexicor.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small, row_count_at_most


def distinct_deliveries(files: DataFrame, *columns: str) -> DataFrame:
    """One row per ``file_id`` with the given columns (all when none are given).

    The aggregate behind ``dropDuplicates`` runs partially on the map side, so
    a ``file_id`` copied many times costs one row per map task in the shuffle.
    Contents of files that were delivered once stay where they are, if that
    leaves work for every core.
    """
    if columns:
        cols = ["file_id"] + [c for c in columns if c != "file_id"]
        files = files.select(*cols)
    if "content" in files.columns and _dealt_out(files):
        copied = files.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("file_id")
        if row_count_at_most(copied, DEFAULT_BROADCAST_ROWS):
            copied = F.broadcast(copied)
            return files.join(copied, "file_id", "left_semi").dropDuplicates(["file_id"]).unionAll(
                files.join(copied, "file_id", "left_anti"))
    return files.dropDuplicates(["file_id"])


def _dealt_out(files: DataFrame) -> bool:
    """Whether ``files`` is read in at least as many parts as there are cores."""
    return files.rdd.getNumPartitions() >= files.sparkSession.sparkContext.defaultParallelism


def documents(files: DataFrame) -> DataFrame:
    """Every delivery as a document: ``doc_id, path, lang, text``.

    ``doc_id`` is the ``file_id``; ``lang`` is the parent folder name;
    ``text`` is the content decoded as UTF-8 with invalid bytes replaced.
    """
    return distinct_deliveries(files, "path", "content").select(
        F.col("file_id").alias("doc_id"),
        "path",
        language_from_path(F.col("path")).alias("lang"),
        decode_utf8(F.col("content")).alias("text"),
    )


def current_versions(files: DataFrame, root: str) -> DataFrame:
    """``path, file_id`` of the newest delivery of each path the scan reads.

    Only the light columns take part; ``max`` of a struct aggregates
    partially, so a path delivered very often does not gather its rows in
    one task.
    """
    return (
        files.select("path", "modified_at", "file_id")
        .filter(in_library_scan(F.col("path"), root))
        .groupBy("path")
        .agg(F.max(F.struct("modified_at", "file_id")).alias("_newest"))
        .select("path", F.col("_newest.file_id").alias("file_id"))
    )


def current_deliveries(files: DataFrame, root: str, *columns: str) -> DataFrame:
    """The newest delivery of each path the scan reads, with the given columns."""
    scanned = files.filter(in_library_scan(F.col("path"), root))
    chosen = current_versions(files, root).select("file_id")
    found = distinct_deliveries(scanned, *columns)
    if "content" in columns and _dealt_out(scanned):
        # replaced versions are fewer than current ones, so contents need not move to meet them
        replaced = scanned.select("file_id").distinct().join(chosen, "file_id", "left_anti")
        return found.join(broadcast_if_small(replaced), "file_id", "left_anti")
    return found.join(chosen, "file_id", "left_semi")


def current_corpus(files: DataFrame, root: str) -> DataFrame:
    """The documents the library scan sees, one per path.

    Columns ``doc_id, path, lang, text, modified_at, length``.  The content
    is shuffled once at most, by ``file_id``.
    """
    return (
        current_deliveries(files, root, "path", "content", "modified_at", "length")
        .select(
            F.col("file_id").alias("doc_id"),
            "path",
            language_from_path(F.col("path")).alias("lang"),
            decode_utf8(F.col("content")).alias("text"),
            "modified_at",
            "length",
        )
    )


def skipped_paths(files: DataFrame, root: str) -> DataFrame:
    """``path, reason, deliveries`` for each path the library scan skips."""
    return (
        files.select("path", "file_id")
        .withColumn("reason", skip_reason(F.col("path"), root))
        .filter(F.col("reason").isNotNull())
        .groupBy("path", "reason")
        .agg(F.countDistinct("file_id").alias("deliveries"))
    )
