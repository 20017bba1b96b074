"""Path rules of the library layout ``<root>/<Language>/<Title> - <Author>.txt``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a delivered path is left out of the one-level library scan, in the
# order the rules are checked.
SKIP_ROOT = "root"
SKIP_NESTED = "nested"
SKIP_HIDDEN = "hidden"
SKIP_NOT_TXT = "not_txt"
SKIP_OUTSIDE = "outside_root"


def language_from_path(path: Column) -> Column:
    """Second-to-last ``/`` segment of the path, unchanged; null without a ``/``."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def file_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.element_at(F.split(path, "/"), -1)


def _root_prefix(root: str) -> str:
    return root.rstrip("/") + "/"


def relative_path(path: Column, root: str) -> Column:
    """Path below ``root``; null when the path is not under it."""
    prefix = _root_prefix(root)
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def skip_reason(path: Column, root: str) -> Column:
    """First scan rule the path breaks, or null when the scan reads it.

    The scan reads ``<root>/<folder>/<name>.txt``: exactly one folder level,
    a name not starting with ``_`` or ``.`` and ending in ``.txt`` exactly.
    """
    rel = relative_path(path, root)
    slashes = F.size(F.split(rel, "/")) - 1
    name = file_name(rel)
    return (
        F.when(rel.isNull(), F.lit(SKIP_OUTSIDE))
        .when(slashes == 0, F.lit(SKIP_ROOT))
        .when(slashes >= 2, F.lit(SKIP_NESTED))
        .when(name.startswith("_") | name.startswith("."), F.lit(SKIP_HIDDEN))
        .when(~name.endswith(".txt"), F.lit(SKIP_NOT_TXT))
    )


def in_library_scan(path: Column, root: str) -> Column:
    """True for paths the one-level library scan reads.

    The plain prefix test comes first so that Parquet can skip row groups
    outside the root before the full rule runs.
    """
    return path.startswith(_root_prefix(root)) & skip_reason(path, root).isNull()


def author_from_path(path: Column) -> Column:
    """Author of ``.../<Title> - <Author>.txt``; null when the name has no `` - ``."""
    return author_of_name(file_name(path))


def author_of_name(name: Column) -> Column:
    """Author part of a file name ``<Title> - <Author>.txt``; null without `` - ``."""
    stem = F.when(name.endswith(".txt"), F.regexp_replace(name, r"\.txt$", "")).otherwise(name)
    return F.when(stem.contains(" - "), F.substring_index(stem, " - ", -1))
