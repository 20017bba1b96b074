"""Decoding, lower-casing and whitespace tokenising of document text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate tokens: the code points Python's str.split()
# treats as whitespace (ASCII controls 0x09-0x0D and 0x1C-0x1F, space, NEL,
# no-break space, Ogham space, the en quad to hair space run, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space).  Zero-width space U+200B and U+FEFF are not separators.
SEPARATOR_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A token is a maximal run of non-separator characters, so no token is empty.
TOKEN_PATTERN = "[^" + SEPARATOR_CLASS + "]+"
SEPARATOR_RUN = "[" + SEPARATOR_CLASS + "]+"


def decode_utf8(content: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subpart becomes one U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def lower_text(text: Column) -> Column:
    """Unicode lower-casing with the full mapping (``İ`` gives two characters)."""
    return F.lower(text)


def tokens(text: Column) -> Column:
    """Lower-cased text split on runs of separators, in text order.

    Punctuation stays attached to its word.  A null, empty or blank text
    gives an empty array.
    """
    # Splitting on separator runs is about twice as fast as extracting the
    # token matches; the empty pieces before a leading or after a trailing
    # separator are removed.
    return F.coalesce(
        F.array_remove(F.split(lower_text(text), SEPARATOR_RUN), ""),
        F.array().cast("array<string>"),
    )


def counted(items: Column) -> Column:
    """``value, n`` for each different value of an array, in ascending order.

    The counts are made within the row, so that no values of other rows wait in memory.
    """
    def with_starts(ordered: Column, starts: Column) -> Column:
        return F.transform(starts, lambda i, k: F.struct(
            F.get(ordered, i).alias("value"),
            (F.coalesce(F.get(starts, k + 1), F.size(ordered)) - i).cast("long").alias("n")))

    def with_order(ordered: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                          lambda i: ~F.get(ordered, i).eqNullSafe(F.get(ordered, i - 1)))
        return _once(starts, lambda s: with_starts(ordered, s))

    return _once(F.sort_array(items), with_order)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def replacement_count(text: Column) -> Column:
    """Number of U+FFFD characters in ``text``."""
    return F.length(text) - F.length(F.regexp_replace(text, "�", ""))


def starts_with_bom(content: Column) -> Column:
    """True when the bytes begin with the UTF-8 byte-order mark EF BB BF."""
    return F.substring(F.hex(content), 1, 6) == F.lit("EFBBBF")


# Well-formed UTF-8 (Unicode standard, table 3-7), with each byte written as the character of its number.
_FOLLOWS = r"[\x80-\xBF]"
_WELL_FORMED = "(?:" + "|".join([
    r"[\x00-\x7F]", r"[\xC2-\xDF]" + _FOLLOWS, r"\xE0[\xA0-\xBF]" + _FOLLOWS,
    r"[\xE1-\xEC\xEE\xEF]" + _FOLLOWS * 2, r"\xED[\x80-\x9F]" + _FOLLOWS,
    r"\xF0[\x90-\xBF]" + _FOLLOWS * 2, r"[\xF1-\xF3]" + _FOLLOWS * 3, r"\xF4[\x80-\x8F]" + _FOLLOWS * 2,
]) + ")++"
_LONE = "".join(map(chr, range(0x80, 0xFE)))
_LONE_AS_WINDOWS_1252 = "".join(bytes([b]).decode("cp1252", "replace") for b in range(0x80, 0xFE))


def repair_encoding(content: Column) -> Column:
    """``text, repaired, dropped`` of bytes that mix UTF-8 with Windows-1252.

    Well-formed UTF-8 keeps its meaning.  Any other byte is a Windows-1252 character (U+FFFD where
    there is none), except FE and FF, which are stray bytes and are dropped.
    """
    bytes_as_text = F.decode(content, "ISO-8859-1")
    pieces = F.regexp_extract_all(bytes_as_text, F.lit(_WELL_FORMED + r"|[\x80-\xFF]"), F.lit(0))

    def lone(piece: Column) -> Column:
        return (F.length(piece) == 1) & (piece >= "\x80")

    def meant(piece: Column) -> Column:
        return F.when(lone(piece), F.translate(piece, _LONE + "\xFE\xFF", _LONE_AS_WINDOWS_1252)).otherwise(
            F.decode(F.encode(piece, "ISO-8859-1"), "UTF-8"))

    dropped = F.size(F.filter(pieces, lambda p: p.isin("\xFE", "\xFF"))).cast("long")
    return F.struct(F.array_join(F.transform(pieces, meant), "").alias("text"),
                    (F.size(F.filter(pieces, lone)) - dropped).alias("repaired"), dropped.alias("dropped"))
