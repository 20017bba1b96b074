"""Building blocks of the reference SQL that states what the jobs return.

The SQL is written for DuckDB over the same tables (registered as views
under their table names).  It restates each job's rule in plain SQL so that
tests can compare the two engines row by row.

DuckDB has no lenient UTF-8 decoder, so bytes are decoded through their hex
form: one pass marks each valid UTF-8 sequence and each maximal invalid
subpart (the Unicode substitution practice), a second replaces the invalid
ones with EF BF BD, the encoding of U+FFFD.  DuckDB's lower() uses simple
case mapping, so the two full-mapping cases are restored by hand: U+0130
becomes "i" plus U+0307, and a sigma after a letter and before a non-letter
becomes the final form.
"""

from __future__ import annotations

from lexicor.functions.text import TOKEN_PATTERN

_CONT = "[89AB][0-9A-F]"

# Hex patterns of well-formed UTF-8 sequences, one to four bytes.
_VALID = "|".join([
    "[0-7][0-9A-F]",
    "(?:C[2-9A-F]|D[0-9A-F])" + _CONT,
    "E0[AB][0-9A-F]" + _CONT,
    "E[1-9A-CEF]" + _CONT + _CONT,
    "ED[89][0-9A-F]" + _CONT,
    "F0[9AB][0-9A-F]" + _CONT + _CONT,
    "F[1-3]" + _CONT + _CONT + _CONT,
    "F4[89][0-9A-F]" + _CONT + _CONT,
])

# Hex patterns of maximal invalid subparts, longest first, then any byte.
_INVALID = "|".join([
    "F0[9AB][0-9A-F]" + _CONT, "F[1-3]" + _CONT + _CONT, "F4[89][0-9A-F]" + _CONT,
    "F0[9AB][0-9A-F]", "F[1-3]" + _CONT, "F4[89][0-9A-F]",
    "E0[AB][0-9A-F]", "E[1-9A-CEF]" + _CONT, "ED[89][0-9A-F]",
    "[0-9A-F]{2}",
])


def marked_hex_sql(blob: str) -> str:
    """Hex of the bytes with each invalid subpart wrapped as ``x<hex>y``.

    Valid sequences are followed by an empty ``xy`` marker.
    """
    return f"regexp_replace(hex({blob}), '({_VALID})|({_INVALID})', '\\1x\\2y', 'g')"


def decode_sql(blob: str) -> str:
    """Bytes to text with each maximal invalid subpart replaced by U+FFFD."""
    marked = marked_hex_sql(blob)
    return f"decode(unhex(replace(regexp_replace({marked}, 'x[0-9A-F]+y', 'EFBFBD', 'g'), 'xy', '')))"


def lower_sql(text: str) -> str:
    """Unicode lower-casing with the full mapping."""
    return f"regexp_replace(lower(replace({text}, 'İ', 'i̇')), '(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')"


def tokens_sql(text: str) -> str:
    """Lower-cased text split into its tokens, in order."""
    return f"coalesce(regexp_extract_all({lower_sql(text)}, '{TOKEN_PATTERN}'), [])"


def lang_sql(path: str) -> str:
    """Second-to-last '/' segment of a path."""
    return f"string_split({path}, '/')[-2]"


def scan_rule_sql(path: str, root: str) -> str:
    """True for ``<root>/<folder>/<name>.txt`` with a name not starting '_' or '.'."""
    prefix = root.rstrip("/") + "/"
    rel = f"substr({path}, {len(prefix) + 1})"
    name = f"string_split({path}, '/')[-1]"
    return (f"(starts_with({path}, '{prefix}') AND len(string_split({rel}, '/')) = 2 "
            f"AND NOT starts_with({name}, '_') AND NOT starts_with({name}, '.') "
            f"AND ends_with({name}, '.txt'))")


def author_sql(path: str) -> str:
    """Author of a path ending in ``<Title> - <Author>.txt``; null without `` - ``."""
    stem = f"regexp_replace(string_split({path}, '/')[-1], '\\.txt$', '')"
    return f"CASE WHEN contains({stem}, ' - ') THEN string_split({stem}, ' - ')[-1] END"


def weights_cte(docs: str = "docs") -> str:
    """Tokens, kept tokens, tf, N, df and idf of a CTE ``docs(doc_id, path, lang, tokens)``."""
    return f"""
occ AS (
  SELECT doc_id, lang, unnest(tokens) AS term, generate_subscripts(tokens, 1) - 1 AS pos
  FROM {docs}
),
stop AS (SELECT DISTINCT lang, term FROM stop_terms),
kept AS (
  SELECT o.doc_id, o.lang, o.pos, o.term FROM occ o
  WHERE NOT EXISTS (SELECT 1 FROM stop s WHERE s.lang = o.lang AND s.term = o.term)
),
tf AS (SELECT doc_id, lang, term, count(*) AS tf FROM kept GROUP BY doc_id, lang, term),
n AS (SELECT count(*) AS n_docs FROM {docs}),
dfreq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idf AS (SELECT term, df, ln(n_docs::DOUBLE / df) AS idf FROM dfreq, n),
scores AS (SELECT doc_id, lang, term, tf, df, idf, tf * idf AS tf_idf FROM tf JOIN idf USING (term))
"""


def documents_cte(first_n: int | None = None) -> str:
    """``deliveries`` and ``docs``: every distinct delivery (or the first n by id)."""
    limit = f"ORDER BY file_id LIMIT {first_n}" if first_n else ""
    return f"""
deliveries AS (
  SELECT file_id, any_value(path) AS path, any_value(content) AS content
  FROM corpus_files GROUP BY file_id {limit}
),
docs AS (
  SELECT file_id AS doc_id, path, {lang_sql('path')} AS lang,
         {tokens_sql(decode_sql('content'))} AS tokens
  FROM deliveries
),
{weights_cte("docs")}
"""


def current_corpus_cte(root: str) -> str:
    """``cur``: the newest delivery of each path the scan reads; ``docs`` its tokens."""
    return f"""
cur_raw AS (
  SELECT file_id, path, content, modified_at, length,
         row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM corpus_files WHERE {scan_rule_sql('path', root)}
),
cur AS (
  SELECT file_id AS doc_id, path, {lang_sql('path')} AS lang, {decode_sql('content')} AS text,
         modified_at, length
  FROM cur_raw WHERE rn = 1
),
docs AS (SELECT doc_id, path, lang, {tokens_sql('text')} AS tokens FROM cur),
{weights_cte("docs")}
"""
