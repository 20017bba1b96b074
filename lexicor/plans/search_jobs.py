"""Jobs that answer questions about single books: which match a request, and who wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicor.functions.paths import author_from_path
from lexicor.operators.search import best_matches
from lexicor.operators.style import closest_authors
from lexicor.plans import inputs
from lexicor.plans.sql_parts import author_sql, current_corpus_cte, tokens_sql
from lexicor.sources.tables import read_table


def search_documents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score, matched``: the ``k`` documents that match each request best.

    The texts of ``benchmark`` are the requests and ``documents`` is the library.
    """
    return best_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                        read_table(spark, tables_dir, "benchmark").select("item_id", "text"), k)


def attribute_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The author whose other books are closest in style to each current book, and how close its own are."""
    return closest_authors(inputs.corpus(spark, tables_dir).select(
        "doc_id", "lang", author_from_path(F.col("path")).alias("author"), "text"))


# Reference SQL (DuckDB) stating what the jobs return.
SEARCH_DOCUMENTS_SQL = f"""WITH
tf AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({tokens_sql('text')}) AS term FROM documents)
       GROUP BY ALL),
idf AS (SELECT term, ln((SELECT count(*) FROM documents)::DOUBLE / count(*)) AS idf FROM tf GROUP BY term),
d AS (SELECT doc_id, term, tf * idf AS w FROM tf JOIN idf USING (term)),
q AS (SELECT item_id, term, count(*) * any_value(idf) AS w
      FROM (SELECT item_id, unnest({tokens_sql('text')}) AS term FROM benchmark) JOIN idf USING (term) GROUP BY ALL),
dn AS (SELECT doc_id, sqrt(sum(w * w)) AS n FROM d GROUP BY ALL HAVING n > 0),
qn AS (SELECT item_id, sqrt(sum(w * w)) AS n FROM q GROUP BY ALL HAVING n > 0),
hits AS (SELECT item_id, doc_id, sum(d.w * q.w) / any_value(dn.n * qn.n) AS score, count(*) AS matched
         FROM d JOIN q USING (term) JOIN dn USING (doc_id) JOIN qn USING (item_id) GROUP BY ALL HAVING score > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 12) DESC, doc_id) AS rank FROM hits)
SELECT item_id, rank::INTEGER AS rank, doc_id, score, matched FROM r WHERE rank <= 10
"""

ATTRIBUTE_AUTHORS_SQL = f"""WITH {current_corpus_cte(inputs.DEFAULT_LIBRARY_ROOT)},
au AS (SELECT doc_id, {author_sql('path')} AS author FROM cur),
c AS (SELECT doc_id, lang, term, count(*) AS n FROM occ GROUP BY ALL),
b AS (SELECT doc_id, lang, author, sum(n) AS size FROM c JOIN au USING (doc_id) GROUP BY ALL),
u AS (SELECT lang, term, row_number() OVER (PARTITION BY lang ORDER BY sum(n) DESC, term) AS r FROM c GROUP BY lang, term),
s AS (SELECT b.*, u.term, coalesce(c.n, 0) / b.size AS share
      FROM b JOIN u ON u.lang = b.lang AND r <= 150 LEFT JOIN c ON c.doc_id = b.doc_id AND c.term = u.term),
st AS (SELECT lang, term, avg(share) AS mean, stddev_pop(share) AS sd FROM s GROUP BY ALL HAVING min(share) < max(share)),
z AS (SELECT doc_id, lang, author, term, (share - mean) / sd AS z FROM s JOIN st USING (lang, term)),
pairs AS (SELECT a.doc_id, a.term, any_value(a.z) AS z, o.author AS other, a.author IS NOT DISTINCT FROM o.author AS own,
                 avg(o.z) AS profile
          FROM z a JOIN z o ON o.lang = a.lang AND o.term = a.term AND o.doc_id != a.doc_id
          WHERE o.author IS NOT NULL GROUP BY ALL),
d AS (SELECT doc_id, other, own, round(avg(abs(z - profile)), 9) AS delta FROM pairs GROUP BY ALL),
nearest AS (SELECT doc_id, other, delta, row_number() OVER (PARTITION BY doc_id ORDER BY delta, other) AS r FROM d)
SELECT b.doc_id, b.lang, b.author, nearest.other AS nearest_author, nearest.delta AS nearest_delta, d.delta AS author_delta
FROM b LEFT JOIN nearest ON nearest.doc_id = b.doc_id AND r = 1 LEFT JOIN d ON d.doc_id = b.doc_id AND own
"""
