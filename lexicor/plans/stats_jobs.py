"""Per-language and per-document statistics of the kept terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicor.functions import paths
from lexicor.operators import tokens as tok
from lexicor.operators import weights as w
from lexicor.operators.ranking import competition_rank, top_k
from lexicor.plans import inputs
from lexicor.plans.inputs import DEFAULT_LIBRARY_ROOT
from lexicor.plans.sql_parts import author_sql, current_corpus_cte
from lexicor.plans.sql_parts import documents_cte as _docs
from lexicor.session import broadcast_if_small, reliable_checkpoint, reuse
from lexicor.sources.tables import read_table


def _lang_tf(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """``doc_id, lang, term, tf`` of all deliveries."""
    docs = inputs.all_documents(spark, tables_dir) if docs is None else docs
    return tok.term_counts(docs, inputs.stop_terms(spark, tables_dir))


def _lang_terms(tf: DataFrame) -> DataFrame:
    """``lang, term, occurrences, docs`` from per-document term frequencies."""
    return tf.groupBy("lang", "term").agg(
        F.sum("tf").alias("occurrences"), F.count(F.lit(1)).alias("docs"))


def language_corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, docs, tokens, kept, terms, empty_docs`` per language.

    The texts are read once, into counts by document and term.
    """
    flagged = reliable_checkpoint(
        tok.flag_stopwords(inputs.all_documents(spark, tables_dir), inputs.stop_terms(spark, tables_dir)))
    per_doc = flagged.groupBy("doc_id", "lang").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("stop"), 0).otherwise(F.col("n"))).alias("kept"))
    per_lang = per_doc.groupBy("lang").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens"),
        F.sum("kept").alias("kept"),
        F.count(F.when(F.col("kept") == 0, F.lit(1))).alias("empty_docs"))
    terms = (flagged.filter(F.col("term").isNotNull() & ~F.col("stop"))
             .select("lang", "term").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("terms")))
    return per_lang.join(terms, per_lang["lang"].eqNullSafe(terms["lang"]), "left").select(
        per_lang["lang"], "docs", "tokens", "kept",
        F.coalesce(F.col("terms"), F.lit(0)).cast("bigint").alias("terms"), "empty_docs")


def _lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = inputs.all_documents(spark, tables_dir)
    return tok.tokenized(docs).select("lang", F.size("tokens").cast("bigint").alias("len"))


def document_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ``min_len, p50, p90, max_len`` of token counts per language.

    pXX is the smallest length L with at least XX% of the language's
    documents of length <= L.  It is read off the histogram of lengths (one
    row per language and distinct length), with integer arithmetic only.
    """
    hist = _lengths(spark, tables_dir).groupBy("lang", "len").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("lang").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("lang")
    cum = hist.select("lang", "len", F.sum("_n").over(upto).alias("_cum"),
                      F.sum("_n").over(whole).alias("_docs"))

    def smallest_reaching(num: int, den: int):
        return F.min(F.when(F.col("_cum") * den >= F.col("_docs") * num, F.col("len")))

    return cum.groupBy("lang").agg(
        F.max("_docs").cast("bigint").alias("docs"), F.min("len").alias("min_len"),
        smallest_reaching(1, 2).alias("p50"), smallest_reaching(9, 10).alias("p90"),
        F.max("len").alias("max_len"))


def top_terms_per_language(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``lang, rank, term, occurrences, docs`` for the k most frequent terms."""
    ranked = top_k(_lang_terms(_lang_tf(spark, tables_dir)), ["lang"],
                   [F.desc("occurrences"), F.asc("term")], k)
    return ranked.select("lang", F.col("rank").cast("int"), "term", "occurrences", "docs")


def top_keywords_per_document(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``doc_id, rank, term, tf_idf``: each document's k best-scoring terms."""
    from lexicor.plans.text_jobs import scores

    scored = scores(spark, tables_dir, inputs.all_documents(spark, tables_dir))
    ranked = top_k(scored, ["doc_id"], [F.desc("tf_idf"), F.asc("term")], k)
    return ranked.select("doc_id", F.col("rank").cast("int"), "term", "tf_idf")


def hapax_terms_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, term, doc_id`` for terms occurring exactly once in a language."""
    return (_lang_tf(spark, tables_dir).groupBy("lang", "term")
            .agg(F.sum("tf").alias("_n"), F.max("doc_id").alias("doc_id"))
            .filter(F.col("_n") == 1).select("lang", "term", "doc_id"))


def term_rank_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, term, occurrences, rank, share`` for every term of each language."""
    terms = reuse(_lang_terms(_lang_tf(spark, tables_dir)))
    totals = broadcast_if_small(terms.groupBy("lang").agg(F.sum("occurrences").alias("_total")))
    ranked = competition_rank(terms.select("lang", "term", "occurrences"), ["lang"], "occurrences")
    return ranked.join(totals, "lang").select(
        "lang", "term", "occurrences", F.col("rank").cast("bigint"),
        (F.col("occurrences") / F.col("_total")).alias("share"))


def language_vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang_a, lang_b, shared, total, jaccard`` for each pair of languages.

    Each term meets at most one row per language in the self-join, so the
    pairs a term yields are bounded by the number of languages squared.
    """
    vocab = reuse(_lang_tf(spark, tables_dir).select("lang", "term").distinct())
    a, b = vocab.alias("a"), vocab.alias("b")
    shared = (a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.lang") < F.col("b.lang")))
              .groupBy(F.col("a.lang").alias("lang_a"), F.col("b.lang").alias("lang_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    sizes = vocab.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sa, sb = broadcast_if_small(sizes).alias("sa"), broadcast_if_small(sizes).alias("sb")
    pairs = sa.join(sb, F.col("sa.lang") < F.col("sb.lang")).select(
        F.col("sa.lang").alias("lang_a"), F.col("sb.lang").alias("lang_b"),
        F.col("sa.n").alias("n_a"), F.col("sb.n").alias("n_b"))
    return (pairs.join(shared, ["lang_a", "lang_b"], "left")
            .withColumn("shared", F.coalesce(F.col("shared"), F.lit(0)).cast("bigint"))
            .withColumn("total", (F.col("n_a") + F.col("n_b") - F.col("shared")).cast("bigint"))
            .select("lang_a", "lang_b", "shared", "total",
                    (F.col("shared") / F.col("total")).alias("jaccard")))


def idf_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``term, idf_corpus, idf_supplied, delta`` for terms in both tables."""
    from lexicor.plans.text_jobs import inverse_document_frequency

    own = inverse_document_frequency(spark, tables_dir).select("term", F.col("idf").alias("idf_corpus"))
    supplied = broadcast_if_small(read_table(spark, tables_dir, "idf_weights").select(
        "term", F.col("idf").alias("idf_supplied")))
    return own.join(supplied, "term").withColumn(
        "delta", F.col("idf_corpus") - F.col("idf_supplied"))


def language_scoped_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, lang, term, tf, tf_idf`` with each language its own corpus."""
    docs = inputs.all_documents(spark, tables_dir)
    tf = reuse(_lang_tf(spark, tables_dir, docs))
    n_lang = broadcast_if_small(docs.groupBy("lang").agg(F.count(F.lit(1)).alias("_n")))
    df_lang = tf.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("_df"))
    return (tf.join(df_lang, ["lang", "term"]).join(n_lang, "lang")
            .select("doc_id", "lang", "term", "tf",
                    (F.col("tf") * w.idf_column(F.col("_n"), F.col("_df"))).alias("tf_idf")))


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, tokens, covered, coverage``: share of kept tokens a saved vocabulary holds."""
    docs = inputs.all_documents(spark, tables_dir)
    vocab = broadcast_if_small(read_table(spark, tables_dir, "vocab_terms").select(
        "term", F.lit(True).alias("_known")))
    counts = (_lang_tf(spark, tables_dir, docs).join(vocab, "term", "left")
              .groupBy("lang").agg(
                  F.sum("tf").alias("tokens"),
                  F.sum(F.when(F.col("_known"), F.col("tf")).otherwise(0)).alias("covered")))
    langs = docs.select("lang").distinct()
    return (langs.join(counts, langs["lang"].eqNullSafe(counts["lang"]), "left")
            .select(langs["lang"],
                    F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce(F.col("covered"), F.lit(0)).cast("bigint").alias("covered"))
            .withColumn("coverage", F.when(F.col("tokens") > 0,
                                           F.col("covered") / F.col("tokens"))))


def author_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``author, rank, term, score``: TF-IDF with each author's documents as one."""
    docs = inputs.corpus(spark, tables_dir).withColumn(
        "author", paths.author_from_path(F.col("path"))).filter(F.col("author").isNotNull())
    kept = tok.kept_tokens(docs, inputs.stop_terms(spark, tables_dir), carry=("author",))
    tf = reuse(kept.groupBy("author", "term").agg(F.count(F.lit(1)).alias("tf")))
    n_authors = docs.agg(F.count_distinct("author")).scalar()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "term").withColumn(
        "score", F.col("tf") * w.idf_column(n_authors, F.col("df")))
    ranked = top_k(scored, ["author"], [F.desc("score"), F.asc("term")], k)
    return ranked.select("author", F.col("rank").cast("int"), "term", "score")



def language_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``lang, rank, term, score``: the terms that set each language apart.

    Each language's deliveries count as one document: tf = kept occurrences
    in the language, df = languages using the term, N = languages with a
    document, score = tf * ln(N / df).  Terms every language uses score 0.
    """
    docs = inputs.all_documents(spark, tables_dir)
    terms = reuse(_lang_terms(_lang_tf(spark, tables_dir, docs)))
    n_langs = docs.agg(F.count_distinct("lang")).scalar()
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = terms.join(df, "term").withColumn(
        "score", F.col("occurrences") * w.idf_column(n_langs, F.col("df")))
    ranked = top_k(scored, ["lang"], [F.desc("score"), F.asc("term")], k)
    return ranked.select("lang", F.col("rank").cast("int"), "term", "score")

# Reference SQL (DuckDB) stating what each job above returns.
LANGUAGE_CORPUS_STATS_SQL = f"""WITH {_docs()},
per_doc AS (SELECT d.doc_id, d.lang, len(d.tokens) AS tokens,
                   (SELECT count(*) FROM kept k WHERE k.doc_id = d.doc_id) AS kept FROM docs d),
per_lang AS (SELECT lang, count(*) AS docs, sum(tokens)::BIGINT AS tokens, sum(kept)::BIGINT AS kept,
                    count(*) FILTER (WHERE kept = 0) AS empty_docs FROM per_doc GROUP BY lang),
terms AS (SELECT lang, count(DISTINCT term) AS terms FROM kept GROUP BY lang)
SELECT p.lang, docs, tokens, kept, coalesce(terms, 0) AS terms, empty_docs
FROM per_lang p LEFT JOIN terms t ON p.lang IS NOT DISTINCT FROM t.lang
"""

DOCUMENT_LENGTH_QUANTILES_SQL = f"""WITH {_docs()},
r AS (SELECT lang, len(tokens) AS len, row_number() OVER (PARTITION BY lang ORDER BY len(tokens)) AS r,
             count(*) OVER (PARTITION BY lang) AS n FROM docs)
SELECT lang, any_value(n) AS docs, min(len)::BIGINT AS min_len,
       min(len) FILTER (WHERE r * 2 >= n)::BIGINT AS p50,
       min(len) FILTER (WHERE r * 10 >= 9 * n)::BIGINT AS p90, max(len)::BIGINT AS max_len
FROM r GROUP BY lang
"""

_LANG_TERMS = "lt AS (SELECT lang, term, sum(tf)::BIGINT AS occurrences, count(*) AS docs FROM tf GROUP BY lang, term)"

TOP_TERMS_PER_LANGUAGE_SQL = f"""WITH {_docs()}, {_LANG_TERMS},
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, term) AS rank FROM lt)
SELECT lang, rank::INTEGER AS rank, term, occurrences, docs FROM r WHERE rank <= 20
"""

TOP_KEYWORDS_PER_DOCUMENT_SQL = f"""WITH {_docs()},
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY tf_idf DESC, term) AS rank FROM scores)
SELECT doc_id, rank::INTEGER AS rank, term, tf_idf FROM r WHERE rank <= 10
"""

HAPAX_TERMS_PER_LANGUAGE_SQL = f"""WITH {_docs()}
SELECT lang, term, max(doc_id) AS doc_id FROM tf GROUP BY lang, term HAVING sum(tf) = 1
"""

TERM_RANK_FREQUENCY_SQL = f"""WITH {_docs()}, {_LANG_TERMS}
SELECT lang, term, occurrences,
       rank() OVER (PARTITION BY lang ORDER BY occurrences DESC)::BIGINT AS rank,
       occurrences / sum(occurrences) OVER (PARTITION BY lang) AS share
FROM lt
"""

LANGUAGE_VOCABULARY_OVERLAP_SQL = f"""WITH {_docs()},
lv AS (SELECT DISTINCT lang, term FROM kept),
sz AS (SELECT lang, count(*) AS n FROM lv GROUP BY lang),
pairs AS (SELECT a.lang AS lang_a, b.lang AS lang_b, a.n AS n_a, b.n AS n_b
          FROM sz a JOIN sz b ON a.lang < b.lang),
sh AS (SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS shared
       FROM lv a JOIN lv b ON a.term = b.term AND a.lang < b.lang GROUP BY 1, 2)
SELECT lang_a, lang_b, coalesce(shared, 0) AS shared, (n_a + n_b - coalesce(shared, 0)) AS total,
       coalesce(shared, 0) / (n_a + n_b - coalesce(shared, 0)) AS jaccard
FROM pairs LEFT JOIN sh USING (lang_a, lang_b)
"""

IDF_DRIFT_SQL = f"""WITH {_docs()}
SELECT term, i.idf AS idf_corpus, w.idf AS idf_supplied, i.idf - w.idf AS delta
FROM idf i JOIN idf_weights w USING (term)
"""

LANGUAGE_SCOPED_TFIDF_SQL = f"""WITH {_docs()},
nl AS (SELECT lang, count(*) AS n FROM docs GROUP BY lang),
dl AS (SELECT lang, term, count(*) AS df FROM tf GROUP BY lang, term)
SELECT doc_id, lang, term, tf, tf * ln(n::DOUBLE / df) AS tf_idf
FROM tf JOIN dl USING (lang, term) JOIN nl USING (lang)
"""

VOCABULARY_COVERAGE_SQL = f"""WITH {_docs()},
langs AS (SELECT DISTINCT lang FROM docs),
c AS (SELECT k.lang, count(*) AS tokens, count(v.term) AS covered
      FROM kept k LEFT JOIN vocab_terms v ON v.term = k.term GROUP BY k.lang)
SELECT l.lang, coalesce(tokens, 0) AS tokens, coalesce(covered, 0) AS covered,
       CASE WHEN coalesce(tokens, 0) > 0 THEN covered / tokens END AS coverage
FROM langs l LEFT JOIN c ON l.lang IS NOT DISTINCT FROM c.lang
"""

AUTHOR_KEYWORDS_SQL = f"""WITH {current_corpus_cte(DEFAULT_LIBRARY_ROOT)},
au AS (SELECT doc_id, {author_sql('path')} AS author FROM cur),
atf AS (SELECT a.author, k.term, count(*) AS tf FROM kept k JOIN au a USING (doc_id)
       WHERE a.author IS NOT NULL GROUP BY 1, 2),
na AS (SELECT count(DISTINCT author) AS n FROM au WHERE author IS NOT NULL),
ad AS (SELECT term, count(*) AS df FROM atf GROUP BY term),
sc AS (SELECT author, term, tf * ln(n::DOUBLE / df) AS score FROM atf JOIN ad USING (term), na),
r AS (SELECT *, row_number() OVER (PARTITION BY author ORDER BY score DESC, term) AS rank FROM sc)
SELECT author, rank::INTEGER AS rank, term, score FROM r WHERE rank <= 10
"""

LANGUAGE_KEYWORDS_SQL = f"""WITH {_docs()}, {_LANG_TERMS},
nl AS (SELECT count(DISTINCT lang) AS n FROM docs),
ld AS (SELECT term, count(*) AS df FROM lt GROUP BY term),
sc AS (SELECT lang, term, occurrences * ln(n::DOUBLE / df) AS score FROM lt JOIN ld USING (term), nl),
r AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, term) AS rank FROM sc)
SELECT lang, rank::INTEGER AS rank, term, score FROM r WHERE rank <= 10
"""
