"""Keyword search over product names.

A postings table (term, product, count) replaces a full-text index. Search
filters postings by the query's terms and scores matches with TF-IDF:
``score = sum over matched query terms of tf * log10(N / df) ** 2``, where
``N`` counts product rows and ``df`` the rows holding the term. Tokens are
lower-cased runs of letters, digits and underscore, 3 to 84 characters long,
minus stopwords; there is no stemming or accent folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.ordering import with_global_rank
from tillflow.functions.text import MAX_TOKEN, MIN_TOKEN, STOPWORDS, folded, search_terms


def postings(products: DataFrame) -> DataFrame:
    """``(term, product_id, tf)``: one row per distinct term of each product name."""
    return (
        products.select("product_id", F.explode(search_terms("name")).alias("term"))
        .groupBy("term", "product_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def _stopword_list() -> str:
    return ", ".join(f"'{w}'" for w in STOPWORDS)


POSTINGS_SQL = f"""
SELECT term, product_id, COUNT(*) AS tf FROM (
  SELECT product_id, lower(word) AS term FROM (
    SELECT product_id, unnest(regexp_extract_all(name, '[\\p{{L}}\\p{{N}}_]+')) AS word FROM products))
WHERE length(term) BETWEEN {MIN_TOKEN} AND {MAX_TOKEN} AND term NOT IN ({_stopword_list()})
GROUP BY term, product_id
"""


def query_terms(spark: SparkSession, query: str) -> DataFrame:
    """The distinct search terms of ``query``, tokenised exactly as names are."""
    return spark.createDataFrame([(query,)], "q string").select(
        F.explode(F.array_distinct(search_terms("q"))).alias("term")
    )


def _matches(products: DataFrame, query: str) -> DataFrame:
    terms = query_terms(products.sparkSession, query)
    # The query's terms: a handful of rows fixed by the parameter, safe to broadcast.
    return postings(products).join(F.broadcast(terms), "term")


def search(products: DataFrame, query: str) -> DataFrame:
    """Products whose name holds at least one term of ``query``."""
    hits = _matches(products, query).select("product_id").distinct()
    return products.join(hits, "product_id", "left_semi").select("product_id", "name")


SEARCH_QUERY = "drinking water"

_QUERY_TERMS_SQL = f"""
SELECT DISTINCT term FROM (SELECT unnest(regexp_extract_all(lower(q), '[\\p{{L}}\\p{{N}}_]+')) AS term
                           FROM (SELECT '{SEARCH_QUERY}' AS q))
WHERE length(term) BETWEEN {MIN_TOKEN} AND {MAX_TOKEN} AND term NOT IN ({_stopword_list()})
"""

PRODUCT_SEARCH_SQL = f"""
SELECT product_id, name FROM products
WHERE product_id IN (SELECT product_id FROM ({POSTINGS_SQL}) WHERE term IN ({_QUERY_TERMS_SQL}))
"""


def ranked_search(products: DataFrame, query: str) -> DataFrame:
    """Matches of ``query`` with their TF-IDF ``score`` and ``rank`` (1 is best; ties
    in score are ranked by product id)."""
    n_rows = products.count()
    hits = _matches(products, query)
    df = hits.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    weight = F.pow(F.log10(F.lit(float(n_rows)) / F.col("_df")), 2)
    scored = (
        hits.join(df, "term")
        .groupBy("product_id")
        .agg(F.sum(F.col("tf") * weight).alias("score"))
        .join(products.select("product_id", "name"), "product_id")
    )
    ranked = with_global_rank(scored, [F.desc("score"), F.asc("product_id")], "rank")
    return ranked.select("product_id", "name", "score", F.col("rank").cast("long"))


PRODUCT_SEARCH_RANKED_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
     q AS ({_QUERY_TERMS_SQL}),
     hits AS (SELECT p.* FROM p JOIN q ON p.term = q.term),
     df AS (SELECT term, COUNT(*) AS df FROM hits GROUP BY term),
     s AS (SELECT h.product_id,
                  SUM(h.tf * pow(log10((SELECT COUNT(*) FROM products) / df.df), 2)) AS score
           FROM hits h JOIN df ON df.term = h.term GROUP BY h.product_id)
SELECT s.product_id, pr.name, s.score, row_number() OVER (ORDER BY s.score DESC, s.product_id) AS rank
FROM s JOIN products pr ON pr.product_id = s.product_id
"""


def products_named(products: DataFrame, name: str) -> DataFrame:
    """Products whose name equals ``name`` ignoring case and accents (blanks count)."""
    return products.where(folded("name") == F.lit(name))


NAME_LOOKUP = "kelora drinking water 600ml"

PRODUCT_NAME_LOOKUP_SQL = f"""
SELECT * FROM products WHERE lower(strip_accents(name)) = lower(strip_accents('{NAME_LOOKUP}'))
"""
