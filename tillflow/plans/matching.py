"""Best keyword matches for many searches at once, from a saved term table.

Scores are those of the ranked search: a term counts by how rare it is among product names.
Looking at every product that holds any word of any search would pair nearly everything,
since some words stand in a third of all names. Two bounds avoid that:

- Each term's own best products are looked at for every search that holds it. They include
  any product that matches by that term alone and can be among the best.
- A product matching several terms scores at most what its rarest matching term and all
  commoner ones of the search can give together. So a term is followed to all its products
  only if that sum reaches the last place that the first step has already filled.

Nothing that could be among the best is left out. Searches with the same terms are answered
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.text import search_terms
from tillflow.session import written

MATCHES = 5
DECIMALS = 6
#: More than rounding can add to a score.
_SLACK = 10.0**-DECIMALS


def best_matches(searches: DataFrame, postings: DataFrame, n_products: int, most: int = MATCHES) -> DataFrame:
    """``(seq, match_rank, product_id, score)``: the ``most`` best products for each search.

    ``searches`` holds ``seq`` and ``query``; ``postings`` the term table of the product
    names (``term, product_id, tf``). Equal scores rank by ascending product id.
    """
    terms = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("tf").alias("tf")).select(
        "term", F.pow(F.log10(F.lit(float(n_products)) / F.col("df")), 2).alias("weight"), "tf")
    asked = searches.select("seq", F.array_sort(F.array_distinct(search_terms("query"))).alias("words"))
    # Per distinct search: its known terms, those that can give most first.
    queries = written(
        asked.select("words").distinct().select("words", F.explode("words").alias("term")).join(terms, "term")
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct(
            (F.col("tf") * F.col("weight")).alias("top"), "term", "weight")), asc=False).alias("terms")), "searches")

    own_best = Window.partitionBy("term").orderBy(F.desc(F.round(F.col("tf") * F.col("weight"), DECIMALS)), "product_id")
    champions = postings.join(terms.select("term", "weight"), "term").withColumn("_place", F.row_number().over(own_best)).where(
        F.col("_place") <= most).select("term", "product_id")
    names = postings.groupBy("product_id").agg(F.collect_list(F.struct("term", "tf")).alias("name_terms"))

    first = _scored(_products_of(queries, F.col("terms"), champions), names)
    last_place = first.groupBy("words").agg(F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(most - 1)).alias("floor"))
    wide = queries.join(last_place, "words").withColumn("floor", F.coalesce("floor", F.lit(0.0)) - _SLACK)
    more = _scored(_products_of(wide, _terms_to_follow(F.col("terms"), F.col("floor")), postings), names)

    place = Window.partitionBy("words").orderBy(F.desc("score"), "product_id")
    best = first.unionByName(more).distinct().withColumn("match_rank", F.row_number().over(place).cast("long")).where(
        F.col("match_rank") <= most)
    return asked.join(best, "words").select("seq", "match_rank", "product_id", "score")


def _terms_to_follow(terms: Column, floor: Column) -> Column:
    """The terms that, with all that come after them, can reach ``floor``; never the last one,
    as products that match by it alone are known."""

    def reaches(term: Column, i: Column) -> Column:
        rest = F.slice(terms, i + 1, F.size(terms))
        return (i + 1 < F.size(terms)) & (F.aggregate(rest, F.lit(0.0), lambda total, t: total + t["top"]) >= floor)

    return F.filter(terms, reaches)


def _products_of(queries: DataFrame, terms: Column, postings: DataFrame) -> DataFrame:
    """Each query with every product that ``postings`` lists for one of ``terms``."""
    asked = queries.select("words", "terms", F.explode(F.transform(terms, lambda t: t["term"])).alias("term"))
    return asked.join(postings.select("term", "product_id"), "term").drop("term").dropDuplicates(["words", "product_id"])


def _scored(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """``(words, product_id, score)`` over all terms that search and name share."""
    weights = F.map_from_entries(F.transform("terms", lambda t: F.struct(t["term"], t["weight"])))
    score = F.aggregate("name_terms", F.lit(0.0), lambda total, t: total + t["tf"] * F.coalesce(
        F.try_element_at(F.col("weights"), t["term"]), F.lit(0.0)))
    return pairs.withColumn("weights", weights).join(names, "product_id").select(
        "words", "product_id", F.round(score, DECIMALS).alias("score"))
