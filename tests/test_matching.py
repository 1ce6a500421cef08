"""Best matches of many searches at once, against scoring every product for each."""

from __future__ import annotations

import math
import re
from collections import Counter

import duckdb

from tillflow.functions.text import STOPWORDS
from tillflow.jobs.reports import similar_products
from tillflow.plans.matching import best_matches
from tillflow.plans.search import postings


def terms(text):
    found = [w.lower() for w in re.findall(r"\w+", text or "")]
    return [w for w in found if 3 <= len(w) <= 84 and w not in STOPWORDS]


def every_score(searches, products):
    names = {i: Counter(terms(name)) for i, name in products}
    held = Counter(t for words in names.values() for t in words)
    out = set()
    for seq, query in searches:
        weights = {t: math.log10(len(products) / held[t]) ** 2 for t in set(terms(query)) if t in held}
        scores = [(-round(sum(weights.get(t, 0) * n for t, n in words.items()), 6), i)
                  for i, words in names.items() if weights.keys() & words.keys()]
        out |= {(seq, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:5], start=1)}
    return out


def rounded(rows):
    return {(seq, rank, i, round(score, 5)) for seq, rank, i, score in rows}


def test_requests_find_the_names_like_theirs(spark, data_dir):
    root = f"{data_dir}/odd"
    query = duckdb.connect().execute
    searches = query(f"SELECT DISTINCT seq, name FROM '{root}/product_requests.parquet'").fetchall()
    products = query(f"SELECT product_id, name FROM '{root}/products.parquet'").fetchall()
    got = [tuple(r) for r in similar_products(spark, root).collect()]
    assert rounded(got) == rounded(every_score(searches, products)) and len(got) == len(set(got))


def test_common_words_and_ties(spark):
    """Made-up names in which some words are everywhere, so that most scores are equal."""
    names = [f"water {['still', 'cold', 'fresh'][i % 3]} {'bottle' if i % 2 else 'can'}{' water' * (i % 7 == 0)} b{i % 20}x"
             for i in range(300)]
    products = [(f"P{i * 7919 % 1000:03d}", name) for i, name in enumerate(names)]
    searches = [(1, "water"), (2, "Water bottle"), (3, "cold can water b7x"), (4, None), (5, "the"), (6, "nothing like it"),
                (7, "water water bottle"), (8, "fresh still cold"), (9, "b3x"), (10, "WATER BOTTLE")]
    frame = spark.createDataFrame(products, "product_id string, name string")
    asked = spark.createDataFrame(searches, "seq long, query string")
    got = [tuple(r) for r in best_matches(asked, postings(frame), len(products)).collect()]
    assert rounded(got) == rounded(every_score(searches, products))
    assert best_matches(asked.limit(0), postings(frame), 300).isEmpty()
