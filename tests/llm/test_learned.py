"""Learned operators: accuracy on rows they haven't learned from, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import language, toxicity
from tillflow.llm.tables import id_remainder


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def test_languages_of_held_out_texts(tables):
    docs, held_out = tables[0], id_remainder(4) == 2
    found = language.identify_languages(docs, docs.where(~held_out)).where(held_out).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_toxicity_of_held_out_texts(tables):
    docs, labels = tables
    held_out = id_remainder(4) == 2
    scores = toxicity.toxicity_scores(docs, labels.where(~held_out))
    rows = scores.join(labels.where(held_out), "doc_id").select("score", "toxic").toPandas()
    said, true = rows.score >= toxicity.THRESHOLD, rows.toxic == 1
    assert np.sum(said & true) / np.sum(true) > 0.7 and np.sum(said & true) / np.sum(said) > 0.8
    assert np.mean(rows.score[true].to_numpy()[:, None] > rows.score[~true].to_numpy()) > 0.95


def test_odd_texts_and_no_labels(docs):
    unlearned = language.identify_languages(docs, docs.where(F.lit(False)))
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}
    found = {r.doc_id: r for r in language.identify_languages(docs, docs).collect()}
    assert len(found) > 50 and all(found[i].lang_pred == "und" for i in (1, 2, 3)) and found[10].lang_pred == "en"
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    assert {r.score for r in toxicity.toxicity_scores(docs, labels).collect()} == {0.0}
