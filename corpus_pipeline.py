"""From raw documents to token ids for training: drop bad documents and shared lines, keep
one of each group of near copies, mix the sources and encode.

Each stage is ``stage(spark, docs, root)``: it takes all documents the stage before kept
and returns documents again, the last one token ids. :func:`run` writes every stage's
result as Parquet and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import bpe, lines, mixing, near_duplicates, repetition
from tillflow.llm.tables import DOCUMENT_COLUMNS, read_table, stored


def drop_bad_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Only documents that pass the repetition rules."""
    return repetition.keep_good_documents(docs.select(*DOCUMENT_COLUMNS))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    cleaned = lines.drop_shared_lines(docs, "lang", "source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, as packed little-endian 32-bit integers."""
    return bpe.encode(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
