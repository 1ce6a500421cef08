"""Each operator applied to its whole table. ``query(spark, root)`` reads
``<root>/<table>.parquet`` and returns one row per document, page or neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    bpe, html_text, language, lines, mixing, near_duplicates, neighbours, packing, periodic, repetition, scoring, toxicity,
)
from tillflow.llm.tables import id_remainder, read_table

#: Documents of this fold are held out from learning.
HELD_OUT_FOLD = 2


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of sources at target weights."""
    return mixing.mix_plan(read_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest neighbours of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, directly or through others."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), width=2, percent=80)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    held_out = id_remainder(4) == HELD_OUT_FOLD
    labels = read_table(spark, root, "labels").where(~held_out)
    return toxicity.toxicity_scores(read_table(spark, root, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, those dropped because many documents share them, and a digest of the rest."""
    return lines.drop_shared_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document and whether it is good enough to keep."""
    return repetition.repetition_quality(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from nine tenths of them."""
    held_out = id_remainder(10) == 0
    scored = scoring.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the languages given outside the held-out fold."""
    docs, held_out = read_table(spark, root, "documents"), id_remainder(4) == HELD_OUT_FOLD
    return language.identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode(read_table(spark, root, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of a fixed length."""
    pieces = packing.token_pieces(read_table(spark, root, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of all runs and
    of the text without their repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    written = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))))
    top = periodic.periodic_runs(docs).withColumn("top", longest.cast("struct<length: long, start: long, period: long>"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
