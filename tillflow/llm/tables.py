"""Opening the text tables and naming their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import new_run_dir

#: Columns of the documents table.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents(docs: DataFrame, *more: str) -> DataFrame:
    """Only the id and text (and ``more``) of each document, in the types operators expect;
    other columns, whatever their names, never reach a scan or a shuffle."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def id_remainder(parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``: a fixed split into folds.
    A null id falls in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared run folder and read again.

    A lost executor then costs no more than the step at hand, and in loops each round's
    plan starts afresh, without the filters and statistics of all rounds before.
    """
    path = new_run_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
