"""Store jobs: typed scans, the save-and-reload round trip, and log ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.jobs.common import RunFolder, open_log, open_store
from tillflow.session import new_run_dir
from tillflow.sources.store import empty_store, load_store, save_store


def scan_customers(spark: SparkSession, root: str) -> DataFrame:
    return open_store(spark, root).customers


def scan_employees(spark: SparkSession, root: str) -> DataFrame:
    return open_store(spark, root).employees


def scan_products(spark: SparkSession, root: str) -> DataFrame:
    return open_store(spark, root).products


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_store(spark, root).txn_headers


def scan_transaction_details(spark: SparkSession, root: str) -> DataFrame:
    return open_store(spark, root).txn_details


class RoundTripMismatch(AssertionError):
    """A table read back from a saved store differs from what was saved."""


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether both hold the same rows equally often; each is shuffled once."""
    both = one.withColumn("_n", F.lit(1)).unionByName(other.withColumn("_n", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the store under a new root, read it back, and verify each table is the
    same multiset of rows. Returns the row count read back per table.

    Also saves an empty store and checks it reads back as five empty typed tables.
    """
    store = open_store(spark, root)
    target = new_run_dir(spark, "store_roundtrip")
    save_store(store, f"{target}/store")
    back = load_store(spark, f"{target}/store")
    counts = []
    for name, original in store.items():
        copy = back.table(name)
        if not _same_rows(original, copy):
            raise RoundTripMismatch(f"{name} changed on the round trip")
        counts.append((name, copy.count()))
    save_store(empty_store(spark), f"{target}/empty")
    reset = load_store(spark, f"{target}/empty")
    for name, df in reset.items():
        if df.schema != S.STORE_TABLES[name] or df.take(1):
            raise RoundTripMismatch(f"empty {name} did not read back empty and typed")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_log(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a raw log into (requests, quarantined rows, per-log counts).

    Identical rows sharing a ``seq`` are one request delivered more than once.
    A row with a null ``seq``, or whose ``seq`` also carries different
    content, is quarantined.
    """
    cols = log.columns
    copies = log.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_seq = copies.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    clean_seq = per_seq.where(F.col("seq").isNotNull() & (F.col("_versions") == 1))
    requests = copies.join(clean_seq.select("seq"), "seq", "left_semi").select(*cols)
    quarantined = log.join(clean_seq.select("seq"), "seq", "left_anti")
    counts = per_seq.agg(
        F.sum("_rows").alias("rows_read"),
        F.sum(F.when(F.col("seq").isNotNull() & (F.col("_versions") == 1), 1).otherwise(0)).alias("requests"),
        F.sum(F.when(F.col("seq").isNotNull() & (F.col("_versions") == 1), F.col("_rows") - 1).otherwise(0))
        .alias("redelivered"),
        F.sum(F.when(F.col("seq").isNull() | (F.col("_versions") > 1), F.col("_rows")).otherwise(0))
        .alias("quarantined"),
    )
    return requests, quarantined, counts


def ingest_request_logs(spark: SparkSession, root: str) -> DataFrame:
    """Read the four request logs under their schemas, write each log's requests and
    quarantined rows, and count what was read."""
    run = RunFolder(spark, "ingest_request_logs")
    reports = []
    for name in S.REQUEST_LOGS:
        requests, quarantined, counts = ingest_log(open_log(spark, root, name))
        run.write(f"{name}/requests", requests)
        run.write(f"{name}/quarantined", quarantined)
        reports.append(counts.select(F.lit(name).alias("log_name"), *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows_read", "requests", "redelivered", "quarantined")
        ]))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return run.write("summary", out.repartition(1))
