"""Sales kept in buckets by sale id, so that joins by it need no shuffle.

Headers and lines are hashed into the same number of buckets and sorted by
``transaction_id`` when they are saved. Whatever joins or groups them by sale id
afterwards reads bucket by bucket; only other tables still move. That pays off
as soon as a saved store is read more than once.

Spark knows buckets through its catalog, so both are saved as tables there. Their
files are plain Parquet under the given root and open with
:func:`tillflow.sources.store.load_store` as well, without the buckets.

A bucket is read by one task, as a stream. Rows without a sale id share one; they
match nothing, so it costs a scan and no more.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillflow import schema as S
from tillflow.sources.store import Store, table_path

BUCKETED = ("txn_headers", "txn_details")
#: Lines that a bucket holds at most, on average.
ROWS_PER_BUCKET = 4_000_000


def bucket_count(lines: DataFrame) -> int:
    """Enough buckets for the lines, and no fewer than the session's shuffle partitions."""
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, ceil(lines.count() / ROWS_PER_BUCKET))


def save_sales_in_buckets(store: Store, root: str, prefix: str, buckets: int | None = None) -> None:
    """Write headers and lines under a new ``root``, as the tables ``<prefix>_txn_headers``
    and ``<prefix>_txn_details``; fails if a table or its files exist."""
    buckets = buckets or bucket_count(store.txn_details)
    for name in BUCKETED:
        rows = store.table(name).select(*S.STORE_TABLES[name].names)
        # Dealt as the buckets are, so that each is one file written by one task.
        rows.repartition(buckets, "transaction_id").write.format("parquet").bucketBy(buckets, "transaction_id").sortBy(
            "transaction_id").option("path", table_path(root, name)).saveAsTable(f"{prefix}_{name}", mode="errorifexists")


def open_sales_in_buckets(spark: SparkSession, store: Store, prefix: str) -> Store:
    """``store`` with its headers and lines read from the bucketed tables."""
    return store.replace(**{name: spark.table(f"{prefix}_{name}") for name in BUCKETED})
