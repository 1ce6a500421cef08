"""Checkout and intake applied to request logs read as streams.

Every micro-batch is handled by ``foreachBatch``: requests already decided
by an earlier batch are dropped (so redelivered copies count once), the
batch job runs against the state left by earlier batches, and the batch's
outputs are committed under its batch id with a marker written last. The
stream's own checkpoint records which input files were consumed, so a
restart resumes without re-reading them, and a replayed batch whose marker
exists changes nothing.

State carried between batches lives in the committed outputs: the latest
products snapshot, the sale ids already used, and the ids, names and phones
already accepted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S
from tillflow.operators import checkout as co
from tillflow.operators import intake
from tillflow.plans.reports import daily_sales
from tillflow.session import run_time
from tillflow.sources.store import Store
from tillflow.streaming.batches import BatchLog, log_stream, sum_into, without_applied

CHECKOUT_OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("code", T.StringType()),
    T.StructField("total_quantity", T.LongType()), T.StructField("total_payment", T.LongType()),
])
CHECKOUT_LINES = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("pos", T.IntegerType()),
    T.StructField("product_id", T.StringType()), T.StructField("price", T.LongType()),
    T.StructField("quantity", T.LongType()), T.StructField("total_price", T.LongType()),
])
REJECTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("code", T.StringType()), T.StructField("message", T.StringType()),
])
DAILY = T.StructType([
    T.StructField("sale_date", T.DateType()), T.StructField("transaction_count", T.LongType()),
    T.StructField("units_sold", T.LongType()), T.StructField("revenue", T.LongType()),
])
PRODUCT_TOTALS = T.StructType([
    T.StructField("product_id", T.StringType()), T.StructField("units_sold", T.LongType()),
    T.StructField("revenue", T.LongType()),
])
PRODUCT_OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("product_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("code", T.StringType()),
])
CUSTOMER_OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("cust_id", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("code", T.StringType()),
    T.StructField("gender", T.StringType()),
])


@dataclass(frozen=True)
class StreamRun:
    """Where a streaming job keeps its checkpoint and its per-batch outputs, and how
    it is triggered: ``processing_time`` (e.g. ``"1 minute"``) keeps it running;
    without it the run consumes what has arrived and stops."""

    checkpoint: str
    outputs: str
    processing_time: str | None = None

    @classmethod
    def under(cls, folder: str, processing_time: str | None = None) -> "StreamRun":
        return cls(f"{folder}/checkpoint", f"{folder}/batches", processing_time)


def _run(stream: DataFrame, handler, run: StreamRun):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", run.checkpoint)
    if run.processing_time:
        return writer.trigger(processingTime=run.processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def checkout_batch_handler(spark: SparkSession, store: Store, log: BatchLog, *, stock_check: str = "basket",
                           more: Callable[[DataFrame, DataFrame, BatchLog], dict[str, DataFrame]] | None = None):
    """The ``foreachBatch`` function applying one micro-batch of checkout requests. ``more``
    makes further tables of a batch from its requests and its accepted ones."""

    def handle(requests: DataFrame, batch_id: int) -> None:
        if log.is_complete(batch_id):
            return
        products = log.read_last("products", S.PRODUCTS) or store.products
        used = store.txn_headers.select("transaction_id").unionByName(
            log.read_all("headers", S.TXN_HEADERS).select("transaction_id")
        )
        fresh = without_applied(requests, log, CHECKOUT_OUTCOMES)
        result = co.checkout(fresh, products, store.customers, store.employees, used,
                             now=run_time(), stock_check=stock_check).with_lines()
        # Per day of the request's own date: a request without one counts under a
        # null day (its stored header carries the batch's run time instead).
        accepted = result.outcomes.where(F.col("code").isNull()).select("seq", "total_quantity", "total_payment").join(
            fresh.dropDuplicates(["seq"]).select("seq", "date", "received_at"), "seq")
        daily = daily_sales(accepted)
        sold = result.lines.groupBy("product_id").agg(
            F.sum("quantity").alias("units_sold"), F.sum("total_price").alias("revenue")
        )
        log.commit(batch_id, {
            "outcomes": result.outcomes,
            "headers": result.headers,
            "lines": result.lines,
            "products": result.products,
            "rejects": result.rejects,
            "daily_sales": sum_into(log.read_last("daily_sales", DAILY), daily, ["sale_date"],
                                    ["transaction_count", "units_sold", "revenue"]),
            "product_sales": sum_into(log.read_last("product_sales", PRODUCT_TOTALS), sold, ["product_id"],
                                      ["units_sold", "revenue"]),
            **(more(requests, accepted, log) if more else {}),
        })

    return handle


def stream_checkout(spark: SparkSession, log_root: str, store: Store, run: StreamRun,
                    files_per_batch: int | None = None, more=None) -> BatchLog:
    """Apply the checkout log under ``log_root`` as a stream; returns its batch log. For
    ``more`` see :func:`checkout_batch_handler`."""
    log = BatchLog(spark, run.outputs)
    stream = log_stream(spark, log_root, "checkout_requests", S.CHECKOUT_REQUESTS, files_per_batch)
    log.query = _run(stream, checkout_batch_handler(spark, store, log, more=more), run)
    return log


def add_products_handler(spark: SparkSession, products: DataFrame, log: BatchLog):
    def handle(requests: DataFrame, batch_id: int) -> None:
        if log.is_complete(batch_id):
            return
        known = products.unionByName(log.read_all("added", S.PRODUCTS))
        fresh = without_applied(requests, log, PRODUCT_OUTCOMES)
        result = intake.add_products(fresh, known)
        accepted = result.outcomes.where(F.col("code").isNull()).select("seq")
        added = fresh.dropDuplicates(["seq"]).join(accepted, "seq", "left_semi").select(*S.PRODUCTS.fieldNames())
        log.commit(batch_id, {"outcomes": result.outcomes, "added": added, "rejects": result.rejects})

    return handle


def stream_add_products(spark: SparkSession, log_root: str, products: DataFrame, run: StreamRun,
                        files_per_batch: int | None = None) -> BatchLog:
    log = BatchLog(spark, run.outputs)
    stream = log_stream(spark, log_root, "product_requests", S.PRODUCT_REQUESTS, files_per_batch)
    log.query = _run(stream, add_products_handler(spark, products, log), run)
    return log


def add_customers_handler(spark: SparkSession, customers: DataFrame, log: BatchLog):
    def handle(requests: DataFrame, batch_id: int) -> None:
        if log.is_complete(batch_id):
            return
        known = customers.unionByName(log.read_all("added", S.CUSTOMERS))
        fresh = without_applied(requests, log, CUSTOMER_OUTCOMES)
        result = intake.add_customers(fresh, known)
        accepted = result.outcomes.where(F.col("code").isNull()).select("seq", F.col("gender").alias("_g"))
        added = fresh.dropDuplicates(["seq"]).join(accepted, "seq").select(
            "cust_id", "name", "phone", F.col("_g").alias("gender"), "address"
        )
        log.commit(batch_id, {"outcomes": result.outcomes, "added": added, "rejects": result.rejects})

    return handle


def stream_add_customers(spark: SparkSession, log_root: str, customers: DataFrame, run: StreamRun,
                         files_per_batch: int | None = None) -> BatchLog:
    log = BatchLog(spark, run.outputs)
    stream = log_stream(spark, log_root, "customer_requests", S.CUSTOMER_REQUESTS, files_per_batch)
    log.query = _run(stream, add_customers_handler(spark, customers, log), run)
    return log


def restock_handler(spark: SparkSession, products: DataFrame, log: BatchLog):
    def handle(requests: DataFrame, batch_id: int) -> None:
        if log.is_complete(batch_id):
            return
        current = log.read_last("products", S.PRODUCTS) or products
        fresh = without_applied(requests, log, PRODUCT_OUTCOMES)
        result = intake.restock(fresh, current)
        log.commit(batch_id, {"outcomes": result.outcomes, "products": result.table, "rejects": result.rejects})

    return handle


def stream_restock(spark: SparkSession, log_root: str, products: DataFrame, run: StreamRun,
                   files_per_batch: int | None = None) -> BatchLog:
    log = BatchLog(spark, run.outputs)
    stream = log_stream(spark, log_root, "restock_requests", S.RESTOCK_REQUESTS, files_per_batch)
    log.query = _run(stream, restock_handler(spark, products, log), run)
    return log
