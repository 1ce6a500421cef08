"""Streaming jobs: each reads its request log as a stream, runs until the log is
consumed, and returns the accumulated result.

``folder`` keeps the stream's checkpoint and outputs. A job that is started again
with the folder of an earlier run goes on where that one stopped; without it, each
start begins a run of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schema as S
from tillflow.jobs.common import open_store
from tillflow.session import new_run_dir
from tillflow.streaming import jobs as sj
from tillflow.streaming import late


def _run(spark: SparkSession, name: str, folder: str | None) -> sj.StreamRun:
    return sj.StreamRun.under(folder or new_run_dir(spark, name))


def stream_checkout(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Outcome of every checkout request, applied micro-batch by micro-batch."""
    log = sj.stream_checkout(spark, root, open_store(spark, root), _run(spark, "stream_checkout", folder))
    return log.read_all("outcomes", sj.CHECKOUT_OUTCOMES)


def stream_daily_sales(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily sales of the streamed checkouts, kept current batch by batch."""
    log = sj.stream_checkout(spark, root, open_store(spark, root), _run(spark, "stream_daily_sales", folder))
    last = log.read_last("daily_sales", sj.DAILY)
    return last if last is not None else spark.createDataFrame([], sj.DAILY)


def stream_product_sales(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Units and revenue per product of the streamed checkouts."""
    log = sj.stream_checkout(spark, root, open_store(spark, root), _run(spark, "stream_product_sales", folder))
    last = log.read_last("product_sales", sj.PRODUCT_TOTALS)
    return last if last is not None else spark.createDataFrame([], sj.PRODUCT_TOTALS)


def stream_add_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    log = sj.stream_add_products(spark, root, open_store(spark, root).products, _run(spark, "stream_add_products", folder))
    return log.read_all("outcomes", sj.PRODUCT_OUTCOMES)


def stream_add_customers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    log = sj.stream_add_customers(spark, root, open_store(spark, root).customers,
                                  _run(spark, "stream_add_customers", folder))
    return log.read_all("outcomes", sj.CUSTOMER_OUTCOMES)


def stream_restock(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The product table after the streamed restocks."""
    products = open_store(spark, root).products
    log = sj.stream_restock(spark, root, products, _run(spark, "stream_restock", folder))
    last = log.read_last("products", S.PRODUCTS)
    return last if last is not None else products


def stream_checkout_late_report(spark: SparkSession, root: str, folder: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Daily sales per till day; a day becomes final a week after its end."""
    log = sj.stream_checkout(spark, root, open_store(spark, root), _run(spark, "stream_checkout_late_report", folder),
                             files_per_batch, more=late.late_report)
    return late.report_days(log)
