"""Checkout jobs: apply the checkout log to the stored tables and report on it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.jobs.common import RunFolder, open_log, open_store
from tillflow.operators import checkout as co
from tillflow.operators.baskets import basket_items, basket_totals, price_items, with_sale_time
from tillflow.functions.ordering import distinct_by_seq
from tillflow.operators.intake import restock
from tillflow.plans import reports
from tillflow.session import run_time
from tillflow.sources.store import Store


@dataclass(frozen=True)
class WrittenCheckout:
    """The tables a checkout run wrote, read back from its run folder."""

    outcomes: DataFrame
    headers: DataFrame
    lines: DataFrame
    products: DataFrame
    rejects: DataFrame


def _checkout(spark: SparkSession, root: str, store: Store, now: datetime, stock_check: str = "basket") -> co.CheckoutResult:
    return co.checkout(
        open_log(spark, root, "checkout_requests"), store.products, store.customers, store.employees,
        store.txn_headers.select("transaction_id"), now=now, stock_check=stock_check,
    )


def apply_checkout_log(spark: SparkSession, root: str, *, stock_check: str = "basket",
                       now: datetime | None = None, job: str = "checkout") -> WrittenCheckout:
    """Run the checkout log against the store and write headers, lines, the products
    snapshot, rejects and per-request outcomes to a new run folder."""
    result = _checkout(spark, root, open_store(spark, root), run_time(now), stock_check)
    run = RunFolder(spark, job)
    lines = run.write("lines", result.lines)
    return WrittenCheckout(
        outcomes=run.write("outcomes", result.outcomes),
        headers=run.write("headers", result.headers),
        lines=lines,
        products=run.write("products", result.with_lines(lines).products),
        rejects=run.write("rejects", result.rejects),
    )


def checkout_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per request: accepted or rejected, its reason code and its sale totals."""
    return apply_checkout_log(spark, root).outcomes


def checkout_headers(spark: SparkSession, root: str) -> DataFrame:
    return apply_checkout_log(spark, root).headers.select(*co.HEADER_COLUMNS)


def checkout_lines(spark: SparkSession, root: str) -> DataFrame:
    return apply_checkout_log(spark, root).lines.select(*co.LINE_COLUMNS)


def checkout_stock(spark: SparkSession, root: str) -> DataFrame:
    return apply_checkout_log(spark, root).products.select("product_id", "stock")


def checkout_rejects(spark: SparkSession, root: str) -> DataFrame:
    return apply_checkout_log(spark, root).rejects.select("seq", "code", "message")


def checkout_per_line(spark: SparkSession, root: str) -> DataFrame:
    """Checkout where each item is checked alone against the stock before its basket."""
    return apply_checkout_log(spark, root, stock_check="per_line", job="checkout_per_line").outcomes


def checkout_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict checkout: the first rejected request stops the run before anything is
    written. Returns that request's ``(seq, code)``, or no rows when every request
    is accepted and the outputs were written."""
    store = open_store(spark, root)
    try:
        result = co.checkout_strict(
            open_log(spark, root, "checkout_requests"), store.products, store.customers, store.employees,
            store.txn_headers.select("transaction_id"), now=run_time(),
        )
    except co.CheckoutRejected as stop:
        return spark.createDataFrame([(stop.seq, stop.code)], "seq bigint, code string")
    run = RunFolder(spark, "checkout_strict")
    result = result.with_lines(run.write("lines", result.lines))
    for name in ("outcomes", "headers", "products", "rejects"):
        run.write(name, getattr(result, name))
    return spark.createDataFrame([], "seq bigint, code string")


def checkout_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests per reason code, the units they asked for and the first seq."""
    written = apply_checkout_log(spark, root)
    reqs = distinct_by_seq(open_log(spark, root, "checkout_requests"))
    asked = basket_items(reqs).groupBy("seq").agg(F.sum("quantity").alias("_asked"))
    rejected = written.outcomes.where(F.col("status") == S.REJECTED).join(asked, "seq", "left")
    return rejected.groupBy("code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("_asked"), F.lit(0)).cast("long").alias("units_asked"),
        F.min("seq").alias("first_seq"),
    )


def _tidied(requests: DataFrame) -> DataFrame:
    """Requests without blanks around ids and commas, and with ids in capitals."""
    small, capital = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for column in ("cust_id", "employee_id", "product_ids", "quantities"):
        tidy = F.trim(F.regexp_replace(column, " *, *", ","))
        requests = requests.withColumn(column, tidy if column == "quantities" else F.translate(tidy, small, capital))
    return requests


def retry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests applied once more after restocking, with typing slips corrected;
    writes the recovered sales, the stock after them and what was rejected again."""
    store, now = open_store(spark, root), run_time()
    first = _checkout(spark, root, store, now)
    rejected = first.outcomes.where(F.col("status") == S.REJECTED).select("seq", F.col("code").alias("first_code"))
    requests = distinct_by_seq(open_log(spark, root, "checkout_requests")).join(rejected, "seq", "left_semi")
    stocked = restock(open_log(spark, root, "restock_requests"), first.products).table
    used = store.txn_headers.select("transaction_id").unionByName(first.headers.select("transaction_id"))
    # Written first: the checkout reads its requests several times, and each would go through the whole log again.
    run = RunFolder(spark, "retry_rejects")
    retried, stocked = run.write("retried", _tidied(requests)), run.write("restocked", stocked)
    again = co.checkout(retried, stocked, store.customers, store.employees, used, now=now)
    again = again.with_lines(run.write("lines", again.lines))
    for name in ("headers", "products", "rejects"):
        run.write(name, getattr(again, name))
    return run.write("outcomes", again.outcomes.join(rejected, "seq").select(
        "seq", "transaction_id", "first_code", "status", "code", "total_quantity", "total_payment"))


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    """Products whose shortage turned whole baskets away: how many, the units those asked
    for and the units that were missing."""
    store = open_store(spark, root)
    short = _checkout(spark, root, store, run_time()).shortages
    lost = short.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("baskets_lost"), F.sum("asked").cast("decimal(38,0)").alias("units_asked"),
        F.sum(F.col("asked") - F.col("available")).cast("decimal(38,0)").alias("units_short"))
    return store.products.select("product_id", "name").join(lost, "product_id")


LOW_STOCK_THRESHOLD = 10


def low_stock_after_checkout(spark: SparkSession, root: str, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Products whose stock after the checkout log is below ``threshold``."""
    written = apply_checkout_log(spark, root)
    before = open_store(spark, root).products
    sold = written.lines.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    return (
        before.join(sold, "product_id", "left")
        .select("product_id", "name", "category", F.col("stock").alias("stock_before"),
                F.coalesce(F.col("units_sold"), F.lit(0)).alias("units_sold"))
        .withColumn("stock_after", F.col("stock_before") - F.col("units_sold"))
        .where(F.col("stock_after") < threshold)
    )


def product_sales_after_checkout(spark: SparkSession, root: str) -> DataFrame:
    written = apply_checkout_log(spark, root)
    store = open_store(spark, root)
    lines = store.txn_details.unionByName(written.lines.drop("pos"))
    return reports.product_sales(store.products, lines)


def daily_sales_after_checkout(spark: SparkSession, root: str) -> DataFrame:
    written = apply_checkout_log(spark, root)
    store = open_store(spark, root)
    return reports.daily_sales(store.txn_headers.unionByName(written.headers))


def receipts_after_checkout(spark: SparkSession, root: str) -> DataFrame:
    written = apply_checkout_log(spark, root)
    store = open_store(spark, root)
    return reports.receipts(
        store.txn_headers.unionByName(written.headers),
        store.txn_details.unionByName(written.lines.drop("pos")),
        store.customers, store.employees, store.products,
    )


def basket_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each checkout request's comma lists as ordered items."""
    return basket_items(distinct_by_seq(open_log(spark, root, "checkout_requests")))


def basket_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Items with the catalogue price and stock of their product, and the line total."""
    items = basket_items(distinct_by_seq(open_log(spark, root, "checkout_requests")))
    return price_items(items, open_store(spark, root).products).select(
        "seq", "pos", "product_id", "quantity", "price", "stock", "line_total"
    )


def basket_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Units and payment per basket before admission."""
    items = basket_items(distinct_by_seq(open_log(spark, root, "checkout_requests")))
    return basket_totals(price_items(items, open_store(spark, root).products))


def default_sale_time(spark: SparkSession, root: str) -> DataFrame:
    """Each request's sale time: its own date, or the run time when it has none."""
    reqs = distinct_by_seq(open_log(spark, root, "checkout_requests"))
    return with_sale_time(reqs, run_time()).select("seq", "sale_time")


def deduct_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stored stock less the quantities of every stored sale line."""
    store = open_store(spark, root)
    return co.deduct_stock(store.products, store.txn_details).select("product_id", "stock")
