"""Report, analytics and search jobs over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.ordering import distinct_by_seq
from tillflow.jobs.common import RunFolder, open_log, open_store
from tillflow.plans import analytics as A
from tillflow.plans import reports as R
from tillflow.plans import search as Q
from tillflow.plans import views
from tillflow.plans.matching import best_matches
from tillflow.plans.restocking import restock_requests


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root)
    return R.product_sales(store.products, store.txn_details)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_sales(open_store(spark, root).txn_headers)


def receipts(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return R.receipts(s.txn_headers, s.txn_details, s.customers, s.employees, s.products)


def receipt_lookup(spark: SparkSession, root: str, transaction_id: str = R.RECEIPT_LOOKUP_ID) -> DataFrame:
    s = open_store(spark, root)
    return R.receipt(s.txn_headers, s.txn_details, s.customers, s.employees, s.products, transaction_id)


def customer_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.customer_sales(open_store(spark, root).txn_headers)


def employee_sales(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return A.employee_sales(s.txn_headers, s.employees)


def payment_method_sales(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_method_sales(open_store(spark, root).txn_headers)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return A.category_sales(s.products, s.txn_details)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return A.top_products_by_revenue(s.products, s.txn_details)


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return A.price_drift(s.products, s.txn_details)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return A.product_pairs(open_store(spark, root).txn_details)


def daily_product_units(spark: SparkSession, root: str) -> DataFrame:
    s = open_store(spark, root)
    return A.daily_product_units(s.txn_headers, s.txn_details)


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_product_names(open_store(spark, root).products)


def shared_customer_phones(spark: SparkSession, root: str) -> DataFrame:
    return A.shared_customer_phones(open_store(spark, root).customers)


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_customers(open_store(spark, root).txn_headers)


def approx_payment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_payment_quantiles(open_store(spark, root).txn_headers)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_products(open_store(spark, root).txn_details)


def search_postings(spark: SparkSession, root: str) -> DataFrame:
    """Build the term table from product names and write it sorted by term."""
    run = RunFolder(spark, "search_postings")
    return run.write_sorted("postings", Q.postings(open_store(spark, root).products), ["term", "product_id"])


def product_search(spark: SparkSession, root: str, query: str = Q.SEARCH_QUERY) -> DataFrame:
    return Q.search(open_store(spark, root).products, query)


def product_search_ranked(spark: SparkSession, root: str, query: str = Q.SEARCH_QUERY) -> DataFrame:
    return Q.ranked_search(open_store(spark, root).products, query)


def product_name_lookup(spark: SparkSession, root: str, name: str = Q.NAME_LOOKUP) -> DataFrame:
    return Q.products_named(open_store(spark, root).products, name)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected daily units per product over the month after the sale history."""
    from tillflow.plans.forecast import demand_forecast as forecast

    s = open_store(spark, root)
    return forecast(s.txn_headers, s.txn_details, s.products)


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales report read through its SQL view over the store."""
    from tillflow.plans.views import DAILY_SALES_VIEW_SQL, register_views

    register_views(spark, open_store(spark, root))
    return spark.sql(DAILY_SALES_VIEW_SQL)


def publish_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the three reports to ``folder`` under the shop's own labels; returns the rows and units of
    each, counted in the written tables."""
    run = RunFolder(spark, "publish_reports", folder)
    counts = []
    for name, report in views.store_reports(open_store(spark, root)).items():
        units = views.LABELS[name]["quantity" if name == "receipts" else "units_sold"]
        counts.append(run.write(name, views.with_labels(report, name)).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(units), F.lit(0)).alias("units")))
    return reduce(DataFrame.unionByName, counts)


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """For each new-product request, the stored products whose names match best."""
    products = open_store(spark, root).products
    run = RunFolder(spark, "similar_products")
    terms = run.write("terms", Q.postings(products), sort_by=["term"])
    requests = distinct_by_seq(open_log(spark, root, "product_requests"))
    return best_matches(requests.select("seq", F.col("name").alias("query")), terms, products.count())


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    """Restock requests that cover the coming month's demand and its ups and downs."""
    store = open_store(spark, root)
    return restock_requests(store.txn_headers, store.txn_details, store.products)


def suggest_products(spark: SparkSession, root: str) -> DataFrame:
    """For each checkout basket, three products to offer with it."""
    store = open_store(spark, root)
    return A.suggest_products(distinct_by_seq(open_log(spark, root, "checkout_requests")), store.products, store.txn_details)
