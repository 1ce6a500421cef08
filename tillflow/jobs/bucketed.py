"""Reports over sales saved in buckets by sale id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.common import open_store
from tillflow.operators.constraints import refresh_totals
from tillflow.plans import reports as R
from tillflow.session import new_run_dir
from tillflow.sources.bucketed import open_sales_in_buckets, save_sales_in_buckets
from tillflow.sources.store import Store


def _in_buckets(spark: SparkSession, root: str) -> Store:
    store, prefix = open_store(spark, root), f"sales_{uuid.uuid4().hex[:12]}"
    save_sales_in_buckets(store, new_run_dir(spark, "sales_in_buckets"), prefix)
    return open_sales_in_buckets(spark, store, prefix)


def bucketed_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Save the sales in buckets, then list all receipts without shuffling lines by sale id."""
    s = _in_buckets(spark, root)
    return R.receipts(s.txn_headers, s.txn_details, s.customers, s.employees, s.products)


def bucketed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Save the sales in buckets, then bring every header's totals up to date without a shuffle."""
    s = _in_buckets(spark, root)
    return refresh_totals(s.txn_headers, s.txn_details)
