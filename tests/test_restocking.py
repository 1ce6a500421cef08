"""Restock plans: the restock job takes them, and a held-out month runs short less often."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.jobs.common import open_store
from tillflow.operators.intake import restock
from tillflow.plans.forecast import daily_units
from tillflow.plans.restocking import restock_requests


def test_plan_covers_a_held_out_month_better_than_the_mean(spark, data_dir):
    store = open_store(spark, f"{data_dir}/sf0.01")
    before = store.txn_headers.where("date < '2025-11-01'")
    empty = store.products.withColumn("stock", F.lit(0).cast("long"))
    held_out = daily_units(store.txn_headers.where("date >= '2025-11-01' and date < '2025-12-01'"), store.txn_details)
    sold = {r.product_id: r.units for r in held_out.groupBy("product_id").agg(F.sum("units").alias("units")).collect()}
    short = {}
    for safety in (0.0, 1.65):
        plan = restock_requests(before, store.txn_details, empty, safety=safety)
        result = restock(plan, empty)
        assert result.rejects.isEmpty()
        stock = {r.product_id: r.stock for r in result.table.collect()}
        short[safety] = sum(stock.get(i, 0) < units for i, units in sold.items())
    assert short[1.65] < 0.7 * short[0.0]


def test_plan_orders_what_is_missing(spark, data_dir):
    store = open_store(spark, f"{data_dir}/sf0.001")
    none = restock_requests(store.txn_headers, store.txn_details, store.products.withColumn("stock", F.lit(10**15)))
    assert none.isEmpty()
    empty = store.products.withColumn("stock", F.lit(0).cast("long"))
    from_nothing = {r.product_id: r.add_stock for r in restock_requests(store.txn_headers, store.txn_details, empty).collect()}
    one_there = store.products.withColumn("stock", F.lit(1).cast("long"))
    plan = restock_requests(store.txn_headers, store.txn_details, one_there).orderBy("seq").collect()
    assert [r.seq for r in plan] == list(range(1, len(plan) + 1))
    assert {r.product_id: r.add_stock + 1 for r in plan} == {i: n for i, n in from_nothing.items() if n > 1}
    assert restock_requests(store.txn_headers.limit(0), store.txn_details, store.products).isEmpty()
