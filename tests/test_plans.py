"""Physical plans: filters reach the Parquet scans, scans read only the columns
used, aggregation is partial before the shuffle, and no report runs Python
row by row or forms a Cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tillflow.jobs import integrity as ji
from tillflow.jobs import reports as jr
from tillflow.operators.constraints import flag_present
from tillflow.operators.intake import flag_known


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_receipt_lookup_pushes_the_id_to_both_scans(spark, data_dir):
    text = plan(jr.receipt_lookup(spark, f"{data_dir}/sf0.01"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "T00000000002" in line]
    assert len(pushed) >= 2


def test_product_sales_prunes_and_aggregates_before_the_shuffle(spark, data_dir):
    text = plan(jr.product_sales(spark, f"{data_dir}/sf0.01"))
    assert "ReadSchema: struct<product_id:string,price:bigint,quantity:bigint>" in text
    assert "partial_sum" in text


REPORTS = [jr.product_sales, jr.daily_sales, jr.receipts, jr.customer_sales, jr.employee_sales,
           jr.category_sales, jr.price_drift, jr.product_pairs, jr.daily_product_units,
           jr.duplicate_product_names, jr.shared_customer_phones, jr.product_search,
           ji.check_foreign_keys, ji.check_header_totals, ji.validate_headers]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_rows_or_cartesian_products(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_a_very_common_or_null_value_is_split_when_looked_up(spark):
    """A third of the rows hold one key and a third none; neither may fill a task."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    key = F.when(F.col("id") % 3 == 0, "walk-in").when(F.col("id") % 3 == 1, F.col("id").cast("string"))
    rows = spark.range(0, 200_000, 1, 8).select(key.alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    known = spark.range(0, 200_000, 2, 4).select(F.col("id").cast("string").alias("k"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for flagged in (flag_known(rows, "k", known, "k", False, "found"), flag_present(rows, "k", known, "k", "found")):
            flagged.tail(1)
            assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_rows_are_not_shuffled_to_look_up_keys_that_are_nearly_all_known(spark):
    """Half of the rows hold one key; the table of known keys is too large to broadcast."""
    rows = spark.range(0, 100_000, 1, 4).select(
        F.when(F.col("id") % 2 == 0, "walk-in").when(F.col("id") > 9, F.col("id").cast("string")).alias("k"))
    known = spark.range(10, 100_000, 1, 4).select(F.col("id").cast("string").alias("k"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
        flagged = flag_present(rows, "k", known, "k", "found")
        counts = {(r.kind, r.found): r["count"] for r in flagged.groupBy(
            F.when(F.col("k") == "walk-in", "walk-in").when(F.col("k").isNotNull(), "number").alias("kind"), "found"
        ).count().collect()}
        flagged.tail(1)
        assert "SortMergeJoin" not in flagged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert counts == {("walk-in", False): 50_000, ("number", True): 49_995, (None, False): 5}
