"""Reports exposed as SQL views, plain and with display labels."""

from __future__ import annotations

from tillflow.jobs import reports as jobs
from tillflow.jobs.common import open_store
from tillflow.plans import reports
from tillflow.plans.views import LABELS, register_views, with_labels


def test_views_match_the_reports(spark, data_dir):
    store = open_store(spark, f"{data_dir}/sf0.001")
    assert set(register_views(spark, store)) == {"receipts", "product_sales", "daily_sales"}
    via_sql = sorted(map(tuple, spark.sql("SELECT * FROM product_sales").collect()))
    direct = sorted(map(tuple, reports.product_sales(store.products, store.txn_details).collect()))
    assert via_sql == direct


def test_labels_keep_values_and_order(spark, data_dir):
    store = open_store(spark, f"{data_dir}/sf0.001")
    daily = reports.daily_sales(store.txn_headers)
    labelled = with_labels(daily, "daily_sales")
    assert labelled.columns == list(LABELS["daily_sales"].values())
    assert [tuple(r) for r in labelled.collect()] == [tuple(r) for r in daily.collect()]
    register_views(spark, store, labelled=True)
    assert "Kode Transaksi" in spark.table("receipts").columns


def test_published_reports_carry_the_labels(spark, data_dir, tmp_path):
    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "reports")
    counts = {r.report: (r.row_count, r.units) for r in jobs.publish_reports(spark, root, folder).collect()}
    for name, units in {"receipts": "quantity", "product_sales": "units_sold", "daily_sales": "units_sold"}.items():
        plain, written = getattr(jobs, name)(spark, root), spark.read.parquet(f"{folder}/{name}")
        assert written.columns == list(LABELS[name].values())
        assert written.toDF(*plain.columns).exceptAll(plain).isEmpty()
        assert counts[name] == (plain.count(), plain.selectExpr(f"sum({units})").first()[0])
