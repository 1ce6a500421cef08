"""Sales in buckets: the same reports, without a shuffle by sale id."""

from __future__ import annotations

import re
import uuid

import pytest

from tests.test_plans import plan
from tillflow.jobs import bucketed as jb
from tillflow.jobs import reports as jr
from tillflow.operators.constraints import refresh_totals
from tillflow.sources.bucketed import save_sales_in_buckets
from tillflow.sources.store import empty_store, load_store


def plain_totals(spark, root):
    store = load_store(spark, root)
    return refresh_totals(store.txn_headers, store.txn_details)


PAIRS = [(jb.bucketed_receipts, jr.receipts), (jb.bucketed_totals, plain_totals)]


@pytest.fixture
def broadcast_up_to(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def shuffles_by_sale_id(df) -> int:
    return len(re.findall(r"Arguments: hashpartitioning\(transaction_id", plan(df)))


@pytest.mark.parametrize("job, plain", PAIRS, ids=["receipts", "totals"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_same_rows_without_a_shuffle_by_sale_id(spark, data_dir, broadcast_up_to, job, plain, tables):
    broadcast_up_to("250k")  # holds customers, employees and products, but neither headers nor lines
    found, expected = job(spark, f"{data_dir}/{tables}"), plain(spark, f"{data_dir}/{tables}")
    assert shuffles_by_sale_id(found) == 0 < shuffles_by_sale_id(expected)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_lines_stay_where_they_are_when_headers_must_move(spark, data_dir, broadcast_up_to):
    broadcast_up_to("-1")  # headers are shuffled to meet their customers, then their lines
    assert shuffles_by_sale_id(jb.bucketed_receipts(spark, f"{data_dir}/sf0.01")) == 1


def test_saved_sales_open_as_plain_files_and_are_never_overwritten(spark, tmp_path):
    root, prefix = str(tmp_path / "sales"), f"sales_{uuid.uuid4().hex[:12]}"
    save_sales_in_buckets(empty_store(spark), root, prefix, buckets=3)
    assert spark.table(f"{prefix}_txn_details").isEmpty()
    with pytest.raises(Exception, match="already exists"):
        save_sales_in_buckets(empty_store(spark), str(tmp_path / "other"), prefix, buckets=3)


def test_files_hold_all_sales(spark, data_dir, tmp_path):
    store, root = load_store(spark, f"{data_dir}/odd"), str(tmp_path / "sales")
    save_sales_in_buckets(store, root, f"sales_{uuid.uuid4().hex[:12]}", buckets=3)
    copy = load_store(spark, root)
    for name in ("txn_headers", "txn_details"):
        assert store.table(name).exceptAll(copy.table(name)).isEmpty() and copy.table(name).count() == store.table(name).count()
