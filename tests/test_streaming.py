"""Streaming checkout and intake: several micro-batches equal one batch, a
restart resumes from the checkpoint, and a replayed batch changes nothing."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest

from tests.test_plans import plan
from tillflow import schema as S
from tillflow.jobs.checkout import apply_checkout_log
from tillflow.jobs.common import open_store
from tillflow.operators import intake
from tillflow.sources.store import read_log
from tillflow.streaming import jobs as sj
from tillflow.streaming.batches import BatchLog, decided_before, without_applied


def _split_log(src_root: str, name: str, parts: int, dest_root: str, upto: int | None = None) -> None:
    """Copy a log as ``parts`` files in its arrival order (redelivered copies may land
    in a later part), writing only the first ``upto`` parts."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), f"{dest_root}/{name}.parquet/part-{i:03d}.parquet")


def _mkdir(path):
    import os

    os.makedirs(path, exist_ok=True)
    return path


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tillflow-stream-")


def test_streamed_checkout_equals_batch(spark, data_dir, work):
    src = f"{data_dir}/sf0.001"
    _mkdir(f"{work}/log/checkout_requests.parquet")
    _split_log(src, "checkout_requests", 3, f"{work}/log", upto=2)
    run = sj.StreamRun.under(f"{work}/run")
    store = open_store(spark, src)
    log = sj.stream_checkout(spark, f"{work}/log", store, run, files_per_batch=1)
    assert len(log.completed()) == 2
    # A restart after more of the log arrived resumes from the checkpoint.
    _split_log(src, "checkout_requests", 3, f"{work}/log")
    log = sj.stream_checkout(spark, f"{work}/log", store, run, files_per_batch=1)
    assert len(log.completed()) == 3
    streamed = {r.seq: tuple(r) for r in log.read_all("outcomes", sj.CHECKOUT_OUTCOMES).collect()}
    batch = {r.seq: tuple(r) for r in apply_checkout_log(spark, src).outcomes.collect()}
    assert streamed == batch
    final_stock = {r.product_id: r.stock for r in log.read_last("products", S.PRODUCTS).collect()}
    batch_stock = {r.product_id: r.stock for r in apply_checkout_log(spark, src).products.collect()}
    assert final_stock == batch_stock

    # Replaying a completed batch id is a no-op.
    handler = sj.checkout_batch_handler(spark, store, log)
    handler(read_log(spark, f"{work}/log", "checkout_requests"), 0)
    assert len(log.read_all("outcomes", sj.CHECKOUT_OUTCOMES).collect()) == len(streamed)


def test_streamed_reports_match_written_sales(spark, data_dir, work):
    src = f"{data_dir}/sf0.001"
    _mkdir(f"{work}/log/checkout_requests.parquet")
    _split_log(src, "checkout_requests", 2, f"{work}/log")
    log = sj.stream_checkout(spark, f"{work}/log", open_store(spark, src), sj.StreamRun.under(f"{work}/run"),
                             files_per_batch=1)
    daily = {r.sale_date: (r.transaction_count, r.units_sold, r.revenue)
             for r in log.read_last("daily_sales", sj.DAILY).collect()}
    requested = {r.seq: r.date for r in read_log(spark, src, "checkout_requests").collect()}
    expected = {}
    for o in log.read_all("outcomes", sj.CHECKOUT_OUTCOMES).collect():
        if o.status != "accepted":
            continue
        d = requested[o.seq].date() if requested[o.seq] else None
        n, u, r = expected.get(d, (0, 0, 0))
        expected[d] = (n + 1, u + o.total_quantity, r + o.total_payment)
    assert None in expected
    assert daily == expected
    per_product = {r.product_id: (r.units_sold, r.revenue) for r in log.read_last("product_sales", sj.PRODUCT_TOTALS).collect()}
    lines = log.read_all("lines", sj.CHECKOUT_LINES).collect()
    sums = {}
    for line in lines:
        u, r = sums.get(line.product_id, (0, 0))
        sums[line.product_id] = (u + line.quantity, r + line.total_price)
    assert per_product == sums


def test_streamed_intake_equals_batch(spark, data_dir, work):
    src = f"{data_dir}/odd"
    for name in ("product_requests", "customer_requests", "restock_requests"):
        _mkdir(f"{work}/log/{name}.parquet")
        _split_log(src, name, 3, f"{work}/log")
    store = open_store(spark, src)
    log = sj.stream_add_products(spark, f"{work}/log", store.products, sj.StreamRun.under(f"{work}/p"), 1)
    got = {r.seq: (r.status, r.code) for r in log.read_all("outcomes", sj.PRODUCT_OUTCOMES).collect()}
    batch = intake.add_products(read_log(spark, src, "product_requests"), store.products)
    assert got == {r.seq: (r.status, r.code) for r in batch.outcomes.collect()}

    log = sj.stream_add_customers(spark, f"{work}/log", store.customers, sj.StreamRun.under(f"{work}/c"), 1)
    got = {r.seq: (r.status, r.code, r.gender) for r in log.read_all("outcomes", sj.CUSTOMER_OUTCOMES).collect()}
    batch = intake.add_customers(read_log(spark, src, "customer_requests"), store.customers)
    assert got == {r.seq: (r.status, r.code, r.gender) for r in batch.outcomes.collect()}

    log = sj.stream_restock(spark, f"{work}/log", store.products, sj.StreamRun.under(f"{work}/r"), 1)
    got = {r.product_id: r.stock for r in log.read_last("products", S.PRODUCTS).collect()}
    batch = intake.restock(read_log(spark, src, "restock_requests"), store.products)
    assert got == {r.product_id: r.stock for r in batch.table.collect()}


def test_batch_log_ignores_unfinished_attempts(spark, work):
    log = BatchLog(spark, f"{work}/b")
    frame = spark.createDataFrame([(1, "a")], "seq long, v string")
    frame.write.parquet(f"{work}/b/batch=0/attempt=unfinished/outcomes")
    assert log.completed() == []
    assert log.commit(0, {"outcomes": frame})
    assert not log.commit(0, {"outcomes": frame})
    assert log.read_all("outcomes", frame.schema).count() == 1


def test_a_job_started_again_with_its_folder_goes_on(spark, data_dir, tmp_path):
    from tillflow.jobs import streaming

    root, folder = f"{data_dir}/sf0.001", str(tmp_path / "run")
    first = sorted(streaming.stream_restock(spark, root, folder).collect())
    batches = sorted(p.name for p in tmp_path.rglob("batch=*"))
    assert batches and sorted(streaming.stream_restock(spark, root, folder).collect()) == first
    assert sorted(p.name for p in tmp_path.rglob("batch=*")) == batches


def test_history_is_read_only_where_a_batch_can_match(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    for batch in range(3):
        log.commit(batch, {"outcomes": spark.range(batch * 100, batch * 100 + 100).toDF("seq")})
    schema = spark.range(1).toDF("seq").schema
    requests = spark.createDataFrame([(150,), (150,), (199,), (None,)], "seq long")
    found = decided_before(requests, log, schema)
    assert sorted(r.seq for r in found.collect()) == [150, 199]
    assert "GreaterThanOrEqual(seq,150), LessThanOrEqual(seq,199)" in plan(found)
    assert [r.seq for r in without_applied(requests, log, schema).collect()] == [None]
    unnumbered = requests.where("seq is null")
    assert without_applied(unnumbered, log, schema).count() == 1
