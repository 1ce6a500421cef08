"""Jobs without a SQL statement, each against a direct computation in pandas or
plain Python over the same files."""

from __future__ import annotations

import math
import tempfile

import duckdb
import pandas as pd
import pytest

from tests.sequential import checkout_model, parse_items
from tillflow import schema as S
from tillflow.jobs import checkout as jc
from tillflow.jobs import integrity as ji
from tillflow.jobs import reports as jr
from tillflow.jobs import store as js
from tillflow.operators import checkout as co
from tillflow.jobs.common import open_log, open_store
from tillflow.session import run_time
from tillflow.sources.store import SchemaMismatch, read_table


def _pd(folder, table):
    return pd.read_parquet(f"{folder}/{table}.parquet")


def test_store_roundtrip_keeps_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.table_name: r.row_count for r in js.store_roundtrip(spark, folder).collect()}
    assert got == {t: len(_pd(folder, t)) for t in S.STORE_TABLES}


def test_a_file_with_other_types_is_refused(spark):
    path = f"{tempfile.mkdtemp(prefix='tillflow-schema-')}/products.parquet"
    spark.createDataFrame([("P1", "a", "b", 1, "many")], "product_id string, name string, category string, "
                          "price int, stock string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, S.PRODUCTS)


def test_ingest_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.log_name: (r.rows_read, r.requests, r.redelivered, r.quarantined)
           for r in js.ingest_request_logs(spark, folder).collect()}
    for name in S.REQUEST_LOGS:
        frame = _pd(folder, name)
        rows_read = len(frame)
        versions = frame.drop_duplicates().groupby("seq", dropna=False).size()
        clean = versions[(versions == 1) & versions.index.notna()].index
        kept = frame[frame["seq"].isin(clean)]
        requests = kept["seq"].nunique()
        assert got[name] == (rows_read, requests, len(kept) - requests, rows_read - len(kept))


def _failed_rows(folder, table):
    frame = _pd(folder, table)
    base = frame if table == "txn_details" else frame.drop_duplicates()
    bad = pd.Series(False, index=base.index)
    for c in S.REQUIRED[table]:
        bad |= base[c].isna()
    for c, n in S.MAX_LENGTHS[table].items():
        bad |= base[c].str.len().fillna(0) > n
    if table == "customers":
        bad |= base["gender"].notna() & ~base["gender"].isin(list(S.GENDERS))
    for c in S.INT32_COLUMNS.get(table, []):
        bad |= base[c].notna() & ((base[c] < S.INT32_MIN) | (base[c] > S.INT32_MAX))
    key = S.PRIMARY_KEYS.get(table)
    if key:
        counts = base[key].value_counts()
        bad |= base[key].isin(counts[counts > 1].index)
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child == table:
            parents = set(_pd(folder, parent)[pcol].dropna())
            bad |= base[col].notna() & ~base[col].isin(parents)
    return len(frame), len(frame) - len(base), int((~bad).sum()), int(bad.sum())


def test_quarantine_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.table_name: (r.rows_read, r.repeats_dropped, r.kept_rows, r.quarantined_rows)
           for r in ji.quarantine_invalid_rows(spark, folder).collect()}
    assert got == {t: _failed_rows(folder, t) for t in S.STORE_TABLES}


def test_approximate_queries_meet_their_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW h AS SELECT * FROM read_parquet('{folder}/txn_headers.parquet')")
    exact = dict(con.execute(
        "SELECT CAST(date AS DATE), COUNT(DISTINCT cust_id) FROM h WHERE date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.sale_date: r.approx_customers for r in jr.approx_daily_customers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    payments = {}
    for d, p in con.execute("SELECT CAST(date AS DATE), total_payment FROM h WHERE date IS NOT NULL").fetchall():
        payments.setdefault(d, []).append(p)
    for r in jr.approx_payment_quantiles(spark, folder).collect():
        values = sorted(payments[r.sale_date])
        n = len(values)
        assert r.sale_count == n
        for q, v in ((0.5, r.p50_payment), (0.9, r.p90_payment)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - math.ceil(q * n)) <= math.ceil(0.01 * n) for k in ranks)

    lines = _pd(folder, "txn_details")
    counts = lines["product_id"].value_counts()
    got = {r.product_id: r.est_lines for r in jr.approx_top_products(spark, folder).collect()}
    n = len(lines)
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert not set(got) & set(counts[counts < 0.005 * n].index)
    assert all(abs(got[p] - counts[p]) <= 0.02 * counts[p] for p in got)


def _model(folder):
    con = duckdb.connect()

    def rows(table):
        cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        names = [d[0] for d in cur.description]
        return [dict(zip(names, r)) for r in cur.fetchall()]

    requests = rows("checkout_requests")
    products = {r["product_id"]: (r["price"], r["stock"]) for r in rows("products")}
    outcomes, stock = checkout_model(requests, products, {r["cust_id"] for r in rows("customers")},
                                     {r["employee_id"] for r in rows("employees")},
                                     {r["transaction_id"] for r in rows("txn_headers")})
    return requests, products, outcomes, stock


def test_reject_summary_and_low_stock(spark, data_dir):
    folder = f"{data_dir}/odd"
    requests, products, outcomes, stock = _model(folder)
    by_seq = {}
    for r in requests:
        by_seq.setdefault(r["seq"], r)
    expected = {}
    for seq, (status, code, _, _) in outcomes.items():
        if status == "rejected":
            asked = sum(q for _, _, q in parse_items(by_seq[seq]["product_ids"], by_seq[seq]["quantities"])
                        if q is not None)
            n, units, first = expected.get(code, (0, 0, seq))
            expected[code] = (n + 1, units + asked, min(first, seq))
    got = {r.code: (r.requests, r.units_asked, r.first_seq) for r in jc.checkout_reject_summary(spark, folder).collect()}
    assert got == expected

    low = {r.product_id: (r.stock_before, r.units_sold, r.stock_after)
           for r in jc.low_stock_after_checkout(spark, folder).collect()}
    assert low == {p: (products[p][1], products[p][1] - s, s) for p, s in stock.items() if s < 10}


def test_strict_checkout_raises_with_state_45000(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    _, _, outcomes, _ = _model(folder)
    first = min(s for s, v in outcomes.items() if v[0] == "rejected")
    store = open_store(spark, folder)
    with pytest.raises(co.CheckoutRejected) as stop:
        co.checkout_strict(open_log(spark, folder, "checkout_requests"), store.products, store.customers,
                           store.employees, store.txn_headers.select("transaction_id"), now=run_time())
    assert stop.value.getSqlState() == "45000"
    assert (stop.value.seq, stop.value.code) == (first, outcomes[first][1])
    assert [tuple(r) for r in jc.checkout_strict(spark, folder).collect()] == [(first, outcomes[first][1])]


def test_default_sale_time_stamps_one_run_time(spark, data_dir):
    folder = f"{data_dir}/odd"
    frame = _pd(folder, "checkout_requests").drop_duplicates("seq").set_index("seq")
    got = {r.seq: r.sale_time for r in jc.default_sale_time(spark, folder).collect()}
    stamped = {t for s, t in got.items() if pd.isna(frame.loc[s, "date"])}
    assert len(stamped) == 1 and next(iter(stamped)).microsecond == 0
    assert all(t == frame.loc[s, "date"] for s, t in got.items() if not pd.isna(frame.loc[s, "date"]))
    assert len(got) == len(frame)
