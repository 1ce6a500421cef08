"""Ordered admission against a one-at-a-time model.

Whole request logs are applied by Spark and by a plain sequential loop, and
every outcome, code and the closing stock must agree. Random small batches
with heavy contention exercise long chains of dependent decisions. The small
customers, employees and products here are made up for the test.
"""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.frames import DAY1, checkout_rows, df, store_of
from tests.sequential import add_customers_model, add_products_model, checkout_model
from tillflow import schema as S
from tillflow.jobs import checkout as jc
from tillflow.jobs import intake as jn
from tillflow.operators import checkout as co
from tillflow.operators.admission import admit


def _rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _model_inputs(folder):
    con = duckdb.connect()
    q = lambda t, cols="*": _rows(con, f"SELECT {cols} FROM read_parquet('{folder}/{t}.parquet')")
    products = {r["product_id"]: (r["price"], r["stock"]) for r in q("products")}
    return (q("checkout_requests"), products, {r["cust_id"] for r in q("customers", "cust_id")},
            {r["employee_id"] for r in q("employees", "employee_id")},
            {r["transaction_id"] for r in q("txn_headers", "transaction_id")})


@pytest.mark.parametrize("folder,mode", [("odd", "basket"), ("sf0.01", "basket"), ("sf0.01", "per_line")])
def test_checkout_log_equals_sequential(spark, data_dir, folder, mode):
    root = f"{data_dir}/{folder}"
    written = jc.apply_checkout_log(spark, root, stock_check=mode)
    got = {r.seq: (r.status, r.code, r.total_quantity, r.total_payment) for r in written.outcomes.collect()}
    reqs, products, customers, employees, used = _model_inputs(root)
    expected, stock = checkout_model(reqs, products, customers, employees, used, mode)
    assert got == expected
    assert {r.product_id: r.stock for r in written.products.collect()} == stock
    assert {r.seq for r in written.rejects.collect()} == {s for s, v in expected.items() if v[0] == "rejected"}


def test_intake_logs_equal_sequential(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duckdb.connect()
    q = lambda t: _rows(con, f"SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = {r.seq: (r.status, r.code) for r in jn.add_products(spark, root).collect()}
    assert got == add_products_model(q("product_requests"), q("products"))
    got = {r.seq: (r.status, r.code, r.gender) for r in jn.add_customers(spark, root).collect()}
    assert got == add_customers_model(q("customer_requests"), q("customers"))


@pytest.mark.parametrize("seed,range_rows", [(1, 250_000), (2, 250_000), (3, 40), (4, 5)])
def test_random_contended_batches(spark, seed, range_rows):
    rnd = random.Random(seed)
    products = [(f"P{i:04d}", f"Barang {i}", "Umum", 1000 + i, rnd.randint(0, 12)) for i in range(6)]
    store = store_of(spark, [("C0001", "Budi", "1", "Men", "x")], [("E0001", "Rina", "Kasir", "1", "x")], products)
    rows = []
    for seq in range(1, 121):
        k = rnd.randint(1, 4)
        pids = [rnd.choice(products)[0] for _ in range(k)]
        qtys = [str(rnd.randint(0, 5)) for _ in range(k)]
        tid = f"T{rnd.randint(0, 90):04d}"
        rows.append((seq * 7, tid, "C0001", "E0001", "Cash", ",".join(pids), ",".join(qtys), DAY1))
    requests = checkout_rows(spark, rows)
    for mode in ("basket", "per_line"):
        result = co.checkout(requests, store.products, store.customers, store.employees,
                             store.txn_headers.select("transaction_id"), now=DAY1, id_length=5, stock_check=mode,
                             range_rows=range_rows, slice_claims=range_rows)
        got = {r.seq: (r.status, r.code, r.total_quantity, r.total_payment) for r in result.outcomes.collect()}
        model_reqs = [dict(zip(S.CHECKOUT_REQUESTS.fieldNames(), r)) for r in rows]
        prices = {p[0]: (p[3], p[4]) for p in products}
        expected, stock = _short_ids(checkout_model)(model_reqs, prices, {"C0001"}, {"E0001"}, set(), mode)
        assert got == expected
        assert {r.product_id: r.stock for r in result.products.collect()} == stock


def _short_ids(model):
    """The model checks 12-character ids; these batches use 5-character ones."""
    def run(reqs, *args):
        padded = [dict(r, transaction_id=r["transaction_id"] + "#" * 7) for r in reqs]
        return model(padded, *args)
    return run


def test_split_batches_equal_one_batch(spark):
    """Applying a log in two consecutive parts gives the same outcomes as one pass."""
    products = [("P0001", "A", "U", 10, 5), ("P0002", "B", "U", 20, 3)]
    store = store_of(spark, [("C0001", "Budi", "1", "Men", "x")], [("E0001", "Rina", "Kasir", "1", "x")], products)
    baskets = [("T0001", "P0001,P0002", "3,2"), ("T0002", "P0001", "3"), ("T0003", "P0001,P0002", "2,1"),
               ("T0004", "P0002", "1"), ("T0005", "P0001", "1")]
    rows = [(i + 1, t, "C0001", "E0001", "Cash", p, q, DAY1) for i, (t, p, q) in enumerate(baskets)]
    whole = co.checkout(checkout_rows(spark, rows), store.products, store.customers, store.employees,
                        store.txn_headers.select("transaction_id"), now=DAY1, id_length=5)
    first = co.checkout(checkout_rows(spark, rows[:2]), store.products, store.customers, store.employees,
                        store.txn_headers.select("transaction_id"), now=DAY1, id_length=5)
    second = co.checkout(checkout_rows(spark, rows[2:]), first.products, store.customers, store.employees,
                         store.txn_headers.select("transaction_id").unionByName(first.headers.select("transaction_id")),
                         now=DAY1, id_length=5)
    parts = {r.seq: r.code for r in first.outcomes.collect()} | {r.seq: r.code for r in second.outcomes.collect()}
    assert parts == {r.seq: r.code for r in whole.outcomes.collect()}
    assert sorted(map(tuple, second.products.collect())) == sorted(map(tuple, whole.products.collect()))


def test_bucketed_running_sums_equal_plain_ones(spark):
    """Splitting a hot key into seq buckets gives the same running sums."""
    from tillflow.functions.ordering import exclusive_running_sums
    from pyspark.sql import functions as F

    rnd = random.Random(11)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b"]), seq, rnd.randint(-3, 9)) for seq in range(1, 3001)]
    frame = spark.createDataFrame(rows, "key string, seq long, v long")
    plain = exclusive_running_sums(frame, ["key"], "seq", {"before": F.col("v")}, 10**9)
    bucketed = exclusive_running_sums(frame, ["key"], "seq", {"before": F.col("v")}, 97)
    got = sorted(map(tuple, bucketed.collect()))
    assert sorted(map(tuple, plain.collect())) == got
    totals, expected = {}, []
    for key, seq, v in sorted(rows, key=lambda r: r[1]):
        expected.append((key, seq, v, totals.get(key, 0)))
        totals[key] = totals.get(key, 0) + v
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [5, 6])
def test_random_intake_with_heavy_collisions(spark, seed):
    """Small pools of ids, names (with case and accent variants) and phones make
    many requests compete; made-up values, not real people."""
    from tests.sequential import add_customers_model, add_products_model
    from tillflow.operators import intake

    rnd = random.Random(seed)
    names = ["Ana", "ANA", "Ána", "Budi", "búdi", "Cici ", "Cici", None]
    genders = ["Men", "women", "WÖMEN", "X", "", None]
    stored = [("C0001", "Budi", "1", "Men", "a"), ("C0001", "Dewi", "2", "Women", "b")]
    rows = [(seq, rnd.choice(["C0001", "C0002", "C0003", "C0004", None]), rnd.choice(names),
             rnd.choice(["1", "3", "4", "5", None]), rnd.choice(genders), "x") for seq in range(1, 151)]
    customers = df(spark, stored, S.CUSTOMERS)
    result = intake.add_customers(df(spark, rows, S.CUSTOMER_REQUESTS), customers)
    got = {r.seq: (r.status, r.code, r.gender) for r in result.outcomes.collect()}
    fields = S.CUSTOMER_REQUESTS.fieldNames()
    expected = add_customers_model([dict(zip(fields, r)) for r in rows],
                                   [dict(zip(S.CUSTOMERS.fieldNames(), c)) for c in stored])
    assert got == expected

    products = [("P0001", "Kopi", "Minuman", 10, 5)]
    rows = [(seq, rnd.choice(["P0001", "P0002", "P0003", None]), rnd.choice(["Kopi", "KÓPI", "Teh", "teh", "Susu"]),
             "Minuman", rnd.choice([10, 0, None]), rnd.choice([5, -1, None])) for seq in range(1, 151)]
    result = intake.add_products(df(spark, rows, S.PRODUCT_REQUESTS), df(spark, products, S.PRODUCTS))
    got = {r.seq: (r.status, r.code) for r in result.outcomes.collect()}
    expected = add_products_model([dict(zip(S.PRODUCT_REQUESTS.fieldNames(), r)) for r in rows],
                                  [dict(zip(S.PRODUCTS.fieldNames(), p)) for p in products])
    assert got == expected


def test_long_chains_of_dependent_requests(spark):
    """Request i needs what request i - 1 also wants: each decision hangs on the one before,
    either over one resource or from resource to resource."""
    from tillflow.operators.admission import admit

    one = [(i, "stock", "P", 100, 1 + i * 7 % 5, 1 + i * 7 % 5) for i in range(300)]
    claims = one + [(1000 + i, "link", str(i + d), 1, 1, 1) for i in range(12) for d in (0, 1)]
    frame = spark.createDataFrame(claims, "seq long, kind string, key string, capacity long, need long, use long")
    got = {r.seq: r.accepted for r in admit(frame.select("seq").distinct(), frame, slice_claims=50).collect()}
    left, expected = 100, {}
    for seq, _, _, _, need, _ in one:
        expected[seq] = need <= left
        left -= need if expected[seq] else 0
    assert got == expected | {1000 + i: i % 2 == 0 for i in range(12)}


def test_slices_join_as_requests_are_settled(spark):
    """Baskets of scarce products over 40 slices: what stays open moves into fewer slices, so
    that a few rounds settle everything."""
    from tillflow.operators.admission import admit

    rnd = random.Random(3)
    stock = {f"P{i}": rnd.randint(20, 200) for i in range(60)}
    claims = []
    for seq in range(2000):
        for key in rnd.sample(sorted(stock), 2):
            n = rnd.randint(1, 4)
            claims.append((seq, "stock", key, stock[key], n, n))
    frame = spark.createDataFrame(claims, "seq long, kind string, key string, capacity long, need long, use long")
    decided = admit(frame.select("seq").distinct(), frame, slice_claims=100, max_rounds=10)
    got = {r.seq: r.accepted for r in decided.collect()}
    expected = {}
    for seq in range(2000):
        basket = claims[2 * seq:2 * seq + 2]
        expected[seq] = all(need <= stock[key] for _, _, key, _, need, _ in basket)
        for _, _, key, _, _, use in basket:
            stock[key] -= use if expected[seq] else 0
    assert got == expected


def test_very_large_stock_is_not_oversold(spark):
    store = store_of(spark, [("C0001", "Budi", "1", "Men", "x")], [("E0001", "Rina", "Kasir", "1", "x")],
                     [("P0001", "Beras", "Umum", 1, 3 * 10**12)])
    rows = [(i, f"T000{i}", "C0001", "E0001", "Cash", "P0001", str(2 * 10**12), DAY1) for i in (1, 2)]
    result = co.checkout(checkout_rows(spark, rows), store.products, store.customers, store.employees,
                         store.txn_headers.select("transaction_id"), now=DAY1, id_length=5)
    assert {r.seq: r.code for r in result.outcomes.collect()} == {1: None, 2: "INSUFFICIENT_STOCK"}
    assert [r.stock for r in result.products.collect()] == [10**12]


def test_neighbouring_large_seq_values_are_requests_of_their_own(spark):
    start = 1_764_547_207_220_439_000  # neighbours up here are equal as floating-point numbers
    claims = spark.createDataFrame([(start + i, "stock", "P1", 2, 1, 1) for i in range(6)],
                                   "seq long, kind string, key string, capacity long, need long, use long")
    got = {r.seq - start: r.accepted for r in admit(claims.select("seq"), claims).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}


def test_claims_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(use):
        seen.add(1)
        return use

    requests = spark.range(20).select(F.col("id").alias("seq"))
    claims = requests.select("seq", F.lit("stock").alias("kind"), F.lit("P1").alias("key"), F.lit(5).cast("long").alias("capacity"),
                             F.lit(1).cast("long").alias("need"), counted(F.lit(1).cast("long")).alias("use"))
    assert admit(requests, claims).where("accepted").count() == 5
    assert seen.value == 20
