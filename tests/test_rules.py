"""Each business rule and its precedence, on small hand-built batches.

Every case starts from the demo's closing state, where P0004 has 15 in
stock. Names and phones are made up for the test.
"""

from __future__ import annotations

import pytest

from tests.frames import DAY1, checkout_rows, df, store_of
from tillflow import schema as S
from tillflow.jobs.checkout import retry_rejects
from tillflow.operators import checkout as co
from tillflow.operators import constraints as C
from tillflow.operators import intake
from tillflow.operators.baskets import basket_items
from tillflow.session import written

PRODUCTS = [
    ("P0001", "Mie Instan", "Makanan", 3000, 87),
    ("P0002", "Air Mineral", "Minuman", 5000, 135),
    ("P0004", "Tisu Gulung", "Produk Rumah Tangga", 4000, 15),
    ("P0006", "Coklat", "Makanan", 9000, 50),
    ("P0007", "Biskuit", "Makanan", 7000, 15),
]
CUSTOMERS = [("C0001", "Budi", "081100000001", "Men", "Jakarta"),
             ("C0002", "Sari", "081300000002", "Women", "Bogor")]
EMPLOYEES = [("E0001", "Rina", "Supervisor", "081200000001", "Jakarta")]
HEADERS = [("T0001", "C0001", "E0001", DAY1, 3, 11000, "Cash")]


@pytest.fixture(scope="module")
def store(spark):
    return store_of(spark, CUSTOMERS, EMPLOYEES, PRODUCTS, HEADERS)


def run(spark, store, baskets, stock_check="basket"):
    """baskets: (transaction_id, product_ids, quantities[, cust_id]); seq follows list order."""
    rows = []
    for i, b in enumerate(baskets):
        tid, pids, qtys = b[:3]
        cust = b[3] if len(b) > 3 else "C0001"
        rows.append((i + 1, tid, cust, "E0001", "Cash", pids, qtys, DAY1))
    result = co.checkout(checkout_rows(spark, rows), store.products, store.customers, store.employees,
                         store.txn_headers.select("transaction_id"), now=DAY1, id_length=5,
                         stock_check=stock_check)
    outcomes = {r.seq: r for r in result.outcomes.collect()}
    return [outcomes[i + 1] for i in range(len(baskets))], result


def codes(outcomes):
    return [o.code for o in outcomes]


def test_rejections_that_consume_nothing(spark, store):
    out, result = run(spark, store, [
        ("T1001", "P9999", "1"),
        ("T1002", "P0001,P9999", "1,1"),
        ("T1003", "", ""),
        ("T1004", None, None),
        ("T1005", "P0001", "0"),
        ("T1006", "P0001, P0002", "1,1"),
        ("T1007", "P0001,P0002", "1"),
        ("T1008", "P0001,P0002", "1,x"),
        ("T1009", "P0001,P0002", "1,-1"),
        ("T1010", "P0001,P0002", "1,2.5"),
        ("T1011", "P0001,P0002", None),
        ("T1012", "P0004,P9999", "16,1", "C9999"),
    ])
    assert codes(out) == [
        "PRODUCT_NOT_FOUND", "PRODUCT_NOT_FOUND", "EMPTY_BASKET", "EMPTY_BASKET", "EMPTY_BASKET",
        "PRODUCT_NOT_FOUND", "INVALID_QUANTITY", "INVALID_QUANTITY", "INVALID_QUANTITY",
        "INVALID_QUANTITY", "INVALID_QUANTITY", "INSUFFICIENT_STOCK",
    ]
    assert {r.product_id: r.stock for r in result.products.collect()}["P0004"] == 15
    messages = {r.seq: r.message for r in result.rejects.collect()}
    assert "P9999" in messages[1] and "15" in messages[12]


def test_stock_limit_and_exact_fit(spark, store):
    out, _ = run(spark, store, [("T2001", "P0004", "16")])
    assert codes(out) == ["INSUFFICIENT_STOCK"]
    out, result = run(spark, store, [("T2002", "P0004", "15")])
    assert codes(out) == [None]
    assert {r.product_id: r.stock for r in result.products.collect()}["P0004"] == 0


def test_repeated_product_checked_on_its_sum(spark, store):
    out, _ = run(spark, store, [("T3001", "P0004,P0004", "10,10")])
    assert codes(out) == ["INSUFFICIENT_STOCK"]
    out, result = run(spark, store, [("T3001", "P0004,P0004", "10,10")], stock_check="per_line")
    assert codes(out) == [None]
    assert result.lines.count() == 2
    assert {r.product_id: r.stock for r in result.products.collect()}["P0004"] == -5


def test_trailing_comma_and_surplus_quantities(spark, store):
    out, result = run(spark, store, [("T4001", "P0001,", "1"), ("T4002", "P0001", "1,9")])
    assert codes(out) == [None, None]
    lines = sorted((r.transaction_id, r.pos, r.quantity) for r in result.lines.collect())
    assert lines == [("T4001", 1, 1), ("T4002", 1, 1)]


def test_zero_quantity_line_is_kept(spark, store):
    out, result = run(spark, store, [("T5001", "P0001,P0002", "0,1")])
    assert codes(out) == [None] and out[0].total_payment == 5000
    assert result.lines.count() == 2


def test_rejected_basket_frees_stock_for_later_ones(spark, store):
    out, result = run(spark, store, [("T6001", "P0004", "12"), ("T6002", "P0004", "5"), ("T6003", "P0004", "3")])
    assert codes(out) == [None, "INSUFFICIENT_STOCK", None]
    assert {r.product_id: r.stock for r in result.products.collect()}["P0004"] == 0
    out, _ = run(spark, store, [("T6004", "P0004,P0007", "15,16"), ("T6005", "P0004", "15")])
    assert codes(out) == ["INSUFFICIENT_STOCK", None]


def test_sale_id_used_once(spark, store):
    out, _ = run(spark, store, [("T7001", "P0004", "16"), ("T7001", "P0004", "1"), ("T7001", "P0004", "1"),
                                ("T0001", "P0001", "1"), ("T01", "P0001", "1")])
    assert codes(out) == ["INSUFFICIENT_STOCK", None, "DUPLICATE_KEY", "DUPLICATE_KEY", "INVALID_TRANSACTION_ID"]


def test_basket_items_parse_exactly(spark):
    rows = [(1, "T1", "C", "E", "Cash", "P1,,p2 ,", "3,,007,9", DAY1),
            (2, "T2", "C", "E", "Cash", ",", "1", DAY1)]
    items = sorted(tuple(r) for r in basket_items(checkout_rows(spark, rows)).collect())
    assert items == [(1, 1, "P1", 3), (1, 2, "", None), (1, 3, "p2 ", 7), (2, 1, "", 1)]


def test_product_rules_in_order(spark, store):
    reqs = df(spark, [
        (1, "P0001", "Baru", "Makanan", 100, 1),
        (2, "P0100", "COKLAT", "Makanan", 100, 1),
        (3, "P0101", "Roti", "Makanan", 100, 0),
        (4, "P0102", "Keju", "Makanan", 0, 5),
        (5, "P0001", "CÓKLAT", "Makanan", 0, 0),
        (6, "P0103", "Teh", "Minuman", None, 5),
        (7, "P0104", "x" * 51, "Minuman", 10, 5),
        (8, "P0105", "Sirup", "Minuman", 10, 5),
        (9, "P0105", "Madu", "Minuman", -1, 5),
        (10, "P0106", "sirup", "Minuman", 10, 5),
    ], S.PRODUCT_REQUESTS)
    got = {r.seq: r.code for r in intake.add_products(reqs, store.products).outcomes.collect()}
    assert [got[i] for i in range(1, 11)] == [
        "DUPLICATE_PRODUCT_ID", "DUPLICATE_PRODUCT_NAME", "INVALID_STOCK", "INVALID_PRICE",
        "DUPLICATE_PRODUCT_ID", "NULL_VALUE", "TOO_LONG", None, "DUPLICATE_PRODUCT_ID", "DUPLICATE_PRODUCT_NAME",
    ]


def test_restock_rules(spark, store):
    reqs = df(spark, [(1, "P9999", 5), (2, "P0004", 0), (3, "P0004", None), (4, "p0004", 5),
                      (5, "P0004", 5), (6, "P0004", 5)], S.RESTOCK_REQUESTS)
    result = intake.restock(reqs, store.products)
    got = {r.seq: r.code for r in result.outcomes.collect()}
    assert [got[i] for i in range(1, 7)] == ["PRODUCT_NOT_FOUND", "INVALID_RESTOCK", "NULL_VALUE",
                                             "PRODUCT_NOT_FOUND", None, None]
    assert {r.product_id: r.stock for r in result.table.collect()}["P0004"] == 25


def test_customer_rules_and_admission(spark, store):
    reqs = df(spark, [
        (1, "C0001", "Nama Baru", "089900000001", "Men", "x"),
        (2, "C0100", "SARI", "089900000002", "Women", "x"),
        (3, "C0101", "Orang Baru", "081100000001", "Men", "x"),
        (4, "C0102", "Lain", "089900000003", "X", "x"),
        (5, "C0103", "a", "1", "men", "x"),
        (6, "C0104", "A", "2", "Women", "x"),
        (7, "C0105", "b", "2", "Wömen", "x"),
        (8, "C0106", None, None, "Men", None),
        (9, "C0107", None, None, "Women", None),
        (10, "C0108", "Spasi", "3", "Men ", "x"),
        (11, None, "Tanpa Id", "4", "Men", "x"),
    ], S.CUSTOMER_REQUESTS)
    result = intake.add_customers(reqs, store.customers)
    got = {r.seq: (r.code, r.gender) for r in result.outcomes.collect()}
    assert [got[i] for i in range(1, 12)] == [
        ("DUPLICATE_CUSTOMER_ID", None), ("DUPLICATE_CUSTOMER_NAME", None), ("DUPLICATE_PHONE", None),
        ("INVALID_GENDER", None), (None, "Men"), ("DUPLICATE_CUSTOMER_NAME", None), (None, "Women"),
        (None, "Men"), (None, "Women"), ("INVALID_GENDER", None), ("NULL_VALUE", None),
    ]


def test_header_rules(spark, store):
    headers = df(spark, [
        ("T01", "C0001", "E0001", DAY1, 1, 1, "Cash"),
        ("T0100", "C9999", "E0001", DAY1, 1, 1, "Cash"),
        ("T0101", "C0001", "E9999", DAY1, 1, 1, "Cash"),
        ("T0102", "C0001", "E0001", DAY1, 1, -1, "Cash"),
        ("T0103", None, "E0001", DAY1, 1, 1, "Cash"),
        ("T0104", "C0001", "E0001", DAY1, 1, 1, "Cash"),
    ], S.TXN_HEADERS)
    found = C.validate_headers(headers, store.customers, store.employees, id_length=5).collect()
    assert sorted((r.transaction_id, r.code) for r in found) == sorted([
        ("T0100", "CUSTOMER_NOT_FOUND"), ("T0101", "EMPLOYEE_NOT_FOUND"),
        ("T0102", "NEGATIVE_PAYMENT"), ("T01", "INVALID_TRANSACTION_ID"),
    ])


def test_constraint_codes(spark):
    bad = store_of(
        spark,
        customers=[("C0001", "n" * 51, "1", "X", None), ("C0001", "ok", "2", "Men", None)],
        employees=[("E0001", "Rina", None, "1", "a")],
        products=[("P0001", "Mie", "Makanan", 2147483648, 1)],
        headers=[("T0001", "C0001", "E0001", DAY1, 1, 1, "Cash")],
        lines=[("T9999", "P0001", 1, 1, 1)],
    )
    audit = {(r.table_name, r.rule, r.column_name): r.violations for r in C.integrity_audit(bad).collect()}
    assert audit[("employees", "NULL_VALUE", "role")] == 1
    assert audit[("customers", "TOO_LONG", "name")] == 1
    assert audit[("customers", "NOT_IN_DOMAIN", "gender")] == 1
    assert audit[("customers", "DUPLICATE_KEY", "cust_id")] == 1
    assert audit[("txn_details", "MISSING_PARENT", "transaction_id")] == 1
    assert audit[("products", "OUT_OF_RANGE", "price")] == 1


def test_direct_product_insert_skips_intake_rules(spark, store):
    reqs = df(spark, [(1, "P0200", "Coklat", "Makanan", 0, 0), (2, "P0200", "Lagi", "Makanan", 1, 1),
                      (3, "P0201", None, "Makanan", 1, 1), (4, "P0202", "Besar", "Makanan", 2**31, 1)],
              S.PRODUCT_REQUESTS)
    got = {r.seq: (r.status, r.code) for r in intake.append_products(reqs, store.products).outcomes.collect()}
    assert got == {1: ("appended", None), 2: ("rejected", "DUPLICATE_KEY"),
                   3: ("rejected", "NULL_VALUE"), 4: ("rejected", "OUT_OF_RANGE")}


def test_very_large_quantities_only_reject_their_own_basket(spark, store):
    most = str(2**63 - 1)
    out, _ = run(spark, store, [
        ("T2001", "P0004", most), ("T2002", "P0004", "1"), ("T2003", "P0004,P0004", f"{most},{most}"),
    ])
    assert [o.code for o in out] == ["INSUFFICIENT_STOCK", None, "INSUFFICIENT_STOCK"]


def test_quantities_are_digits_to_the_very_end(spark):
    rows = basket_items(checkout_rows(spark, [(1, "T1", "C", "E", "Cash", "P1,P2", "3\n,4", DAY1)])).collect()
    assert {r.product_id: r.quantity for r in rows} == {"P1": None, "P2": 4}


def test_terms_are_cut_before_lower_casing(spark):
    from tillflow.functions.text import search_terms

    row = spark.createDataFrame([("İstanbul Tea",)], "name string").select(search_terms("name").alias("t")).first()
    assert row.t == ["i̇stanbul", "tea"]


def test_what_checkout_keeps_between_steps_leaves_out_the_lists_and_plentiful_products(spark, store, monkeypatch):
    """Baskets can be long; each product list is read once, into items."""
    kept = {}

    def spy(frame, name):
        kept[name] = written(frame, name)
        return kept[name]

    monkeypatch.setattr(co, "written", spy)
    out, _ = run(spark, store, [("T1001", "P0001,P0004", "1,10"), ("T1002", "P0004,P0002", "10,1"), ("T1003", "P0004", "5")])
    assert codes(out) == [None, S.INSUFFICIENT_STOCK, None]
    assert {"product_ids", "quantities"}.isdisjoint(kept["checked-requests"].columns)
    claims = kept["contested-stock"].select("seq", "product_id", "use").collect()
    assert sorted((r.seq, r.product_id, int(r.use)) for r in claims) == [(1, "P0004", 10), (2, "P0004", 10), (3, "P0004", 5)]


def test_stock_is_counted_from_the_lines_as_written(spark, store, monkeypatch):
    """The join that makes sale lines runs once for those who need stock as well."""
    _, result = run(spark, store, [("T1001", "P0001,P0004", "1,10"), ("T1002", "P0004", "6")])
    kept = []
    monkeypatch.setattr(co, "written", lambda frame, name: kept.append(name) or written(frame, name))
    result = result.with_lines()
    assert kept == ["sale-lines"]
    assert {len(result.lines.inputFiles()) > 0, set(result.lines.inputFiles()) <= set(result.products.inputFiles())} == {True}
    assert {r.product_id: r.stock for r in result.products.collect()} == {
        "P0001": 86, "P0002": 135, "P0004": 5, "P0006": 50, "P0007": 15}


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_quarantine_compares_only_rows_that_share_a_key(spark):
    taken, other = ("T0001", "C0001", "E0001", DAY1, 3, 11000, "Cash"), ("T0001", "C0001", "E0001", DAY1, 4, 11000, "Cash")
    twice = ("T0002", "C0001", "E0001", DAY1, 1, 5000, "Cash")
    once = ("T0003", "C0001", "E0001", DAY1, 2, 5000, "Cash")
    nameless = (None, "C0001", "E0001", DAY1, 2, 5000, "Cash")
    stored = store_of(spark, CUSTOMERS, EMPLOYEES, PRODUCTS, [taken, other, other, twice, twice, once, nameless, nameless])
    found = C.quarantine_invalid_rows(stored)
    assert sorted(tuple(r) for r in found.kept["txn_headers"].collect()) == [twice, once]
    rules = {(r.transaction_id, r.total_quantity): r.failed_rules for r in found.quarantined["txn_headers"].collect()}
    assert rules == {("T0001", 3): ["DUPLICATE_KEY:transaction_id"], ("T0001", 4): ["DUPLICATE_KEY:transaction_id"],
                     (None, 2): ["NULL_VALUE:transaction_id"]}
    counts = {r.table_name: tuple(r)[1:] for r in found.summary.collect()}
    assert counts["txn_headers"] == (8, 3, 2, 3) and counts["txn_details"] == (0, 0, 0, 0)
    # Whole rows stay where they are: no shuffle is left in the plan.
    assert "Exchange hashpartitioning" not in _plan(found.kept["txn_headers"])


def test_retries_read_requests_that_were_written_first(spark, data_dir, monkeypatch):
    given, apply = [], co.checkout
    monkeypatch.setattr(co, "checkout", lambda requests, *rest, **named: given.append(requests) or apply(requests, *rest, **named))
    retry_rejects(spark, f"{data_dir}/sf0.001")
    # The retried requests are a plain table, not a look-up in the whole log.
    assert len(given) == 2 and "Join" not in _plan(given[1])


def test_only_customers_made_by_a_request_are_looked_up_by_time(spark, store, monkeypatch):
    kept = {}
    monkeypatch.setattr(co, "written", lambda frame, job: kept.setdefault(job, written(frame, job)))
    people = df(spark, [("C0001", None), ("C0002", None), ("C0002", 1), ("C0003", 2)], "cust_id string, available_from long")
    rows = [(i, f"T700{i}", cust, "E0001", "Cash", "P0001", "1", DAY1)
            for i, cust in enumerate(("C0001", "C0003", "C0003", "C0002", "C0009"), start=1)]
    result = co.checkout(checkout_rows(spark, rows), store.products, people, store.employees,
                         store.txn_headers.select("transaction_id"), now=DAY1, id_length=5)
    assert {r.seq: r.code for r in result.outcomes.collect()} == {
        1: None, 2: "CUSTOMER_NOT_FOUND", 3: None, 4: None, 5: "CUSTOMER_NOT_FOUND"}
    assert [r.cust_id for r in kept["new-customers"].collect()] == ["C0003"]


def test_positions_of_items_travel_only_with_baskets_turned_away(spark, store, monkeypatch):
    moved, sums = [], co.exclusive_running_sums
    monkeypatch.setattr(co, "exclusive_running_sums", lambda moves, *rest: moved.append(moves) or sums(moves, *rest))
    out, _ = run(spark, store, [("T8001", "P0004,P0004", "8,8"), ("T8002", "P0004", "1")], stock_check="per_line")
    assert codes(out) == [None, "INSUFFICIENT_STOCK"]
    assert {r.seq: r["at"] is None for r in moved[0].collect()} == {1: True, 2: False}
