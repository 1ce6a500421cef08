"""The shop's own demonstration run, replayed step by step.

Seed rows, one sale, eighteen new products, two restocks, four new
customers and five more sales over two days; the expected stock, reports,
receipts and search results were worked out by hand from the demo.
Personal details are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.frames import DAY1, DAY2, checkout_rows, collect_sorted, df, store_of
from tillflow import schema as S
from tillflow.operators import checkout as co
from tillflow.operators import intake
from tillflow.plans import reports, search

NEW_PRODUCTS = [
    ("P0003", "Susu UHT", "Minuman", 12000, 50),
    ("P0004", "Tisu Gulung", "Produk Rumah Tangga", 4000, 10),
    ("P0005", "Keripik Singkong", "Makanan", 5000, 30),
    ("P0006", "Coklat", "Makanan", 9000, 50),
    ("P0007", "Biskuit", "Makanan", 7000, 15),
    ("P0008", "Popcorn", "Makanan", 12000, 20),
    ("P0009", "Pocari", "Minuman", 6000, 70),
    ("P0010", "Coca Cola", "Minuman", 5000, 100),
    ("P0011", "Teh Kotak", "Minuman", 7000, 70),
    ("P0012", "Pembersih Lantai", "Produk Rumah Tangga", 8000, 40),
    ("P0013", "Sabun Mandi", "Produk Rumah Tangga", 4000, 50),
    ("P0014", "Sabun Cuci Piring", "Produk Rumah Tangga", 12000, 45),
    ("P0015", "Shampo Botol", "Produk Rumah Tangga", 18000, 25),
    ("P0016", "Pasta Gigi", "Produk Rumah Tangga", 12000, 45),
    ("P0017", "Vitamin C", "Obat dan Kesehatan", 19000, 20),
    ("P0018", "Paracetamol", "Obat dan Kesehatan", 12000, 15),
    ("P0019", "Minyak Kayu Putih", "Obat dan Kesehatan", 11000, 25),
    ("P0020", "Kopi Kaleng", "Minuman", 10000, 110),
]

CLOSING_STOCK = {
    "P0001": 87, "P0002": 135, "P0003": 50, "P0004": 15, "P0005": 25, "P0006": 50, "P0007": 15,
    "P0008": 20, "P0009": 66, "P0010": 100, "P0011": 70, "P0012": 40, "P0013": 50, "P0014": 45,
    "P0015": 25, "P0016": 45, "P0017": 20, "P0018": 18, "P0019": 25, "P0020": 110,
}


def _sell(spark, store, seq0, sales, day):
    rows = [(seq0 + i, *sale, day) for i, sale in enumerate(sales)]
    result = co.checkout(
        checkout_rows(spark, rows), store.products, store.customers, store.employees,
        store.txn_headers.select("transaction_id"), now=day, id_length=5,
    )
    rejected = result.rejects.collect()
    assert rejected == []
    return store.replace(
        products=result.products,
        txn_headers=store.txn_headers.unionByName(result.headers),
        txn_details=store.txn_details.unionByName(result.lines.drop("pos")),
    )


def _add_customers(spark, store, seq0, customers):
    reqs = df(spark, [(seq0 + i, *c) for i, c in enumerate(customers)], S.CUSTOMER_REQUESTS)
    result = intake.add_customers(reqs, store.customers)
    assert result.rejects.collect() == []
    return store.replace(customers=result.table)


@pytest.fixture(scope="module")
def closing(spark):
    store = store_of(
        spark,
        customers=[("C0001", "Budi", "081100000001", "Men", "Jakarta Selatan")],
        employees=[("E0001", "Rina", "Supervisor", "081200000001", "Jakarta Pusat")]
        + [(f"E000{i}", f"Kasir {i}", "Cashier", f"08120000000{i}", "Depok") for i in range(2, 6)],
        products=[("P0001", "Mie Instan", "Makanan", 3000, 100), ("P0002", "Air Mineral", "Minuman", 5000, 150)],
    )
    store = _sell(spark, store, 1, [("T0001", "C0001", "E0001", "Cash", "P0001,P0002", "2,1")], DAY1)

    added = intake.add_products(df(spark, [(100 + i, *p) for i, p in enumerate(NEW_PRODUCTS)], S.PRODUCT_REQUESTS),
                                store.products)
    assert added.rejects.collect() == []
    store = store.replace(products=added.table)
    restocked = intake.restock(df(spark, [(200, "P0004", 10), (201, "P0018", 3)], S.RESTOCK_REQUESTS), store.products)
    store = store.replace(products=restocked.table)

    store = _add_customers(spark, store, 300, [("C0002", "Sari", "081300000002", "Women", "Bogor"),
                                               ("C0003", "Agus", "081300000003", "Men", "Jakarta Selatan")])
    store = _sell(spark, store, 400, [("T0002", "C0002", "E0002", "Debit", "P0001,P0002,P0004", "3,4,5"),
                                      ("T0003", "C0003", "E0002", "Qris", "P0002", "5")], DAY1)
    store = _add_customers(spark, store, 500, [("C0004", "Dewi", "081300000004", "Men", "Jakarta Barat"),
                                               ("C0005", "Tono", "081300000005", "Women", "Jakarta Selatan")])
    store = _sell(spark, store, 600, [("T0004", "C0004", "E0004", "Cash", "P0001,P0009,P0005", "5,2,5"),
                                      ("T0005", "C0005", "E0004", "Qris", "P0002", "5"),
                                      ("T0006", "C0001", "E0004", "Debit", "P0001,P0009", "3,2")], DAY2)
    return store


def test_closing_stock(closing):
    assert {r.product_id: r.stock for r in closing.products.collect()} == CLOSING_STOCK


def test_sale_totals(closing):
    totals = {r.transaction_id: (r.total_quantity, r.total_payment) for r in closing.txn_headers.collect()}
    assert totals == {"T0001": (3, 11000), "T0002": (12, 49000), "T0003": (5, 25000),
                      "T0004": (12, 52000), "T0005": (5, 25000), "T0006": (5, 21000)}


def test_product_sales_report(closing):
    got = collect_sorted(reports.product_sales(closing.products, closing.txn_details),
                         "product_id", "units_sold", "revenue")
    assert got == [("P0001", 13, 39000), ("P0002", 15, 75000), ("P0004", 5, 20000),
                   ("P0005", 5, 25000), ("P0009", 4, 24000)]


def test_daily_sales_report_in_day_order(closing):
    got = [tuple(r) for r in reports.daily_sales(closing.txn_headers).collect()]
    assert [(str(d), n, u, r) for d, n, u, r in got] == [("2024-12-01", 3, 20, 85000), ("2024-12-02", 3, 22, 98000)]


def test_receipts(closing):
    all_rows = reports.receipts(closing.txn_headers, closing.txn_details, closing.customers,
                                closing.employees, closing.products)
    assert all_rows.count() == 12
    one = reports.receipt(closing.txn_headers, closing.txn_details, closing.customers, closing.employees,
                          closing.products, "T0002").collect()
    assert len(one) == 3 and {r.transaction_total for r in one} == {49000}


def test_search_sabun(closing):
    ranked = search.ranked_search(closing.products, "sabun").orderBy("rank").collect()
    assert [(r.product_id, r.rank) for r in ranked] == [("P0013", 1), ("P0014", 2)]
    assert all(abs(r.score - 1.0) < 1e-9 for r in ranked)


def test_search_edges(closing):
    ranked = search.ranked_search(closing.products, "SABUN mandi").orderBy("rank").collect()
    assert [r.product_id for r in ranked] == ["P0013", "P0014"]
    assert search.search(closing.products, "sab").count() == 0
    assert search.search(closing.products, "c").count() == 0


def test_direct_line_refreshes_totals_not_stock(spark, closing):
    from tillflow.operators import constraints as C

    line = df(spark, [("T0003", "P0001", 2000, 1, 1500)], S.TXN_DETAILS)
    result = C.append_lines(closing.txn_headers, closing.products, line, existing_lines=closing.txn_details)
    t3 = result.headers.where(F.col("transaction_id") == "T0003").first()
    assert (t3.total_quantity, t3.total_payment) == (6, 26500)
    t2 = result.headers.where(F.col("transaction_id") == "T0002").first()
    assert (t2.total_quantity, t2.total_payment) == (12, 49000)
    assert result.rejects.count() == 0
    all_lines = closing.txn_details.unionByName(line)
    sales = {r.product_id: r.revenue for r in reports.product_sales(closing.products, all_lines).collect()}
    assert sales["P0001"] == 41000
    receipt = reports.receipt(closing.txn_headers, all_lines, closing.customers, closing.employees,
                              closing.products, "T0003").collect()
    assert {r.current_price for r in receipt if r.product_id == "P0001"} == {3000}
