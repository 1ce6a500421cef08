"""Direct inserts into every store table under table constraints only.
Names, phones and addresses are made up for the test."""

from __future__ import annotations

from tests.frames import DAY1, store_of
from tillflow import schema as S
from tillflow.operators.append import append


def _with_seq(schema):
    """DDL of a table's columns preceded by ``seq``."""
    return "seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def codes(result):
    return {r.seq: r.code for r in result.outcomes.collect()}


def test_employees_are_added_under_constraints(spark):
    store = store_of(spark, employees=[("E0001", "Rina", "Supervisor", "0812", "Jakarta")])
    rows = spark.createDataFrame([
        (1, "E0002", "Sari", "Cashier", "0813", "Bogor"),
        (2, "E0001", "Lain", "Cashier", "0814", "Depok"),
        (3, "E0003", "Agus", None, "0815", "Depok"),
        (4, "E0004", "n" * 51, "Cashier", "0816", "Depok"),
        (5, "E0002", "Dua", "Cashier", "0817", "Depok"),
        (6, "E0005", "Rina", "Cashier", "0812", "Jakarta"),
    ], _with_seq(S.EMPLOYEES))
    result = append("employees", store.employees, rows)
    assert codes(result) == {1: None, 2: "DUPLICATE_KEY", 3: "NULL_VALUE", 4: "TOO_LONG",
                             5: "DUPLICATE_KEY", 6: None}
    assert result.table.count() == 3


def test_customer_gender_must_be_stored_canonically(spark):
    store = store_of(spark)
    rows = spark.createDataFrame([(1, "C0001", None, None, "men", None), (2, "C0002", None, None, "Men", None),
                                  (3, "C0003", None, None, None, None)], _with_seq(S.CUSTOMERS))
    assert codes(append("customers", store.customers, rows)) == {1: "NOT_IN_DOMAIN", 2: None, 3: "NULL_VALUE"}


def test_headers_meet_their_rules_before_constraints(spark):
    store = store_of(spark, customers=[("C0001", "Budi", "1", "Men", "x")],
                     employees=[("E0001", "Rina", "Kasir", "1", "x")])
    rows = spark.createDataFrame([
        (1, "T0001", "C0001", "E0001", DAY1, 0, 0, "Cash"),
        (2, "T02", "C0001", "E0001", DAY1, 0, 0, "Cash"),
        (3, "T0003", "C9999", "E0001", DAY1, 0, 0, "Cash"),
        (4, "T0004", "C0001", "E0001", DAY1, 0, -5, "Cash"),
        (5, "T0005", "C0001", "E0001", DAY1, 0, 0, None),
        (6, "T0001", "C0001", "E0001", None, 0, 0, "Cash"),
    ], _with_seq(S.TXN_HEADERS))
    result = append("txn_headers", store.txn_headers, rows,
                    {"customers": store.customers, "employees": store.employees}, id_length=5)
    assert codes(result) == {1: None, 2: "INVALID_TRANSACTION_ID", 3: "CUSTOMER_NOT_FOUND",
                             4: "NEGATIVE_PAYMENT", 5: "NULL_VALUE", 6: "DUPLICATE_KEY"}


def test_lines_need_their_header_and_product(spark):
    store = store_of(spark, products=[("P0001", "Mie", "Makanan", 3000, 10)],
                     headers=[("T0001", "C0001", "E0001", DAY1, 0, 0, "Cash")])
    rows = spark.createDataFrame([
        (1, "T0001", "P0001", 3000, 1, 3000), (2, "T0001", "P0001", 3000, 1, 3000),
        (3, "T9999", "P0001", 3000, 1, 3000), (4, "T0001", "P0001", 3000, 2**31, 1),
    ], _with_seq(S.TXN_DETAILS))
    result = append("txn_details", store.txn_details, rows,
                    {"txn_headers": store.txn_headers, "products": store.products})
    assert codes(result) == {1: None, 2: None, 3: "MISSING_PARENT", 4: "OUT_OF_RANGE"}
    assert result.table.count() == 2
