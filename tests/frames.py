"""Small hand-built tables for tests."""

from __future__ import annotations

from datetime import datetime

from tillflow import schema as S
from tillflow.sources.store import Store

DAY1 = datetime(2024, 12, 1, 10, 0, 0)
DAY2 = datetime(2024, 12, 2, 10, 0, 0)


def df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def checkout_rows(spark, rows):
    """rows: (seq, transaction_id, cust_id, employee_id, payment_method, product_ids,
    quantities, date)."""
    full = [(*r, r[7] or DAY1) for r in rows]
    return spark.createDataFrame(full, S.CHECKOUT_REQUESTS)


def store_of(spark, customers=(), employees=(), products=(), headers=(), lines=()) -> Store:
    return Store(
        customers=df(spark, list(customers), S.CUSTOMERS),
        employees=df(spark, list(employees), S.EMPLOYEES),
        products=df(spark, list(products), S.PRODUCTS),
        txn_headers=df(spark, list(headers), S.TXN_HEADERS),
        txn_details=df(spark, list(lines), S.TXN_DETAILS),
    )


def collect_sorted(frame, *cols):
    rows = [tuple(r) for r in frame.select(*cols).collect()] if cols else [tuple(r) for r in frame.collect()]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))
