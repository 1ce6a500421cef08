"""Jobs that change the store, against one-at-a-time models."""

from __future__ import annotations

import duckdb
import pytest

from tests.sequential import add_customers_model, add_products_model, checkout_model
from tillflow.jobs import checkout, intake


def rows_of(root, table):
    cursor = duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/{table}.parquet')")
    names = [d[0] for d in cursor.description]
    return [dict(zip(names, row)) for row in cursor.fetchall()]


def once(rows):
    return sorted({r["seq"]: r for r in rows}.values(), key=lambda r: r["seq"])


def updated_products(root):
    """The products after the four logs, applied log by log and request by request."""
    products = {p["product_id"]: p for p in rows_of(root, "products")}
    outcomes = add_products_model(rows_of(root, "product_requests"), list(products.values()))
    for r in once(rows_of(root, "product_requests")):
        if outcomes[r["seq"]][1] is None:
            products[r["product_id"]] = r
    for r in once(rows_of(root, "restock_requests")):
        if r["product_id"] in products and (r["add_stock"] or 0) > 0:
            products[r["product_id"]]["stock"] += r["add_stock"]
    people = {c["cust_id"] for c in rows_of(root, "customers")}
    outcomes = add_customers_model(rows_of(root, "customer_requests"), rows_of(root, "customers"))
    people |= {r["cust_id"] for r in once(rows_of(root, "customer_requests")) if outcomes[r["seq"]][1] is None}
    _, stock = checkout_model(
        rows_of(root, "checkout_requests"), {i: (p["price"], p["stock"]) for i, p in products.items()}, people,
        {e["employee_id"] for e in rows_of(root, "employees")}, {h["transaction_id"] for h in rows_of(root, "txn_headers")})
    return {(i, p["name"], p["category"], p["price"], stock[i]) for i, p in products.items()}


def test_new_employees_follow_table_constraints_only(spark, data_dir):
    root = f"{data_dir}/odd"
    known, expected = {e["employee_id"] for e in rows_of(root, "employees")}, set()
    longest = {"employee_id": 12, "name": 50, "role": 20, "phone": 15, "address": 100}
    for r in once(rows_of(root, "employee_requests")):
        code = ("NULL_VALUE" if any(r[c] is None for c in longest) else
                "TOO_LONG" if any(len(r[c]) > n for c, n in longest.items()) else
                "DUPLICATE_KEY" if r["employee_id"] in known else None)
        if code is None:
            known.add(r["employee_id"])
        expected.add((r["seq"], r["employee_id"], "rejected" if code else "appended", code))
    got = [tuple(r) for r in intake.append_employees(spark, root).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert {code for *_, code in expected} >= {None, "NULL_VALUE", "DUPLICATE_KEY"}


def test_lost_sales_count_the_first_product_that_ran_short(spark, data_dir):
    root, short = f"{data_dir}/odd", []
    products = {p["product_id"]: p for p in rows_of(root, "products")}
    checkout_model(rows_of(root, "checkout_requests"), {i: (p["price"], p["stock"]) for i, p in products.items()},
                   {c["cust_id"] for c in rows_of(root, "customers")}, {e["employee_id"] for e in rows_of(root, "employees")},
                   {h["transaction_id"] for h in rows_of(root, "txn_headers")}, short=short)
    expected = {}
    for product, asked, available in short:
        n, units, missing = expected.get(product, (0, 0, 0))
        expected[product] = (n + 1, units + asked, missing + asked - available)
    got = {r.product_id: (r.baskets_lost, int(r.units_asked), int(r.units_short)) for r in checkout.lost_sales(spark, root).collect()}
    assert got == expected and len(expected) > 5
