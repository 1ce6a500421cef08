"""Copies of the store, retries and suggestions, against plain versions on the odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.sequential import checkout_model, fold, parse_items
from tests.test_updates import once, rows_of
from tillflow.jobs import checkout, cleaning, reports
from tillflow.operators.constraints import integrity_audit
from tillflow.sources.store import load_store

REQUIRED = {"customers": ("cust_id", "gender"), "employees": ("employee_id", "name", "role", "phone", "address"),
            "products": ("product_id", "name", "category", "price", "stock"),
            "txn_headers": ("transaction_id", "cust_id", "employee_id", "total_quantity", "total_payment", "payment_method"),
            "txn_details": ("transaction_id", "product_id", "price", "quantity", "total_price")}
LONGEST = {"cust_id": 12, "employee_id": 12, "product_id": 12, "transaction_id": 12, "name": 50, "phone": 15, "address": 100,
           "role": 20, "category": 25, "payment_method": 50}


def valid(table, row):
    return (all(row[c] is not None for c in REQUIRED[table])
            and all(v is None or not isinstance(v, str) or c == "gender" or len(v) <= LONGEST[c] for c, v in row.items())
            and row.get("gender", "Men") in ("Men", "Women")
            and all(not isinstance(v, int) or -(2**31) <= v < 2**31 for v in row.values()))


def unique(rows, key):
    rows = [dict(r) for r in {tuple(r.items()) for r in rows}]
    count = Counter(r[key] for r in rows)
    return [r for r in rows if count[r[key]] == 1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_store_keeps_whole_valid_sales(spark, data_dir, tmp_path, folder):
    root, out = f"{data_dir}/{folder}", str(tmp_path / "clean")
    ids = {table: {r[key] for r in unique(rows_of(root, table), key) if valid(table, r)}
           for table, key in (("customers", "cust_id"), ("employees", "employee_id"), ("products", "product_id"))}
    lines = defaultdict(list)
    for line in rows_of(root, "txn_details"):
        lines[line["transaction_id"]].append(line)
    headers = rows_of(root, "txn_headers")
    for h in headers:
        if own := lines.get(h["transaction_id"]):
            h["total_quantity"], h["total_payment"] = (sum(x[c] for x in own) for c in ("quantity", "total_price"))
    expected = {tuple(h.values()) for h in unique(headers, "transaction_id")
                if valid("txn_headers", h) and len(h["transaction_id"]) == 12 and h["total_payment"] >= 0
                and h["cust_id"] in ids["customers"] and h["employee_id"] in ids["employees"]
                and all(valid("txn_details", x) and x["product_id"] in ids["products"] for x in lines[h["transaction_id"]])}
    got = [tuple(r) for r in cleaning.clean_store(spark, root, out).collect()]
    assert set(got) == expected and len(got) == len(expected) > 100
    kept = load_store(spark, f"{out}/store")
    assert integrity_audit(kept).isEmpty()
    aside = spark.read.parquet(f"{out}/set_aside/txn_details")
    assert aside.count() + kept.txn_details.count() == sum(map(len, lines.values()))
    assert aside.where("size(reasons) = 0").isEmpty()


def test_merged_products_keep_stock_and_lines(spark, data_dir, tmp_path):
    root, groups = f"{data_dir}/odd", defaultdict(list)
    for p in rows_of(root, "products"):
        groups[fold(p["name"])].append(p)
    sold = Counter(line["product_id"] for line in rows_of(root, "txn_details"))
    expected = set()
    for group in groups.values():
        first = min(group, key=lambda p: p["product_id"])
        expected.add((first["product_id"], first["name"], first["category"], first["price"], sum(p["stock"] for p in group),
                      len(group), sum(sold[p["product_id"]] for p in group)))
    assert {tuple(r) for r in cleaning.merge_products(spark, root, str(tmp_path / "m")).collect()} == expected
    assert spark.read.parquet(str(tmp_path / "m" / "txn_details")).count() == sum(sold.values())
    assert spark.read.parquet(str(tmp_path / "m" / "replaced")).count() == sum(len(g) - 1 for g in groups.values()) > 0


def test_shared_store_hides_people_but_not_their_ties(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    headers = cleaning.share_store(spark, root, "made-up secret", str(tmp_path / "a")).collect()
    copy, given = load_store(spark, str(tmp_path / "a")), {t: rows_of(root, t) for t in ("customers", "employees", "txn_headers")}
    assert all(len(r.cust_id) == len(r.employee_id) == 12 for r in headers)
    known = {r[c] for t, c in (("customers", "cust_id"), ("employees", "employee_id"), ("txn_headers", "cust_id"),
                               ("txn_headers", "employee_id")) for r in given[t]}
    assert not known & {x for r in headers for x in (r.cust_id, r.employee_id)}
    sales = Counter(Counter(r["cust_id"] for r in given["txn_headers"]).values())
    assert Counter(Counter(r.cust_id for r in headers).values()) == sales
    both = {r["cust_id"] for r in given["customers"]} & {r["cust_id"] for r in given["txn_headers"]}
    assert len({r.cust_id for r in copy.customers.collect()} & {r.cust_id for r in headers}) == len(both)
    for column in ("name", "phone", "address"):
        values = [r[column] for r in copy.customers.collect()]
        original = [r[column] for r in given["customers"]]
        assert Counter(Counter(v for v in values if v).values()) == Counter(Counter(v for v in original if v is not None).values())
        assert values.count(None) == original.count(None) and not set(filter(None, values)) & set(original)
    again = cleaning.share_store(spark, root, "made-up secret", str(tmp_path / "b"))
    other = cleaning.share_store(spark, root, None, str(tmp_path / "c"))
    assert again.exceptAll(copy.txn_headers).isEmpty()
    assert other.join(copy.txn_headers.select("cust_id"), "cust_id", "left_semi").isEmpty()


def test_retries_see_restocks_and_corrected_ids(spark, data_dir):
    root = f"{data_dir}/odd"
    requests = once(rows_of(root, "checkout_requests"))
    products = {p["product_id"]: (p["price"], p["stock"]) for p in rows_of(root, "products")}
    people = [{r[key] for r in rows_of(root, t)} for t, key in (("customers", "cust_id"), ("employees", "employee_id"))]
    used = {h["transaction_id"] for h in rows_of(root, "txn_headers")}
    first, stock = checkout_model(requests, products, *people, used)
    for r in once(rows_of(root, "restock_requests")):
        if r["product_id"] in stock and (r["add_stock"] or 0) > 0:
            stock[r["product_id"]] += r["add_stock"]
    used |= {r["transaction_id"] for r in requests if first[r["seq"]][0] == "accepted"}
    again = []
    for r in requests:
        if first[r["seq"]][0] == "rejected":
            tidy = {c: r[c] and re.sub(" *, *", ",", r[c]).strip(" ") for c in ("cust_id", "employee_id", "product_ids", "quantities")}
            again.append({**r, **{c: v if c == "quantities" or v is None else re.sub("[a-z]", lambda m: m[0].upper(), v)
                                  for c, v in tidy.items()}})
    outcomes, _ = checkout_model(again, {i: (price, stock[i]) for i, (price, _) in products.items()}, *people, used)
    expected = {(r["seq"], r["transaction_id"], first[r["seq"]][1], *outcomes[r["seq"]]) for r in again}
    got = [tuple(r) for r in checkout.retry_rejects(spark, root).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert Counter(e[3] for e in expected)["accepted"] > 10


def test_suggestions_go_with_something_in_the_basket(spark, data_dir):
    root, sales = f"{data_dir}/odd", defaultdict(set)
    for line in rows_of(root, "txn_details"):
        sales[line["transaction_id"]].add(line["product_id"])
    alone = Counter(p for held in sales.values() for p in held)
    both = Counter((p, q) for held in sales.values() for p in held for q in held if p != q)
    offered, related = {p["product_id"] for p in rows_of(root, "products")}, defaultdict(dict)
    for (p, q), n in both.items():
        if n >= 3 and q in offered:
            related[p][q] = n / alone[p]
    expected = set()
    for r in once(rows_of(root, "checkout_requests")):
        basket, scores = {pid for _, pid, _ in parse_items(r["product_ids"], None)}, {}
        for p in basket:
            for q, score in related[p].items():
                if q not in basket:
                    scores[q] = max(score, scores.get(q, 0))
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:3]
        expected |= {(r["seq"], i, q, score) for i, (q, score) in enumerate(best, start=1)}
    got = [tuple(r) for r in reports.suggest_products(spark, root).collect()]
    assert set(got) == expected and len(got) == len(expected) > 100
