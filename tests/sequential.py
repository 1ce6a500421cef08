"""Plain-Python models that apply requests strictly one at a time.

They are the brute-force check for the Spark jobs: slow, obviously
sequential, and sharing no code with the library.
"""

from __future__ import annotations

import re
import unicodedata

DIGITS = re.compile(r"[0-9]+")


def parse_items(product_ids, quantities):
    if product_ids is None:
        return []
    pieces = product_ids.split(",")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    qtys = quantities.split(",") if quantities is not None else []
    items = []
    for i, pid in enumerate(pieces):
        tok = qtys[i] if i < len(qtys) else None
        q = int(tok) if tok is not None and DIGITS.fullmatch(tok) else None
        if q is not None and q > 2**63 - 1:
            q = None
        items.append((i + 1, pid, q))
    return items


def checkout_model(requests, products, customers, employees, used_ids, stock_check="basket", short=None):
    """requests: iterable of dicts (checkout log rows). Returns {seq: (status, code, tq, tp)}
    and the final stock dict. ``short`` collects (product, units asked, units available) of
    baskets turned away for a shortage."""
    price = {pid: p for pid, (p, _) in products.items()}
    stock = {pid: s for pid, (_, s) in products.items()}
    used = set(used_ids)
    by_seq = {}
    for r in requests:
        by_seq.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(by_seq):
        r = by_seq[seq]
        items = parse_items(r["product_ids"], r["quantities"])
        sums = {}
        for _, pid, q in items:
            if q is not None and pid in price:
                sums[pid] = sums.get(pid, 0) + q
        code = None
        for _, pid, q in items:
            if q is None:
                code = "INVALID_QUANTITY"
            elif pid not in price:
                code = "PRODUCT_NOT_FOUND"
            else:
                need = sums[pid] if stock_check == "basket" else q
                if need > stock[pid]:
                    code = "INSUFFICIENT_STOCK"
                    if short is not None:
                        short.append((pid, need, stock[pid]))
            if code:
                break
        tq = sum(q for _, _, q in items if q is not None)
        tp = sum(q * price[pid] for _, pid, q in items if q is not None and pid in price)
        tid = r["transaction_id"]
        if code is None:
            if not items or tq == 0:
                code = "EMPTY_BASKET"
            elif tid is not None and len(tid) != 12:
                code = "INVALID_TRANSACTION_ID"
            elif r["cust_id"] not in customers:
                code = "CUSTOMER_NOT_FOUND"
            elif r["employee_id"] not in employees:
                code = "EMPLOYEE_NOT_FOUND"
            elif tid is None or r["payment_method"] is None:
                code = "NULL_VALUE"
            elif tid in used:
                code = "DUPLICATE_KEY"
        if code is None:
            used.add(tid)
            for _, pid, q in items:
                stock[pid] -= q
            out[seq] = ("accepted", None, tq, tp)
        else:
            out[seq] = ("rejected", code, None, None)
    return out, stock


def fold(s):
    """Case- and accent-insensitive form of a name (blanks kept)."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def add_products_model(requests, stored):
    """stored: list of product dicts. Returns {seq: (status, code)}."""
    ids = {p["product_id"] for p in stored}
    names = {fold(p["name"]) for p in stored if p["name"] is not None}
    by_seq = {}
    for r in requests:
        by_seq.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(by_seq):
        r = by_seq[seq]
        fields = [r["product_id"], r["name"], r["category"], r["price"], r["stock"]]
        if r["product_id"] is not None and r["product_id"] in ids:
            code = "DUPLICATE_PRODUCT_ID"
        elif r["name"] is not None and fold(r["name"]) in names:
            code = "DUPLICATE_PRODUCT_NAME"
        elif r["stock"] is not None and r["stock"] <= 0:
            code = "INVALID_STOCK"
        elif r["price"] is not None and r["price"] <= 0:
            code = "INVALID_PRICE"
        elif any(v is None for v in fields):
            code = "NULL_VALUE"
        elif len(r["product_id"]) > 12 or len(r["name"]) > 50 or len(r["category"]) > 25:
            code = "TOO_LONG"
        else:
            code = None
        if code is None:
            ids.add(r["product_id"])
            names.add(fold(r["name"]))
            out[seq] = ("accepted", None)
        else:
            out[seq] = ("rejected", code)
    return out


def add_customers_model(requests, stored):
    ids = {c["cust_id"] for c in stored if c["cust_id"] is not None}
    names = {fold(c["name"]) for c in stored if c["name"] is not None}
    phones = {c["phone"] for c in stored if c["phone"] is not None}
    by_seq = {}
    for r in requests:
        by_seq.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(by_seq):
        r = by_seq[seq]
        g = r["gender"]
        if r["cust_id"] is not None and r["cust_id"] in ids:
            code = "DUPLICATE_CUSTOMER_ID"
        elif r["name"] is not None and fold(r["name"]) in names:
            code = "DUPLICATE_CUSTOMER_NAME"
        elif r["phone"] is not None and r["phone"] in phones:
            code = "DUPLICATE_PHONE"
        elif g is not None and fold(g) not in ("men", "women"):
            code = "INVALID_GENDER"
        elif r["cust_id"] is None or g is None:
            code = "NULL_VALUE"
        elif (len(r["cust_id"]) > 12 or (r["name"] is not None and len(r["name"]) > 50)
              or (r["phone"] is not None and len(r["phone"]) > 15)
              or (r["address"] is not None and len(r["address"]) > 100)):
            code = "TOO_LONG"
        else:
            code = None
        if code is None:
            ids.add(r["cust_id"])
            if r["name"] is not None:
                names.add(fold(r["name"]))
            if r["phone"] is not None:
                phones.add(r["phone"])
            out[seq] = ("accepted", None, "Men" if fold(g) == "men" else "Women")
        else:
            out[seq] = ("rejected", code, None)
    return out


def replay_model(logs, store):
    """logs: {log_name: rows}; store: {table: rows}. Applies every request of the four
    logs one at a time in global seq order. Returns {seq: (log_name, key, status, code)},
    the final stock, and {(seq, product): (reason, change, stock after)}."""
    keys = {"product_requests": "product_id", "restock_requests": "product_id", "customer_requests": "cust_id",
            "checkout_requests": "transaction_id"}
    ledger = {}
    products = {p["product_id"]: dict(p) for p in store["products"]}
    people = [dict(c) for c in store["customers"]]
    employees = {e["employee_id"] for e in store["employees"]}
    used = {h["transaction_id"] for h in store["txn_headers"]}
    merged = {}
    for name, rows in logs.items():
        for r in rows:
            merged.setdefault(r["seq"], (name, r))
    out = {}
    for seq in sorted(merged):
        name, r = merged[seq]
        if name == "product_requests":
            code = add_products_model([r], list(products.values()))[seq][1]
            if code is None:
                products[r["product_id"]] = dict(r)
                ledger[(seq, r["product_id"])] = ("opening", r["stock"], r["stock"])
        elif name == "restock_requests":
            if r["product_id"] not in products:
                code = "PRODUCT_NOT_FOUND"
            elif r["add_stock"] is not None and r["add_stock"] <= 0:
                code = "INVALID_RESTOCK"
            elif r["add_stock"] is None:
                code = "NULL_VALUE"
            else:
                code = None
                products[r["product_id"]]["stock"] += r["add_stock"]
                ledger[(seq, r["product_id"])] = ("restock", r["add_stock"], products[r["product_id"]]["stock"])
        elif name == "customer_requests":
            code = add_customers_model([r], people)[seq][1]
            if code is None:
                people.append(dict(r))
        else:
            prices = {k: (p["price"], p["stock"]) for k, p in products.items()}
            cust_ids = {c["cust_id"] for c in people if c["cust_id"] is not None}
            res, stock = checkout_model([r], prices, cust_ids, employees, used)
            code = res[seq][1]
            if code is None:
                used.add(r["transaction_id"])
                for k in {pid for _, pid, _ in parse_items(r["product_ids"], r["quantities"])}:
                    ledger[(seq, k)] = ("sale", stock[k] - products[k]["stock"], stock[k])
                    products[k]["stock"] = stock[k]
        out[seq] = (name, r[keys[name]], "accepted" if code is None else "rejected", code)
    return out, {k: p["stock"] for k, p in products.items()}, ledger
