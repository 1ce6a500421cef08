"""Making a store fit to use: a clean copy, a copy without duplicate products, and a copy
that may be shared.

Each function returns a new store and leaves the given one as it is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.ordering import cut_lineage
from tillflow.functions.text import folded
from tillflow.operators.constraints import flag_present, refresh_totals, row_rules
from tillflow.sources.store import Store

MASTERS = ("customers", "employees", "products")


@dataclass(frozen=True)
class Cleaned:
    """The kept store and, per table, the rows set aside with their ``reasons``."""

    store: Store
    set_aside: dict[str, DataFrame]


def _with_reasons(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    broken = F.array(*[F.when(test, F.lit(label)) for label, test in rules])
    return rows.withColumn("reasons", F.filter(broken, lambda r: r.isNotNull()))


def _with_repeated_key(rows: DataFrame, key: str) -> DataFrame:
    """Mark as ``_repeated`` the rows whose key another row has, too."""
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key, F.lit(True).alias("_repeated"))
    return rows.join(repeated, key, "left").fillna(False, ["_repeated"])


def clean(store: Store) -> Cleaned:
    """A store on which every rule holds.

    Header totals are set to the sums over their lines, and exact repeats of a row (but of
    sale lines) become one. A sale is kept or set aside whole: its header and all its lines
    must be valid, and so must the customer, employee and products they name.
    """
    store = store.replace(
        txn_headers=refresh_totals(store.txn_headers, store.txn_details).distinct(),
        **{name: store.table(name).distinct() for name in MASTERS})
    kept, aside = {}, {}

    def split(table: str, tagged: DataFrame) -> None:
        columns = S.STORE_TABLES[table].fieldNames()
        tagged = cut_lineage(tagged.select(*columns, "reasons"))
        kept[table] = tagged.where(F.size("reasons") == 0).select(*columns)
        aside[table] = tagged.where(F.size("reasons") > 0)

    for name in MASTERS:
        rows = _with_repeated_key(store.table(name), S.PRIMARY_KEYS[name])
        split(name, _with_reasons(rows, [*row_rules(store, name), (S.DUPLICATE_KEY, F.col("_repeated"))]))

    lines = flag_present(store.txn_details, "product_id", kept["products"], "product_id", "_product_ok")
    lines = cut_lineage(_with_reasons(lines, [*row_rules(store, "txn_details"), (S.PRODUCT_NOT_FOUND, ~F.col("_product_ok"))]))
    # Only faulty lines are gathered by sale, each reason once.
    faults = lines.where(F.size("reasons") > 0).select("transaction_id", F.explode("reasons").alias("reason")).distinct()
    per_sale = faults.groupBy("transaction_id").agg(F.sort_array(F.collect_list("reason")).alias("_line_reasons"))

    headers = _with_repeated_key(store.txn_headers, "transaction_id")
    headers = flag_present(headers, "cust_id", kept["customers"], "cust_id", "_cust_known")
    headers = flag_present(headers, "employee_id", kept["employees"], "employee_id", "_emp_known")
    headers = _with_reasons(headers, [
        *row_rules(store, "txn_headers"), (S.DUPLICATE_KEY, F.col("_repeated")),
        (S.INVALID_TRANSACTION_ID, F.char_length("transaction_id") != S.ID_LENGTH),
        (S.CUSTOMER_NOT_FOUND, ~F.col("_cust_known")), (S.EMPLOYEE_NOT_FOUND, ~F.col("_emp_known")),
        (S.NEGATIVE_PAYMENT, F.col("total_payment") < 0),
    ]).join(per_sale, "transaction_id", "left")
    split("txn_headers", headers.withColumn("reasons", F.array_union(
        "reasons", F.coalesce("_line_reasons", F.array().cast("array<string>")))))

    columns = S.STORE_TABLES["txn_details"].fieldNames()
    kept["txn_details"] = lines.select(*columns).join(kept["txn_headers"].select("transaction_id"), "transaction_id", "left_semi")
    sales = aside["txn_headers"].groupBy("transaction_id").agg(F.array_distinct(F.flatten(F.collect_list("reasons"))).alias("_sale"))
    left = lines.join(kept["txn_headers"].select("transaction_id"), "transaction_id", "left_anti").join(sales, "transaction_id", "left")
    aside["txn_details"] = left.select(*columns, F.array_union(
        "reasons", F.coalesce("_sale", F.array(F.lit(S.MISSING_PARENT)))).alias("reasons"))
    return Cleaned(Store(**{name: kept[name].select(*S.STORE_TABLES[name].fieldNames()) for name in S.STORE_TABLES}), aside)


def merge_products(products: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One product per name, ignoring case and accents: the one with the smallest id stays and
    takes over the stock and the sale lines of the others.

    Returns the products left, with ``merged_rows`` and ``line_count``; the lines with their
    new product ids; and ``(product_id, replaced_by)`` for every product removed.
    """
    named = products.where(F.col("name").isNotNull()).groupBy(folded("name").alias("_name")).agg(
        F.min("product_id").alias("_stays"), F.sum("stock").alias("_stock"), F.count(F.lit(1)).alias("merged_rows"))
    grouped = cut_lineage(products.join(named, folded(products["name"]) == named["_name"], "left").select(
        *products.columns, F.coalesce("_stays", "product_id").alias("_stays"), F.coalesce("_stock", "stock").alias("_stock"),
        F.coalesce("merged_rows", F.lit(1)).cast("long").alias("merged_rows")))
    replaced = grouped.where("product_id <> _stays").select("product_id", F.col("_stays").alias("replaced_by"))
    moved = lines.join(replaced, "product_id", "left").select(
        *[F.coalesce("replaced_by", c).alias(c) if c == "product_id" else c for c in lines.columns])
    counts = moved.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    left = grouped.where("product_id = _stays").join(counts, "product_id", "left").select(
        "product_id", "name", "category", "price", F.col("_stock").alias("stock"), "merged_rows",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
    return left, moved, replaced


def _pseudonym(column: str, secret: str, kind: str) -> Column:
    """12 characters that only ``secret`` ties to the value: 72 bits of a keyed hash, so that
    different values practically never meet. Null stays null."""
    inner = F.sha2(F.concat(F.lit(f"{secret}\0inner\0{kind}\0"), F.col(column)), 256)
    outer = F.sha2(F.concat(F.lit(f"{secret}\0outer\0{kind}\0"), inner), 256)
    return F.base64(F.substring(F.unhex(outer), 1, 9)).alias(column)


def without_personal_data(store: Store, secret: str) -> Store:
    """The store with pseudonyms for all people: equal ids stay equal across tables, so every
    report still works. Names, phones and addresses are replaced column by column."""

    def replaced(table: str) -> DataFrame:
        rows = store.table(table)
        people = table in ("customers", "employees")
        return rows.select(*[
            _pseudonym(c, secret, "id") if c in ("cust_id", "employee_id")
            else _pseudonym(c, secret, f"{table}.{c}") if people and c in ("name", "phone", "address")
            else F.col(c) for c in rows.columns])

    return store.replace(**{table: replaced(table) for table in ("customers", "employees", "txn_headers")})
