"""Jobs that save a better copy of the store: clean, without duplicate products, or without
personal data. The given tables stay as they are."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.common import RunFolder, open_store
from tillflow.operators import cleaning
from tillflow.sources.store import load_store, save_store


def clean_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the store's valid rows and whole sales, and the rest with every reason; returns
    the headers of the kept sales."""
    run = RunFolder(spark, "clean_store", folder)
    result = cleaning.clean(open_store(spark, root))
    save_store(result.store, f"{run.path}/store")
    for table, rows in result.set_aside.items():
        run.write(f"set_aside/{table}", rows)
    return load_store(spark, f"{run.path}/store").txn_headers


def merge_products(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save products and sale lines after merging products of one name, and which id replaces
    which; returns the products that stay."""
    store, run = open_store(spark, root), RunFolder(spark, "merge_products", folder)
    products, lines, replaced = cleaning.merge_products(store.products, store.txn_details)
    run.write("txn_details", lines)
    run.write("replaced", replaced)
    return run.write("products", products)


def share_store(spark: SparkSession, root: str, secret: str | None = None, folder: str | None = None) -> DataFrame:
    """Save a copy of the store without personal data; returns its sale headers. The same
    ``secret`` gives the same pseudonyms again; without one, nobody can."""
    run = RunFolder(spark, "share_store", folder)
    save_store(cleaning.without_personal_data(open_store(spark, root), secret or secrets.token_hex(32)), run.path)
    return load_store(spark, run.path).txn_headers
