"""Integrity jobs over the stored tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.common import RunFolder, open_store
from tillflow.operators import constraints as C


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return C.check_required(open_store(spark, root))


def check_length(spark: SparkSession, root: str) -> DataFrame:
    return C.check_length(open_store(spark, root))


def check_domain(spark: SparkSession, root: str) -> DataFrame:
    return C.check_domain(open_store(spark, root).customers)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_primary_keys(open_store(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return C.check_foreign_keys(open_store(spark, root))


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return C.check_range(open_store(spark, root))


def check_header_totals(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root)
    return C.check_header_totals(store.txn_headers, store.txn_details)


def check_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return C.check_line_totals(open_store(spark, root).txn_details)


def validate_headers(spark: SparkSession, root: str) -> DataFrame:
    store = open_store(spark, root)
    return C.validate_headers(store.txn_headers, store.customers, store.employees)


def refresh_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored headers with totals recomputed from their lines; writes the new table."""
    store = open_store(spark, root)
    run = RunFolder(spark, "refresh_totals")
    return run.write("txn_headers", C.refresh_totals(store.txn_headers, store.txn_details))


def append_lines(spark: SparkSession, root: str) -> DataFrame:
    """Insert every stored sale line into a store whose headers hold no lines yet;
    writes the rejected lines, the appended lines and the refreshed headers, and
    leaves products as they are."""
    store = open_store(spark, root)
    result = C.append_lines(store.txn_headers, store.products, store.txn_details)
    run = RunFolder(spark, "append_lines")
    run.write("rejects", result.rejects)
    run.write("txn_details", result.lines)
    return run.write("txn_headers", result.headers)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write kept and quarantined rows per table; return the counts."""
    q = C.quarantine_invalid_rows(open_store(spark, root))
    run = RunFolder(spark, "quarantine_invalid_rows")
    kept = {table: run.write(f"kept/{table}", rows) for table, rows in q.kept.items()}
    aside = {table: run.write(f"quarantined/{table}", rows) for table, rows in q.quarantined.items()}
    return run.write("summary", replace(q, kept=kept, quarantined=aside).summary.repartition(1))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the violation report; no table is changed."""
    run = RunFolder(spark, "integrity_audit")
    return run.write("violations", C.integrity_audit(open_store(spark, root)).repartition(1))
