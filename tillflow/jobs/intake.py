"""Intake jobs: new products, restocks, new customers and direct appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.jobs.common import RunFolder, open_log, open_store
from tillflow.operators import intake
from tillflow.operators.append import Appended, append


def _write(spark: SparkSession, job: str, result: intake.IntakeResult | Appended, table_name: str):
    run = RunFolder(spark, job)
    return (
        run.write("outcomes", result.outcomes),
        run.write(table_name, result.table),
        run.write("rejects", result.rejects),
    )


def add_products(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per new-product request; writes the grown product table and rejects."""
    result = intake.add_products(open_log(spark, root, "product_requests"), open_store(spark, root).products)
    return _write(spark, "add_products", result, "products")[0]


def add_products_rejects(spark: SparkSession, root: str) -> DataFrame:
    result = intake.add_products(open_log(spark, root, "product_requests"), open_store(spark, root).products)
    return _write(spark, "add_products", result, "products")[2]


def new_products(spark: SparkSession, root: str) -> DataFrame:
    result = intake.add_products(open_log(spark, root, "product_requests"), open_store(spark, root).products)
    return _write(spark, "add_products", result, "products")[1]


def add_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per new-customer request; writes the grown customer table and rejects."""
    result = intake.add_customers(open_log(spark, root, "customer_requests"), open_store(spark, root).customers)
    return _write(spark, "add_customers", result, "customers")[0]


def add_customers_rejects(spark: SparkSession, root: str) -> DataFrame:
    result = intake.add_customers(open_log(spark, root, "customer_requests"), open_store(spark, root).customers)
    return _write(spark, "add_customers", result, "customers")[2]


def new_customers(spark: SparkSession, root: str) -> DataFrame:
    result = intake.add_customers(open_log(spark, root, "customer_requests"), open_store(spark, root).customers)
    return _write(spark, "add_customers", result, "customers")[1]


def restock(spark: SparkSession, root: str) -> DataFrame:
    """The product table with accepted restocks added; writes it and the rejects."""
    result = intake.restock(open_log(spark, root, "restock_requests"), open_store(spark, root).products)
    return _write(spark, "restock", result, "products")[1]


def restock_rejects(spark: SparkSession, root: str) -> DataFrame:
    result = intake.restock(open_log(spark, root, "restock_requests"), open_store(spark, root).products)
    return _write(spark, "restock", result, "products")[2].select("seq", "product_id", "code", "message")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Product request rows inserted under table constraints only."""
    result = intake.append_products(open_log(spark, root, "product_requests"), open_store(spark, root).products)
    return _write(spark, "append_rows", result, "products")[0]


def existing_keys(spark: SparkSession, root: str) -> DataFrame:
    return intake.existing_keys(open_log(spark, root, "customer_requests"), open_store(spark, root).customers)


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    return intake.missing_products(open_log(spark, root, "restock_requests"), open_store(spark, root).products)


def append_employees(spark: SparkSession, root: str) -> DataFrame:
    """Outcome per new employee, inserted under the table's constraints only; writes the
    grown employee table and the rejects."""
    employees = open_store(spark, root).employees
    result = append("employees", employees, open_log(spark, root, "employee_requests"))
    outcomes = _write(spark, "append_employees", result, "employees")[0]
    return outcomes.select("seq", F.col("key").alias("employee_id"), "status", "code")
