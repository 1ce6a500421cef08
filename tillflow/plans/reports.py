"""The store's sales reports: receipts, sales per product and sales per day.

Each function takes DataFrames and returns a lazy DataFrame. The SQL
constants state the same results over tables registered under their store
names; the tests run them in DuckDB against these plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECEIPT_COLUMNS = [
    "transaction_id", "customer_name", "sold_at", "product_id", "product_name",
    "current_price", "quantity", "transaction_total", "employee_name", "employee_role",
]


def product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units sold and revenue (quantity times the line's sale-time price) per product
    that has at least one line; catalogue name and price alongside.

    Lines are aggregated per product before the join, so the hot product is
    summed map-side and the join sees one row per product.
    """
    sold = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"),
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
    )
    return products.join(sold, "product_id", "inner").select(
        "product_id", F.col("name").alias("product_name"), F.col("price").alias("current_price"),
        "units_sold", "revenue",
    )


PRODUCT_SALES_SQL = """
SELECT p.product_id, p.name AS product_name, p.price AS current_price,
       CAST(SUM(d.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(d.quantity * d.price) AS BIGINT) AS revenue
FROM products p JOIN txn_details d ON d.product_id = p.product_id
GROUP BY p.product_id, p.name, p.price
"""


def daily_sales(headers: DataFrame) -> DataFrame:
    """Sale count, units and revenue per calendar day of the header date, as stored,
    ordered by day; null dates form one row."""
    return (
        headers.groupBy(F.to_date("date").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("total_quantity").alias("units_sold"),
            F.sum("total_payment").alias("revenue"),
        )
        .orderBy("sale_date")
    )


DAILY_SALES_SQL = """
SELECT CAST(date AS DATE) AS sale_date, COUNT(*) AS transaction_count,
       CAST(SUM(total_quantity) AS BIGINT) AS units_sold,
       CAST(SUM(total_payment) AS BIGINT) AS revenue
FROM txn_headers GROUP BY 1 ORDER BY 1
"""


def receipts(headers: DataFrame, lines: DataFrame, customers: DataFrame,
             employees: DataFrame, products: DataFrame) -> DataFrame:
    """One row per matching header, customer, employee, line and product on exact ids.

    ``current_price`` is the catalogue price and ``transaction_total`` the
    header's stored payment, repeated on each of its lines. Headers meet their
    dimensions first (a walk-in customer on a third of all sales is a skewed
    key; adaptive execution splits it), then their lines.
    """
    h = headers.select("transaction_id", "cust_id", "employee_id",
                       F.col("date").alias("sold_at"), F.col("total_payment").alias("transaction_total"))
    c = customers.select("cust_id", F.col("name").alias("customer_name"))
    e = employees.select("employee_id", F.col("name").alias("employee_name"), F.col("role").alias("employee_role"))
    d = lines.select("transaction_id", "product_id", "quantity")
    p = products.select("product_id", F.col("name").alias("product_name"), F.col("price").alias("current_price"))
    return (
        h.join(c, "cust_id").join(e, "employee_id").join(d, "transaction_id").join(p, "product_id")
        .select(*RECEIPT_COLUMNS)
    )


RECEIPTS_SQL = """
SELECT t.transaction_id, c.name AS customer_name, t.date AS sold_at, d.product_id,
       p.name AS product_name, p.price AS current_price, d.quantity,
       t.total_payment AS transaction_total, e.name AS employee_name, e.role AS employee_role
FROM txn_headers t
JOIN customers c ON c.cust_id = t.cust_id
JOIN employees e ON e.employee_id = t.employee_id
JOIN txn_details d ON d.transaction_id = t.transaction_id
JOIN products p ON p.product_id = d.product_id
"""


def receipt(headers: DataFrame, lines: DataFrame, customers: DataFrame,
            employees: DataFrame, products: DataFrame, transaction_id: str) -> DataFrame:
    """The receipt rows of one sale. The id filter is applied to the header and line
    scans, where Parquet statistics can skip row groups."""
    match = F.col("transaction_id") == F.lit(transaction_id)
    return receipts(headers.where(match), lines.where(match), customers, employees, products)


RECEIPT_LOOKUP_ID = "T00000000002"

RECEIPT_LOOKUP_SQL = f"""
SELECT * FROM ({RECEIPTS_SQL}) r WHERE r.transaction_id = '{RECEIPT_LOOKUP_ID}'
"""
