"""The three reports as SQL views, optionally with the shop's display labels.

``register_views`` makes ``receipts``, ``product_sales`` and ``daily_sales``
queryable with ``spark.sql`` over a store; ``with_labels`` renames a report's
columns to the labels its printed form uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans import reports
from tillflow.sources.store import Store

# Display labels of each report's columns (Indonesian, as printed on the
# shop's receipts and sales sheets), in column order.
LABELS: dict[str, dict[str, str]] = {
    "receipts": {
        "transaction_id": "Kode Transaksi",
        "customer_name": "Nama Pembeli",
        "sold_at": "Tanggal Transaksi",
        "product_id": "Kode Product",
        "product_name": "Nama Product",
        "current_price": "Harga Product",
        "quantity": "Jumlah Product",
        "transaction_total": "Total Harga",
        "employee_name": "Nama Yang Melayani",
        "employee_role": "Jabatan",
    },
    "product_sales": {
        "product_id": "Kode Product",
        "product_name": "Nama Product",
        "current_price": "Harga Product",
        "units_sold": "Jumlah Terjual",
        "revenue": "Total Penjualan",
    },
    "daily_sales": {
        "sale_date": "Tanggal Tranasaksi",
        "transaction_count": "Jumlah Transaksi",
        "units_sold": "Jumlah Product Terjual",
        "revenue": "Total Pendapatan",
    },
}


def with_labels(report: DataFrame, name: str) -> DataFrame:
    """``report`` with its columns renamed to their display labels."""
    labels = LABELS[name]
    return report.select(*[F.col(c).alias(labels.get(c, c)) for c in report.columns])


def store_reports(store: Store) -> dict[str, DataFrame]:
    """The three reports over ``store``, by name."""
    return {
        "receipts": reports.receipts(store.txn_headers, store.txn_details, store.customers,
                                     store.employees, store.products),
        "product_sales": reports.product_sales(store.products, store.txn_details),
        "daily_sales": reports.daily_sales(store.txn_headers),
    }


def register_views(spark: SparkSession, store: Store, labelled: bool = False) -> list[str]:
    """Register the reports over ``store`` as temporary views; returns their names."""
    frames = store_reports(store)
    for name, df in frames.items():
        (with_labels(df, name) if labelled else df).createOrReplaceTempView(name)
    return list(frames)


DAILY_SALES_VIEW_SQL = "SELECT * FROM daily_sales ORDER BY sale_date"
