"""Declared schemas, column limits and reason codes of the store.

Money and counts are 64-bit integers; sale times carry no time zone.
Length limits are in characters. Ids are 12 characters wide: a letter and
eleven base-36 digits.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(("cust_id", S), ("name", S), ("phone", S), ("gender", S), ("address", S))
EMPLOYEES = _struct(("employee_id", S), ("name", S), ("role", S), ("phone", S), ("address", S))
PRODUCTS = _struct(("product_id", S), ("name", S), ("category", S), ("price", L), ("stock", L))
TXN_HEADERS = _struct(
    ("transaction_id", S), ("cust_id", S), ("employee_id", S), ("date", TS),
    ("total_quantity", L), ("total_payment", L), ("payment_method", S),
)
TXN_DETAILS = _struct(
    ("transaction_id", S), ("product_id", S), ("price", L), ("quantity", L), ("total_price", L),
)

CHECKOUT_REQUESTS = _struct(
    ("seq", L), ("transaction_id", S), ("cust_id", S), ("employee_id", S),
    ("payment_method", S), ("product_ids", S), ("quantities", S), ("date", TS), ("received_at", TS),
)
PRODUCT_REQUESTS = _struct(
    ("seq", L), ("product_id", S), ("name", S), ("category", S), ("price", L), ("stock", L),
)
RESTOCK_REQUESTS = _struct(("seq", L), ("product_id", S), ("add_stock", L))
CUSTOMER_REQUESTS = _struct(
    ("seq", L), ("cust_id", S), ("name", S), ("phone", S), ("gender", S), ("address", S),
)

EMPLOYEE_REQUESTS = _struct(
    ("seq", L), ("employee_id", S), ("name", S), ("role", S), ("phone", S), ("address", S),
)

# The five store tables, in the order they are listed everywhere.
STORE_TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "txn_headers": TXN_HEADERS,
    "txn_details": TXN_DETAILS,
}

# The four raw request logs.
REQUEST_LOGS: dict[str, T.StructType] = {
    "checkout_requests": CHECKOUT_REQUESTS,
    "product_requests": PRODUCT_REQUESTS,
    "restock_requests": RESTOCK_REQUESTS,
    "customer_requests": CUSTOMER_REQUESTS,
}

# Every log that can be read; new employees are ordered by a seq of their own.
LOGS = REQUEST_LOGS | {"employee_requests": EMPLOYEE_REQUESTS}

ID_LENGTH = 12

# Declared maximum lengths in characters, per table and column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"cust_id": ID_LENGTH, "name": 50, "phone": 15, "address": 100},
    "employees": {"employee_id": ID_LENGTH, "name": 50, "role": 20, "phone": 15, "address": 100},
    "products": {"product_id": ID_LENGTH, "name": 50, "category": 25},
    "txn_headers": {
        "transaction_id": ID_LENGTH, "cust_id": ID_LENGTH, "employee_id": ID_LENGTH,
        "payment_method": 50,
    },
    "txn_details": {"transaction_id": ID_LENGTH, "product_id": ID_LENGTH},
}

# Columns declared NOT NULL, per table.
REQUIRED: dict[str, list[str]] = {
    "customers": ["cust_id", "gender"],
    "employees": ["employee_id", "name", "role", "phone", "address"],
    "products": ["product_id", "name", "category", "price", "stock"],
    "txn_headers": [
        "transaction_id", "cust_id", "employee_id", "total_quantity", "total_payment",
        "payment_method",
    ],
    "txn_details": ["transaction_id", "product_id", "price", "quantity", "total_price"],
}

# Integer columns declared as signed 32-bit in the store.
INT32_COLUMNS: dict[str, list[str]] = {
    "products": ["price", "stock"],
    "txn_headers": ["total_quantity", "total_payment"],
    "txn_details": ["price", "quantity", "total_price"],
}
INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Primary keys of the four keyed tables; sale lines have none.
PRIMARY_KEYS: dict[str, str] = {
    "customers": "cust_id",
    "employees": "employee_id",
    "products": "product_id",
    "txn_headers": "transaction_id",
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("txn_headers", "cust_id", "customers", "cust_id"),
    ("txn_headers", "employee_id", "employees", "employee_id"),
    ("txn_details", "transaction_id", "txn_headers", "transaction_id"),
    ("txn_details", "product_id", "products", "product_id"),
]

# The two allowed stored genders.
GENDERS = ("Men", "Women")

# Collation used wherever names are compared ignoring case and accents.
FOLD_COLLATION = "UNICODE_CI_AI"

# Reason codes for table constraints.
NULL_VALUE = "NULL_VALUE"
TOO_LONG = "TOO_LONG"
NOT_IN_DOMAIN = "NOT_IN_DOMAIN"
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING_PARENT = "MISSING_PARENT"
OUT_OF_RANGE = "OUT_OF_RANGE"
TOTALS_MISMATCH = "TOTALS_MISMATCH"

# Reason codes for business rules.
INVALID_QUANTITY = "INVALID_QUANTITY"
PRODUCT_NOT_FOUND = "PRODUCT_NOT_FOUND"
INSUFFICIENT_STOCK = "INSUFFICIENT_STOCK"
EMPTY_BASKET = "EMPTY_BASKET"
DUPLICATE_PRODUCT_ID = "DUPLICATE_PRODUCT_ID"
DUPLICATE_PRODUCT_NAME = "DUPLICATE_PRODUCT_NAME"
INVALID_STOCK = "INVALID_STOCK"
INVALID_PRICE = "INVALID_PRICE"
INVALID_RESTOCK = "INVALID_RESTOCK"
DUPLICATE_CUSTOMER_ID = "DUPLICATE_CUSTOMER_ID"
DUPLICATE_CUSTOMER_NAME = "DUPLICATE_CUSTOMER_NAME"
DUPLICATE_PHONE = "DUPLICATE_PHONE"
INVALID_GENDER = "INVALID_GENDER"
INVALID_TRANSACTION_ID = "INVALID_TRANSACTION_ID"
CUSTOMER_NOT_FOUND = "CUSTOMER_NOT_FOUND"
EMPLOYEE_NOT_FOUND = "EMPLOYEE_NOT_FOUND"
NEGATIVE_PAYMENT = "NEGATIVE_PAYMENT"

ACCEPTED = "accepted"
REJECTED = "rejected"
APPENDED = "appended"
