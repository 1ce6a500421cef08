"""Baskets: the two parallel comma lists of a checkout request as rows.

A request names its products in ``product_ids`` and their amounts in
``quantities``, position by position. Items are the pieces of
``product_ids`` split at every comma, after dropping one trailing empty
piece; pieces are kept exactly as written, so blanks and case still matter.
An item's quantity is the piece of ``quantities`` at the same position when
it is one or more digits, else null; surplus quantity pieces are ignored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import digits_only


def basket_items(requests: DataFrame, *keep: str) -> DataFrame:
    """``(seq, pos, product_id, quantity, *keep)``: one row per item, ``pos`` from 1."""
    pieces = F.split(F.col("product_ids"), ",", -1)
    items = F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    exploded = requests.select(
        "seq", *keep, F.split(F.col("quantities"), ",", -1).alias("_qty"),
        F.posexplode(items).alias("_i", "product_id"),
    )
    return exploded.select(
        "seq",
        (F.col("_i") + 1).cast("int").alias("pos"),
        "product_id",
        digits_only(F.try_element_at(F.col("_qty"), F.col("_i") + 1)).alias("quantity"),
        *keep,
    )


def price_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the catalogue ``price`` and ``stock`` of each item's product (exact id) and
    its ``line_total``; both are null for an unknown product.

    The catalogue is joined as is; with adaptive execution Spark broadcasts it
    only when its measured size is under the broadcast threshold, and splits
    the hot product's partition otherwise. A catalogue with an
    ``available_from`` column (the ``seq`` that created the product; null for
    stored ones) only prices items of requests that come later.
    """
    if "available_from" in products.columns:
        catalogue = products.select("product_id", "price", "stock", "available_from")
        priced = items.join(catalogue, "product_id", "left")
        exists = F.col("available_from").isNull() | (F.col("available_from") < F.col("seq"))
        priced = priced.select(
            *[c for c in items.columns],
            F.when(exists, F.col("price")).alias("price"),
            F.when(exists, F.col("stock")).alias("stock"),
        )
    else:
        priced = items.join(products.select("product_id", "price", "stock"), "product_id", "left")
    return priced.withColumn("line_total", F.try_multiply(F.col("price"), F.col("quantity")))


def basket_totals(priced: DataFrame) -> DataFrame:
    """``(seq, item_count, total_quantity, total_payment)`` per basket with items; sums
    skip nulls and are 0 over no values."""
    return priced.groupBy("seq").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.coalesce(F.try_sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(F.try_sum("line_total"), F.lit(0)).cast("long").alias("total_payment"),
    )


def timestamp_literal(moment: datetime) -> Column:
    """A zone-free timestamp literal, exact to the second."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def with_sale_time(requests: DataFrame, now: datetime, out: str = "sale_time") -> DataFrame:
    """The request's ``date``, or ``now`` (one value per run) where it is null."""
    return requests.withColumn(out, F.coalesce(F.col("date"), timestamp_literal(now)))


# DuckDB statements of the item, pricing and totals tables above, over the
# request log and product table registered under their names.
BASKET_PARSE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (seq) seq, product_ids, quantities FROM checkout_requests ORDER BY seq),
s AS (SELECT seq, string_split(product_ids, ',') AS ids, string_split(quantities, ',') AS qs
      FROM r WHERE product_ids IS NOT NULL),
t AS (SELECT seq, CASE WHEN ids[len(ids)] = '' THEN ids[1:len(ids) - 1] ELSE ids END AS ids, qs FROM s)
SELECT seq, CAST(i AS INTEGER) AS pos, ids[i] AS product_id,
       CASE WHEN regexp_full_match(qs[i], '[0-9]+') THEN TRY_CAST(qs[i] AS BIGINT) END AS quantity
FROM t, LATERAL (SELECT unnest(generate_series(1, len(ids))) AS i) g
"""

BASKET_PRICING_SQL = f"""
SELECT b.seq, b.pos, b.product_id, b.quantity, p.price, p.stock, p.price * b.quantity AS line_total
FROM ({BASKET_PARSE_SQL}) b LEFT JOIN products p ON p.product_id = b.product_id
"""

BASKET_TOTALS_SQL = f"""
SELECT seq, COUNT(*) AS item_count, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity,
       CAST(COALESCE(SUM(line_total), 0) AS BIGINT) AS total_payment
FROM ({BASKET_PRICING_SQL}) GROUP BY seq
"""
