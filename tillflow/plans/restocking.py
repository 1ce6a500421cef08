"""How much to order for the coming month.

Ordering the expected demand leaves a product short in every other month. The order covers
more: the mean of daily sales over the horizon plus ``SAFETY`` standard deviations of their
sum, less what is in stock. Days without sales count, and a bulk order counts as
:data:`~tillflow.plans.forecast.BULK_DAYS` usual days at most, as in the forecast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.ordering import with_global_rank
from tillflow.plans.forecast import BULK_DAYS, daily_units, history_span, horizon_after, sale_days

#: Standard deviations above the mean: one month in twenty runs short if demand is normal.
SAFETY = 1.65
RECENT_DAYS = 91


def restock_requests(headers: DataFrame, lines: DataFrame, products: DataFrame,
                     safety: float = SAFETY, recent_days: int = RECENT_DAYS) -> DataFrame:
    """``(seq, product_id, add_stock)``: one restock request per product that needs one,
    numbered from 1 by product id. An empty history needs none."""
    # One row per calendar day.
    by_day = {r.sale_date: r["count"] for r in sale_days(headers).groupBy("sale_date").count().collect()}
    if not by_day:
        return products.select(F.lit(0).cast("long").alias("seq"), "product_id", F.col("stock").alias("add_stock")).where("false")
    first_day, last_day = history_span(by_day)
    since = max(first_day, last_day - timedelta(days=recent_days - 1))
    days = (last_day - since).days + 1
    start, end = horizon_after(last_day)
    horizon = (end - start).days + 1

    recent = daily_units(headers, lines).where(F.col("sale_date").between(F.lit(since), F.lit(last_day)))
    usual = recent.where("units > 0").groupBy("product_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY units)").alias("usual"))
    units = F.least(F.col("units"), F.col("usual") * BULK_DAYS).cast("double")
    demand = recent.join(usual, "product_id").groupBy("product_id").agg(
        (F.sum(units) / days).alias("mean"), (F.sum(units * units) / days).alias("square"))
    spread = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)) * horizon)
    wanted = F.ceil(F.col("mean") * horizon + safety * spread) - F.col("stock")
    orders = products.join(demand, "product_id").select("product_id", wanted.cast("long").alias("add_stock")).where("add_stock > 0")
    return with_global_rank(orders, [F.asc("product_id")], "seq").select(F.col("seq").cast("long"), "product_id", "add_stock")
