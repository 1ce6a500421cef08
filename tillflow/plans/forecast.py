"""Demand forecast: expected daily units per product for the month after the
sale history, to plan restocks.

The method is a weekday-seasonal average over the whole history: the forecast
for a product on a future day is the weighted mean of its units sold on the
same weekday in every week so far (days without sales count as zero). A week
weighs half as much as the one ``half_life`` weeks after it, so recent demand
leads and a product last sold long ago still has some. Each product's future
days come from a date sequence generated per product row, so no product-by-date
join is ever formed.

A single order can be a hundred thousand times the usual one. It says little of
other days but would outweigh all of them in a mean, so a day counts as
``BULK_DAYS`` usual days of its product at most.

A mistyped date must not move the forecast, so the history's ends are found by
counting sales (see :func:`history_span`). Sales dated after its end are left
out: such a date is wrong.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 8
BULK_DAYS = 10


def sale_days(headers: DataFrame) -> DataFrame:
    """``(transaction_id, sale_date)`` of the headers with a date, each once."""
    days = headers.where(F.col("date").isNotNull()).select("transaction_id", F.to_date("date").alias("sale_date"))
    # Partitioning by sale id serves both the distinct and a join by it: one shuffle.
    return days.repartition("transaction_id").distinct()


def daily_units(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """``(product_id, sale_date, units)`` over lines whose header has a date."""
    per_sale = lines.groupBy("transaction_id", "product_id").agg(F.sum("quantity").alias("units"))
    return per_sale.join(sale_days(headers), "transaction_id").groupBy("product_id", "sale_date").agg(
        F.sum("units").alias("units")
    )


def history_span(sales_by_day: dict[dt.date, int]) -> tuple[dt.date, dt.date]:
    """First and last day of the history, whatever single dates are wrong.

    At either end, as many sales are passed over as a tenth of a mean day has, and one at
    least: the last day is that of the next sale.
    """
    total = sum(sales_by_day.values())
    passed = min(max(1, total // (10 * len(sales_by_day))), (total - 1) // 2)

    def end(days: list[dt.date]) -> dt.date:
        seen = 0
        for day in days:
            seen += sales_by_day[day]
            if seen > passed:
                break
        return day

    days = sorted(sales_by_day)
    return end(days), end(days[::-1])


def horizon_after(last_day: dt.date) -> tuple[dt.date, dt.date]:
    """The calendar month after the month of ``last_day``."""
    first = (last_day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    following = (first + dt.timedelta(days=32)).replace(day=1)
    return first, following - dt.timedelta(days=1)


def demand_forecast(headers: DataFrame, lines: DataFrame, products: DataFrame,
                    half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """``(product_id, forecast_date, forecast_units)`` for every product and every day
    of the month after the last sale day."""
    sold = sale_days(headers).join(lines.select("transaction_id"), "transaction_id", "left_semi")
    # One row per calendar day.
    by_day = {r.sale_date: r.n for r in sold.groupBy("sale_date").agg(F.count("*").alias("n")).collect()}
    if not by_day:
        return products.select("product_id", F.lit(None).cast("date").alias("forecast_date"),
                               F.lit(0.0).alias("forecast_units")).where(F.lit(False))
    first_day, last_day = history_span(by_day)
    weeks = (last_day - first_day).days // 7 + 1
    all_weights = sum(0.5 ** (age / half_life) for age in range(weeks))
    age = F.floor(F.datediff(F.lit(last_day), "sale_date") / 7)
    weight = F.pow(F.lit(0.5), age / F.lit(float(half_life)))
    units = daily_units(headers, lines).where(F.col("sale_date") <= F.lit(last_day))
    usual = units.where("units > 0").groupBy("product_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY units)").alias("usual")
    )
    counted = F.least(F.col("units"), F.col("usual") * BULK_DAYS)  # all units where no day is usual
    per_weekday = units.join(usual, "product_id", "left").groupBy(
        "product_id", F.dayofweek("sale_date").alias("weekday")
    ).agg((F.sum(counted * weight) / F.lit(all_weights)).alias("forecast_units"))
    first, last = horizon_after(last_day)
    days = products.select(
        "product_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return days.join(per_weekday, ["product_id", "weekday"], "left").select(
        "product_id", "forecast_date", F.coalesce(F.col("forecast_units"), F.lit(0.0)).alias("forecast_units")
    )
