"""Daily sales per till day while late requests of offline tills still stream in.

A sale belongs to the day its till wrote down. That day stays open for a week after its end,
by the clock of the requests' arrival; then its row is final. What arrives later is kept
apart: the sale stands, the published day doesn't change. Requests without a date are never
late and form one row that is never final.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.streaming.batches import BatchLog, sum_into

OPEN_DAYS = 7
DAYS = "sale_date date, transaction_count bigint, units_sold bigint, revenue bigint, is_final boolean"
_VALUES = ["transaction_count", "units_sold", "revenue"]


def final_from(day: str) -> Column:
    """The moment from which a day no longer changes."""
    return F.date_add(day, OPEN_DAYS + 1).cast("timestamp_ntz")


def late_report(requests: DataFrame, accepted: DataFrame, log: BatchLog) -> dict[str, DataFrame]:
    """The tables a micro-batch adds to the report: all days so far, sales that came too late
    for theirs, and the latest arrival. ``accepted`` holds the accepted of ``requests``."""
    clock = requests.agg(F.max("received_at").alias("received_at"))
    earlier = log.read_last("clock", clock.schema)
    if earlier is not None:
        clock = clock.unionByName(earlier).agg(F.max("received_at").alias("received_at"))
    dated = accepted.withColumn("sale_date", F.to_date("date"))
    in_time = F.col("sale_date").isNull() | (F.col("received_at") < final_from("sale_date"))
    days = log.read_last("till_days", _schema(requests))
    late = dated.where(~in_time)
    dated = dated.where(in_time)
    if days is not None:
        closed = days.where("is_final").select("sale_date")
        late = late.unionByName(dated.join(closed, "sale_date", "left_semi").select(late.columns))
        dated = dated.join(closed, "sale_date", "left_anti")
    new = dated.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("total_quantity").alias("units_sold"),
        F.sum("total_payment").alias("revenue"))
    totals = sum_into(days.drop("is_final") if days is not None else None, new, ["sale_date"], _VALUES)
    now = F.lit(clock.first()["received_at"]).cast("timestamp_ntz")
    final = F.coalesce(now >= final_from("sale_date"), F.lit(False))
    return {"till_days": totals.select("sale_date", *_VALUES, final.alias("is_final")),
            "late_sales": late.select("seq", "sale_date", "received_at", "total_quantity", "total_payment"),
            "clock": clock}


def _schema(frame: DataFrame):
    return frame.sparkSession.createDataFrame([], DAYS).schema


def report_days(log: BatchLog) -> DataFrame:
    """The report as of the last batch."""
    none = log.spark.createDataFrame([], DAYS)
    last = log.read_last("till_days", none.schema)
    return none if last is None else last
