"""Ordered computations that stay distributed when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a product on a tenth of all sale lines becomes one straggler.
``exclusive_running_sums`` splits each key into ranges of ``seq``: the totals
of ranges are aggregated map-side, their prefix is taken over the (small)
table of ranges, and the running sum inside a range is a window over
(key, range). ``with_global_rank`` numbers sorted rows without funnelling
them through one partition.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import shared_dir

_EARLIER = (Window.unboundedPreceding, -1)

#: Rows of one key that a task takes, when ``seq`` is evenly spread.
RANGE_ROWS = 250_000

log = logging.getLogger(__name__)


def range_width(df: DataFrame, order: str, range_rows: int = RANGE_ROWS) -> int:
    """Width of the ranges of ``order`` that :func:`exclusive_running_sums` works in.

    The number of ranges follows the row count of ``df``, so one range holds about
    ``range_rows`` rows even of a key that has them all. One row returns to the driver.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if row["lo"] is None:
        return 1
    return (row["hi"] - row["lo"]) // (row["n"] // range_rows + 1) + 1


def range_of(order: str, width: int) -> Column:
    """The range a row belongs to; rows without an ``order`` value come first."""
    return F.coalesce(F.expr(f"`{order}` div {int(width)}"), F.lit(-(2**63)))


def exclusive_running_sums(
    df: DataFrame, keys: list[str], order: str, sums: dict[str, Column], width: int
) -> DataFrame:
    """Add, per output name, the sum of its value over earlier rows of the same keys.

    Earlier means a smaller ``order`` value; ``order`` must be unique within a
    key. Keys must not be null. Every key is spread over ranges of ``width``
    (see :func:`range_width`), so no task holds all rows of a hot one.
    """
    cols = df.columns
    staged = df.select(*cols, range_of(order, width).alias("_range"), *[v.alias(f"_v_{n}") for n, v in sums.items()])
    totals = staged.groupBy(*keys, "_range").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(*_EARLIER)
    offsets = totals.select(
        *keys, "_range", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    within = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(*_EARLIER)
    return staged.join(offsets, [*keys, "_range"]).select(
        *cols,
        *[(F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0))).alias(n) for n in sums],
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a fresh plan from it.

    Reliable checkpoints survive the loss of the executors that computed them.
    """
    shared_dir(df.sparkSession)
    started = time.monotonic()
    out = df.checkpoint(eager=True)
    log.debug("checkpoint written in %.2fs", time.monotonic() - started)
    return out


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order``, which must be a total order.

    Rows are range-partitioned by the sort; each partition's first rank is the
    count of rows in earlier partitions, from a table with one row per
    partition, so the numbering never runs in a single task.
    """
    numbered = cut_lineage(
        df.sort(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    per_part = numbered.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = per_part.select(
        "_part", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(*_EARLIER)), F.lit(0)).alias("_start"),
    )
    # One row per partition: a size bound that does not grow with the data.
    ranked = numbered.join(F.broadcast(starts), "_part")
    return ranked.withColumn(rank_col, F.col("_start") + F.col("_row") - F.col("_first") + 1).drop(
        "_part", "_row", "_first", "_start"
    )


def distinct_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies of a request are identical rows."""
    return df.dropDuplicates(["seq"])
