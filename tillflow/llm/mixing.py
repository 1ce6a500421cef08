"""Mix sources to target weights: how often each document enters the training mix.

The words of each source are summed, a target per source is derived from its weight and
an upper bound on repetition, and every document is taken ``floor(rate)`` times plus once
more with a probability equal to the fraction, decided by a hash of its id, so reruns
agree. All of it is DataFrame expressions.

Defined results: a null text has size 0; null is a source of its own, last in order; a
source without words gets target 0 and none of its documents is taken; rows that repeat a
doc_id share one draw; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tillflow.llm.tables import DOCUMENT_COLUMNS, stored


WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
#: The table of sources is sent to every task only up to this many rows.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn and share the total
    size by weight. No target exceeds ``max_repeats`` times its source; what is cut off is
    shared among the others. With sources sorted by bound per weight, that is one water
    level: each source gets its weight times the level, or its bound if lower. The sort
    runs over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = per_source.select(
        "source", "source_size", (F.col("source_size") * max_repeats).alias("bound"),
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("long").alias("weight"),
    )
    everything = Window.partitionBy()
    tightest_first = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = tightest_first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = weighed.withColumn("level", left / weight_left)
    return levels.select(
        "source", "source_size",
        F.least(F.col("bound").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the times the mix takes each row."""
    few = targets.count() <= BROADCAST_SOURCES
    targets = targets.withColumnRenamed("source", "_source")
    joined = docs.join(F.broadcast(targets) if few else targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    whole = F.floor(rate)
    return joined.withColumn("copies", whole + (draw < rate - whole).cast("long")).drop("_source")


def mix_plan(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken."""
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                    word_count(F.col("text")).alias("size")))
    plan = with_copies(sizes, stored(source_targets(sizes)))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       "copies", "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    plan = with_copies(docs.select(*DOCUMENT_COLUMNS), stored(source_targets(sizes)))
    copies = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return plan.withColumn("_copy", F.explode(copies)).select(*DOCUMENT_COLUMNS)
