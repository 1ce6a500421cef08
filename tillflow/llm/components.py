"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillflow.llm.tables import stored



def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``): the smallest
    node that can be reached.

    In each round a node takes the smallest label among its own and its neighbours', then
    the label of that label. Labels are summed up before they are shuffled, so a node with
    very many links is no burden; the number of rounds follows the logarithm of the
    longest way. Only the number of changes returns to the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label"))
    changes = -1
    while changes:
        labels = stored(labels)
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = stored(lower)
        next_ = lower.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = lower.join(next_, lower.label == next_._n).select("node", "old", F.col("_l").alias("label"))
        labels = stored(jumped)
        changes = labels.where("old <> label").count()
        labels = labels.select("node", "label")
    return labels.withColumnRenamed("label", "component")
