"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 30


def labelled_sample(rows: DataFrame, label: str, most: dict | int) -> DataFrame:
    """About ``most`` rows of each value of ``label`` (null excluded), or all if fewer.

    A hash of ``doc_id`` decides which, so reruns agree. ``most`` may give a number per
    value. Only the count of each label reaches the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    share = F.lit(0)
    for value, n in sorted((r[0], r[1]) for r in rows.groupBy(label).count().collect()):
        wanted = most if isinstance(most, int) else most.get(value, 0)
        share = F.when(F.col(label) == F.lit(value), F.lit(int(min(1, wanted / n) * _SCALE))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(_SCALE)) < share)
