"""Outputs written batch by batch, or step by step, with completion markers.

Each batch writes its tables under ``<root>/batch=<id>/attempt=<uuid>/``
and then a marker ``<root>/batch=<id>/_complete-<uuid>.parquet`` naming that
attempt. Readers only see attempts with a marker, so a batch interrupted
half-way is invisible, and a replayed batch that already has a marker is
skipped. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_MARKER = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


class Incomplete(LookupError):
    """A batch was asked for whose outputs are not all there."""


class BatchLog:
    """The committed outputs of one streaming job, or of the steps of a longer one.
    ``query`` is the running streaming query when the job was started with a
    processing-time trigger. One process writes at a time, so markers are read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.query = None
        self._completed: dict[int, str] | None = None

    def completed(self) -> list[tuple[int, str]]:
        """``(batch_id, attempt)`` of every completed batch, by batch id (a small list)."""
        if self._completed is None:
            self._completed = {}
            for row in self._markers():
                self._completed.setdefault(row.batch_id, row.attempt)
        return sorted(self._completed.items())

    def _markers(self) -> list:
        try:
            return self.spark.read.schema(_MARKER).parquet(f"{self.root}/batch=*/_complete-*.parquet").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def is_complete(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.completed())

    def folder(self, batch_id: int) -> str:
        """The folder with the tables of a completed batch."""
        attempts = dict(self.completed())
        if batch_id not in attempts:
            raise Incomplete(f"{self.root}: batch {batch_id} is not complete")
        return f"{self.root}/batch={batch_id}/attempt={attempts[batch_id]}"

    def _paths(self, table: str) -> list[str]:
        return [f"{self.root}/batch={b}/attempt={a}/{table}" for b, a in self.completed()]

    def read_all(self, table: str, schema: T.StructType) -> DataFrame:
        """The union of ``table`` over every completed batch."""
        paths = self._paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_last(self, table: str, schema: T.StructType) -> DataFrame | None:
        """``table`` as written by the latest completed batch, or None before the first."""
        paths = self._paths(table)
        return self.spark.read.schema(schema).parquet(paths[-1]) if paths else None

    def commit(self, batch_id: int, outputs: dict[str, DataFrame]) -> bool:
        """Write a batch's tables, then its marker. Returns False if it was complete already."""
        if self.is_complete(batch_id):
            return False
        attempt = uuid.uuid4().hex
        base = f"{self.root}/batch={batch_id}"
        for name, df in outputs.items():
            df.write.mode("errorifexists").parquet(f"{base}/attempt={attempt}/{name}")
        marker = self.spark.createDataFrame([(batch_id, attempt)], _MARKER)
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_complete-{attempt}.parquet")
        self._completed[batch_id] = attempt
        return True


def log_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None):
    """Read the request log ``<root>/<name>.parquet`` as a stream of micro-batches.

    A log saved by Spark is a folder of part files; a log kept as one file is
    picked out of its folder by name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def without_applied(requests: DataFrame, log: BatchLog, schema: T.StructType) -> DataFrame:
    """``requests`` minus those whose ``seq`` an earlier batch already decided.

    The history of decided ``seq`` values grows with every batch. Its scan only takes
    values between the batch's lowest and highest, so Parquet statistics skip what
    earlier batches decided as long as the log comes roughly in order. A semi join, whose
    small side adaptive execution can broadcast, cuts the rest down before any shuffle.
    """
    return requests.join(decided_before(requests, log, schema), "seq", "left_anti")


def decided_before(requests: DataFrame, log: BatchLog, schema: T.StructType) -> DataFrame:
    """The ``seq`` values of ``requests`` that an earlier batch decided."""
    span = requests.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    history = log.read_all("outcomes", schema).select("seq").where(F.col("seq").between(span.low, span.high))
    return history.join(requests.select("seq").distinct(), "seq", "left_semi")


def sum_into(previous: DataFrame | None, batch: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """A running aggregate: ``previous`` totals plus this batch's, per key."""
    merged = batch if previous is None else previous.unionByName(batch)
    return merged.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
