"""Helpers shared by the jobs: opening tables and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import new_run_dir
from tillflow.sources.store import Store, load_store, read_log


def open_store(spark: SparkSession, root: str) -> Store:
    return load_store(spark, root)


def open_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_log(spark, root, name)


class RunFolder:
    """A folder no earlier run used, or a new one given; outputs are written once and read back."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.path = folder or new_run_dir(spark, job)

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> DataFrame:
        target = f"{self.path}/{name}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    def write_sorted(self, name: str, df: DataFrame, order: list[str]) -> DataFrame:
        """Write ``df`` globally sorted by ``order`` (range-partitioned, so part files
        follow one another)."""
        target = f"{self.path}/{name}"
        df.orderBy(*order).write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)
