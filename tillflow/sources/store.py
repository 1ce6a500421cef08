"""The store: five typed tables kept as Parquet under one root folder.

Each table lives at ``<root>/<table>.parquet``. Reads apply the declared
schema and refuse files whose column types differ, rather than casting.
Saving always targets a new root; a path being read is never overwritten.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillflow import schema as S


class SchemaMismatch(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def _check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{path}: column {field.name} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``declared``; the footers of all its files must agree with it."""
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatch(f"{path}: its files differ in their column types") from error
        raise
    _check_schema(found, declared, path)
    return spark.read.schema(declared).parquet(path)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw request log under its declared schema."""
    return read_table(spark, table_path(root, name), S.LOGS[name])


def read_store_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, table_path(root, name), S.STORE_TABLES[name])


@dataclass(frozen=True)
class Store:
    """The five store tables as DataFrames."""

    customers: DataFrame
    employees: DataFrame
    products: DataFrame
    txn_headers: DataFrame
    txn_details: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Store":
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(tables)
        return Store(**current)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in S.STORE_TABLES]


class SavedStore(Store):
    """A store under a root folder; each table is opened and checked when first used."""

    def __init__(self, spark: SparkSession, root: str):
        self.__dict__.update(_spark=spark, _root=root)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in S.STORE_TABLES:
            raise AttributeError(name)
        return self.__dict__.setdefault(name, read_store_table(self._spark, self._root, name))


def load_store(spark: SparkSession, root: str) -> Store:
    """The store saved under ``root``. Tables that nobody uses may be missing."""
    return SavedStore(spark, root)


def empty_store(spark: SparkSession) -> Store:
    """Five typed tables with no rows: the reset state of a store."""
    return Store(**{name: spark.createDataFrame([], sch) for name, sch in S.STORE_TABLES.items()})


def save_store(store: Store, root: str) -> None:
    """Write every table under a new ``root``; fails if the root already holds a table."""
    for name, df in store.items():
        df.select(*[f.name for f in S.STORE_TABLES[name].fields]).write.mode("errorifexists").parquet(
            table_path(root, name)
        )
