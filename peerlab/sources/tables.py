"""Access to a folder of stored school tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlab.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so column types never drift."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class SchoolTables:
    """Lazy attribute access to the ten tables under ``root``.

    ``SchoolTables(spark, root).checks`` is a plain DataFrame over
    ``root/checks.parquet``; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}
