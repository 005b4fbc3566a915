"""Export jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlab.sources import csv_io
from peerlab.sources.tables import SchoolTables
from peerlab.plans.workspace import run_folder


def export_csv_table(spark: SparkSession, root: str, table: str = "checks", target: str | None = None,
                     sep: str = ",") -> DataFrame:
    """Export one table as delimited text and return what reading it back gives."""
    target = target or f"{run_folder(spark, 'export_csv_table')}/{table}"
    csv_io.export_csv_table(getattr(SchoolTables(spark, root), table), target, sep)
    return csv_io.read_csv_table(spark, table, target, sep)


def export_dataset(spark: SparkSession, root: str, target: str | None = None, sep: str = ",") -> DataFrame:
    """Export all ten tables; returns ``(table_name, rows_written)``."""
    target = target or run_folder(spark, "export_dataset")
    return csv_io.export_dataset(SchoolTables(spark, root).all(), target, sep)
