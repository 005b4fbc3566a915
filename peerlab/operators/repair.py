"""Mending references to peers and tasks that differ from a name in letter case or outer spaces only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.columns import as_text
from peerlab.schemas import REFERENCES, key_column

#: (table, column, parent table, parent column) of the references by name.
NAMED = tuple(r for r in REFERENCES if r[2] in ("peers", "tasks"))


def _folded(name: Column) -> Column:
    return F.lower(F.trim(name))


def corrections(tables: dict[str, DataFrame]) -> DataFrame:
    """``(parent, wrong, right)``: every wrong value found, with the one parent name that it stands for.

    Values are made distinct first, so a name used in many rows is looked up once.
    """
    found = []
    for parent, column in {(p, c) for _, _, p, c in NAMED}:
        names = tables[parent].where(F.col(column).isNotNull()).select(F.col(column).alias("right")).distinct()
        used = reduce(DataFrame.unionByName, (tables[t].select(F.col(c).alias("wrong")) for t, c, p, _ in NAMED if p == parent))
        wrong = used.distinct().join(names, F.col("wrong") == F.col("right"), "left_anti")
        meant = (names.groupBy(_folded(F.col("right")).alias("folded"))
                 .agg(F.min("right").alias("right"), F.count(F.lit(1)).alias("names")).where("names = 1"))
        found.append(wrong.withColumn("folded", _folded(F.col("wrong"))).join(meant, "folded")
                     .select(F.lit(parent).alias("parent"), "wrong", "right"))
    return reduce(DataFrame.unionByName, found)


def repair(tables: dict[str, DataFrame], found: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables with every wrong value of ``found`` mended, all rows kept, and a report with a row per mended value."""
    mended, report = {}, []
    for table in dict.fromkeys(r[0] for r in NAMED):
        rows = tables[table]
        for _, column, parent, _ in (r for r in NAMED if r[0] == table):
            known = found.where(F.col("parent") == parent).select(F.col("wrong").alias(column), F.col("right").alias("_right"))
            report.append(tables[table].join(known, column)
                          .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                  as_text(key_column(table)).alias("row_key"), F.col(column).alias("old_value"),
                                  F.col("_right").alias("new_value")))
            rows = rows.join(known, column, "left").withColumn(column, F.coalesce("_right", column)).drop("_right")
        mended[table] = rows.select(*tables[table].columns)
    return mended, reduce(DataFrame.unionByName, report).distinct()


def _repair_sql(table: str, column: str, parent: str, name: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({key_column(table)} AS VARCHAR) AS row_key,
  {column} AS old_value, n."right" AS new_value
FROM {table} JOIN (SELECT lower(trim({name}, ' ')) AS folded, min({name}) AS "right" FROM {parent}
                   GROUP BY 1 HAVING count(DISTINCT {name}) = 1) n ON n.folded = lower(trim({column}, ' '))
WHERE {column} NOT IN (SELECT {name} FROM {parent} WHERE {name} IS NOT NULL)"""


REPAIR_REFERENCES_SQL = "\nUNION\n".join(_repair_sql(*r) for r in NAMED)
