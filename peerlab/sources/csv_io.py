"""Delimited text in and out of the school tables.

Format: a header line, fields bound to the table's fixed schema by position,
dates ``yyyy-MM-dd``, times kept as ``HH:MM:SS`` text. A null is an empty
unquoted field and an empty string a quoted one (``""``). Fields holding the
separator, a quote or a line break are quoted with inner quotes doubled, and
text is kept exactly (no trimming).

Reading is FAILFAST: one field that does not parse, or a line with the wrong
number of fields, fails the whole read. Fields may hold line breaks, and large
files are still read by many tasks (``quoted_text``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlab.schemas import SCHEMAS, TABLES, key_column
from peerlab.sources.quoted_text import one_record_per_line, read_records
from peerlab.sources.store import VersionedStore

# Never produced by a writer: unquoted empty fields read as this marker become null,
# while quoted empty fields stay empty strings.
_NULL_MARKER = "\u0000"


def _write_options(sep: str) -> dict[str, object]:
    return dict(header=True, sep=sep, quote='"', escape='"', nullValue="", emptyValue='""',
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                dateFormat="yyyy-MM-dd", lineSep="\n", encoding="UTF-8")


def _read_options(sep: str, line_breaks: bool) -> dict[str, object]:
    return dict(header=True, sep=sep, quote='"', escape='"', nullValue=_NULL_MARKER, emptyValue="",
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                dateFormat="yyyy-MM-dd", multiLine=line_breaks, mode="FAILFAST", encoding="UTF-8",
                enforceSchema=True)


def read_csv_table(spark: SparkSession, table: str, path: str, sep: str = ",",
                   line_breaks: bool = True) -> DataFrame:
    """Read delimited text at ``path`` (a file or folder) as ``table``'s schema.

    Large files are split over many tasks. The text is first searched for fields with line breaks, and
    only then are lines put together to records. Set ``line_breaks`` to False to save the search
    where no field holds one.
    """
    options = _read_options(sep, line_breaks)
    if not line_breaks or one_record_per_line(spark, path, sep):
        options["multiLine"] = False
        return spark.read.schema(SCHEMAS[table]).options(**options).csv(path)
    as_text = {k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()}
    row = F.from_csv("record", SCHEMAS[table].toDDL(), as_text)
    return read_records(spark, path, sep).select(row.alias("row")).select("row.*")


def export_csv_table(df: DataFrame, target: str, sep: str = ",", compression: str = "none") -> None:
    """Write ``df`` as delimited text with a header under the new folder ``target``.

    The write fails if ``target`` exists; nothing is ever overwritten. With a ``compression`` such as
    ``gzip``, each file is read by one task.
    """
    df.write.options(**_write_options(sep)).csv(target, compression=compression)


def import_csv_table(spark: SparkSession, store: VersionedStore, table: str, path: str, batch_id: int,
                     sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Append the file at ``path`` to ``table`` in ``store`` as batch ``batch_id``.

    The parse runs inside the write job, and a version becomes visible only
    when that job commits. So a file with any bad row appends nothing. Returns
    the appended rows as stored.
    """
    rows = read_csv_table(spark, table, path, sep, line_breaks)
    store.write(table, rows, batch_id)
    return store.version(table, batch_id, SCHEMAS[table])


def export_dataset(tables: dict[str, DataFrame], target: str, sep: str = ",", compression: str = "none") -> DataFrame:
    """Export every table under ``target/<name>``; returns rows written per table."""
    for name in TABLES:
        export_csv_table(tables[name], f"{target.rstrip('/')}/{name}", sep, compression)
    spark = tables[TABLES[0]].sparkSession
    counts = [read_csv_table(spark, name, f"{target.rstrip('/')}/{name}", sep)
              .agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(name).alias("table_name"), "rows_written") for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def load_dataset(spark: SparkSession, source: str, store: VersionedStore, load_id: int,
                 sep: str = ",", file_name: str = "{table}.csv", line_breaks: bool = True) -> DataFrame:
    """Load the ten tables from ``source/<table>.csv`` into ``store`` as version ``load_id``.

    The typed tables are published together, so a bad row in any file leaves no
    new table. The four row validations then run on
    the stored typed tables, and their violations are written. The per-table
    summary is written last and marks the load complete.
    """
    from peerlab.operators import validation

    base = source.rstrip("/")
    store.write_all({name: read_csv_table(spark, name, f"{base}/{file_name.format(table=name)}", sep, line_breaks)
                     for name in TABLES}, load_id)
    loaded = {name: store.version(name, load_id, SCHEMAS[name]) for name in TABLES}
    flagged = reduce(DataFrame.unionByName, [
        validation.null_violations(loaded).select("table_name", "row_key", F.lit("null_violations").alias("rule")),
        validation.key_violations(loaded).select("table_name", "row_key", F.lit("key_violations").alias("rule")),
        validation.reference_violations(loaded).select("table_name", "row_key",
                                                       F.lit("reference_violations").alias("rule")),
        validation.domain_violations(loaded).select("table_name", "row_key", F.lit("domain_violations").alias("rule")),
    ])
    store.write("violations", flagged, load_id)
    listed = store.version("violations", load_id).select("table_name", "row_key").distinct()
    parts = []
    for name in TABLES:
        keyed = loaded[name].select(F.col(key_column(name)).cast("string").alias("row_key"))
        bad = listed.where(F.col("table_name") == name).select("row_key", F.lit(True).alias("bad"))
        parts.append(keyed.join(bad, "row_key", "left")
                     .agg(F.count(F.lit(1)).alias("rows_loaded"),
                          F.count_if(F.coalesce("bad", F.lit(False))).alias("violating_rows"))
                     .select(F.lit(name).alias("table_name"), "rows_loaded", "violating_rows"))
    store.write("loads", reduce(DataFrame.unionByName, parts), load_id)
    return store.version("loads", load_id)
