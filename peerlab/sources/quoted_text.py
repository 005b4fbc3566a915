"""Records of delimited text whose quoted fields may hold line breaks, read by many tasks.

A line break ends a record only outside quotes, which a task in the middle of a file
cannot see by itself. But inner quotes are doubled, so a place lies inside a quoted field
exactly if the number of quotes before it is odd. Spark splits the files at lines. A line
with an odd number of quotes opens or closes a field with line breaks, so counting
such lines, first per file range and then within each range, places every line. Only the
lines of records that span several are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _stray_quotes(record: Column, sep: str) -> Column:
    """Whether quotes stand in a field that does not begin and end with them."""
    # With each quoted stretch as one quote, only separators and other quotes may stand next to a quote.
    outline = F.regexp_replace(record, '"[^"]*"', '"')
    other = rf'[^"\Q{sep}\E]'
    return F.contains(record, F.lit('"')) & outline.rlike(f'{other}"|"{other}')


def _odd_quotes(line: Column) -> Column:
    return F.regexp_count(line, F.lit('"')) % 2


def one_record_per_line(spark: SparkSession, path: str, sep: str = ",") -> bool:
    """Whether every line at ``path`` is a record of its own, with no carriage return and no stray quote.

    The search ends at the first line that is not.
    """
    line = F.col("value")
    other = (_odd_quotes(line) == 1) | F.contains(line, F.lit("\r")) | _stray_quotes(line, sep)
    return spark.read.text(path, lineSep="\n").where(other).isEmpty()


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One row ``record`` per record at ``path`` (a file or folder), without each file's header record.

    Empty lines between records are skipped. A file whose header line ends with a carriage return has
    one at the end of every record, which is dropped. The read fails if a quoted field is not closed,
    or if quotes stand in a field that does not begin and end with them. Records come in no set order.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("line"), "value",
        _odd_quotes(F.col("value")).alias("odd"))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unclosed = F.raise_error(F.concat(F.lit("quoted field without an end in "), "file")).cast("long")
    ranges = (lines.groupBy("file", "range")
              .agg(F.sum("odd").alias("n"), F.min(F.struct("line", F.endswith("value", F.lit("\r")).alias("cr"))).alias("first"))
              .select("file", "range", F.first("first.cr").over(whole).alias("cr"),
                      F.when(F.sum("n").over(whole) % 2 == 1, unclosed)
                      .otherwise(F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before")))
    within = Window.partitionBy("file", "range").orderBy("line")
    placed = (lines.join(ranges, ["file", "range"])
              .withColumn("header", (F.col("range") == 0) & (F.row_number().over(within) == 1))
              .withColumn("turns", F.col("before") + F.sum("odd").over(within) - F.col("odd")))
    alone = (F.col("odd") == 0) & (F.col("turns") % 2 == 0)
    joined = (placed.where(~alone).groupBy("file", F.floor(F.col("turns") / 2).alias("field"))
              .agg(F.array_sort(F.collect_list(F.struct("range", "line", "value"))).alias("lines"),
                   F.bool_or("header").alias("header"), F.first("cr").alias("cr"))
              .withColumn("value", F.array_join("lines.value", "\n")))
    found = (placed.where(alone).select("value", "header", "cr").unionByName(joined.select("value", "header", "cr"))
             .where(~F.col("header"))
             .select(F.when(F.col("cr"), F.regexp_replace("value", r"\r\z", "")).otherwise(F.col("value")).alias("record"))
             .where("record != ''"))
    record = F.col("record")
    stray = F.raise_error(F.concat(F.lit("stray quote in: "), F.substring(record, 1, 200)))
    return found.select(F.when(_stray_quotes(record, sep), stray).otherwise(record).alias("record"))
