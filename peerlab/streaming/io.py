"""Stream sources over stored tables and replay-safe sinks for ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlab.schemas import SCHEMAS
from peerlab.sources.store import VersionedStore


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files in ``folder`` with the schema of ``table``.

    The path may be a pattern. New files that appear later become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def start_stream(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "update",
                 available_now: bool = True) -> StreamingQuery:
    """Give every micro-batch of ``df`` to ``sink``: until the input is used up, or every ten seconds."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


class KeyedChangelog:
    """An upsert sink: each micro-batch's changed rows are written as version ``batch_id``.

    A replayed batch overwrites its own version. The current table takes, per
    key, the row from the highest version, found with one aggregation
    (``max_by``) rather than rewriting the whole table on every batch. Every
    ``merge_every`` batches the earlier ones are stored as one, with one row per key,
    so readers open a bounded number of versions however long the stream runs.
    """

    def __init__(self, store: VersionedStore, table: str, keys: list[str], merge_every: int = 50):
        self.store, self.table, self.keys, self.merge_every = store, table, keys, merge_every

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        self.store.write(self.table, df, batch_id)
        self.merge_old(batch_id)

    def merge_old(self, batch_id: int) -> None:
        if batch_id % self.merge_every == self.merge_every - 1:
            self.store.merge(self.table, self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "version"]
        latest = F.max_by(F.struct(*values), "version").alias("row")
        return (rows.groupBy(*self.keys).agg(latest)
                .select(*(c if c in self.keys else F.col(f"row.{c}").alias(c) for c in rows.columns if c != "version")))

    def current(self, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """One row per key, as of now or as of the batches below ``before``; ``schema`` is that of a table not yet written."""
        return self._latest(self.store.with_versions(self.table, schema, before))
