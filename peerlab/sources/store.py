"""A folder of tables kept in versions, for jobs that must be safe to replay.

Layout: ``<root>/<table>/version=<n>/attempt=<id>/part-*.parquet`` for the rows, and a
small file per commit in ``<root>/_commits`` that names the attempts that count. Rows are
written first and published by moving their commit file into place, so

* readers never see half a version, and several tables can appear together;
* any number of writers can publish to one store at the same time, as none touches another's files;
* a replay publishes a new attempt in place of its earlier one, also an empty one;
* an empty version is a version, with a schema.

Every ``LISTED_EVERY`` commits a list of all that is published is stored, so readers open that list and
the few commits after it. ``merge`` does the same for rows: it stores many versions of a table as one.
Files that were replaced stay where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerlab.sources.files import list_names, read_text, write_text

#: Tables written at the same time; the tail of one write leaves room for the next.
WRITERS = 4
LISTED_EVERY = 20


class Published(NamedTuple):
    """A version of a table that counts; ``merged`` are the versions whose rows it has taken over."""
    table: str
    version: int
    attempt: str
    schema: str
    merged: list[int]


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` of ``table``, in place of what that version held."""
        self.write_all({table: df}, version)

    def write_all(self, tables: dict[str, DataFrame], version: int) -> None:
        """Write several tables and publish them together; if one fails, none appears."""
        if len(tables) == 1:
            attempts = [self._write(*next(iter(tables.items())), version)]
        else:
            with ThreadPoolExecutor(WRITERS) as pool:
                attempts = list(pool.map(inheritable_thread_target(self.spark)(lambda item: self._write(*item, version)), tables.items()))
        self._commit([Published(table, int(version), attempt, df.schema.json(), [])
                      for attempt, (table, df) in zip(attempts, tables.items())])

    def _write(self, table: str, df: DataFrame, version: int) -> str:
        attempt = uuid.uuid4().hex
        df.write.parquet(f"{self.path(table)}/version={int(version)}/attempt={attempt}", compression="zstd")
        return attempt

    def _commit(self, entries: list[Published]) -> None:
        """Publish ``entries`` in a file of their own, named to come after all commits seen so far."""
        known, names = self._read_commits()
        name = f"{len(names):012d}-{uuid.uuid4().hex}.json"
        write_text(self.spark, f"{self.root}/_commits/{name}", json.dumps([e._asdict() for e in entries]))
        if len(names) % LISTED_EVERY == LISTED_EVERY - 1:
            known, names = self._read_commits()
            write_text(self.spark, f"{self.root}/_lists/{len(names):012d}-{uuid.uuid4().hex}.json",
                       json.dumps({"commits": names, "published": [e._asdict() for e in known]}))

    def _read_commits(self) -> tuple[list[Published], list[str]]:
        """What is published, and the names of the commits that say so."""
        known: dict[tuple[str, int], Published] = {}
        listed: set[str] = set()
        lists = list_names(self.spark, f"{self.root}/_lists")
        if lists:
            last = json.loads(read_text(self.spark, f"{self.root}/_lists/{max(lists)}"))
            known = {(e["table"], e["version"]): Published(**e) for e in last["published"]}
            listed = set(last["commits"])
        names = sorted(list_names(self.spark, f"{self.root}/_commits"))
        for name in names:
            if name not in listed:
                for entry in map(lambda e: Published(**e), json.loads(read_text(self.spark, f"{self.root}/_commits/{name}"))):
                    for version in entry.merged:
                        known.pop((entry.table, version), None)
                    known[entry.table, entry.version] = entry
        return list(known.values()), names

    def _published(self) -> list[Published]:
        return self._read_commits()[0]

    def merge(self, table: str, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Store all versions but the last as one, which then stands for all of them.

        ``combine`` turns their rows, with the column ``version``, into those to keep; by default all stay.
        The last version stays apart, because a stream that starts again may replay it.
        """
        found = self.versions(table)
        old = {v: found[v] for v in sorted(found)[:-1]}
        if len(old) < 2:
            return
        rows = self._read(table, old, None)
        rows = (combine(rows) if combine else rows).drop("version")
        self._commit([Published(table, max(old), self._write(table, rows, max(old)), old[max(old)][1].json(), list(old))])

    def versions(self, table: str) -> dict[int, tuple[str, T.StructType]]:
        """Attempt and schema of every published version."""
        return {row.version: (row.attempt, T.StructType.fromJson(json.loads(row.schema)))
                for row in self._published() if row.table == table}

    def _read(self, table: str, wanted: dict[int, tuple[str, T.StructType]], schema: T.StructType | None) -> DataFrame:
        if not wanted and schema is None:
            raise FileNotFoundError(self.path(table))
        fields = (schema or wanted[max(wanted)][1]).fields
        place = [T.StructField("version", T.LongType()), T.StructField("attempt", T.StringType())]
        if not wanted:
            return self.spark.createDataFrame([], T.StructType(fields + place[:1]))
        folders = [f"{self.path(table)}/version={v}/attempt={a}" for v, (a, _) in wanted.items()]
        return (self.spark.read.option("basePath", self.path(table)).schema(T.StructType(fields + place))
                .parquet(*folders).drop("attempt"))

    def with_versions(self, table: str, schema: T.StructType | None = None, before: int | None = None) -> DataFrame:
        """Rows of all versions, or of those below ``before``, with the column ``version``."""
        return self._read(table, {v: a for v, a in self.versions(table).items() if before is None or v < before}, schema)

    def latest_version(self, table: str) -> int | None:
        """The highest published version."""
        return max(self.versions(table), default=None)

    def latest_before(self, table: str, version: int) -> int | None:
        """The highest published version below ``version``."""
        return max((v for v in self.versions(table) if v < int(version)), default=None)

    def version(self, table: str, version: int, schema: T.StructType | None = None) -> DataFrame:
        wanted = {v: a for v, a in self.versions(table).items() if v == int(version)}
        return self._read(table, wanted, schema).drop("version")

    def row_counts(self, version: int, tables: list[str]) -> DataFrame:
        """``(table, rows)`` of one version of several tables, counted from what is stored."""
        attempts = {row.table: row for row in self._published() if row.version == int(version)}
        counts = [self._read(t, {int(version): (attempts[t].attempt, T.StructType.fromJson(json.loads(attempts[t].schema)))}, None)
                  .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows") for t in tables]
        return reduce(DataFrame.unionByName, counts)

    def latest(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The highest version, for tables that are rewritten whole."""
        found = self.latest_version(table)
        if found is None:
            raise FileNotFoundError(self.path(table))
        return self.version(table, found, schema)

    def log(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The union of all versions, for tables where each holds a batch of new rows."""
        return self.with_versions(table, schema).drop("version")

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))
