"""Streaming jobs over a folder of stored tables, run until the available input is used up.

Each job streams the named tables from ``root`` and keeps its checkpoint and
output in a fresh run folder under the session's checkpoint folder. It runs
with an ``availableNow`` trigger and returns the final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlab.plans.workspace import run_folder
from peerlab.sources.store import VersionedStore
from peerlab.sources.tables import SchoolTables
from peerlab.streaming import jobs
from peerlab.streaming import standings as live
from peerlab.streaming.io import KeyedChangelog, table_stream


def _stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream a stored table, be it one file or a folder of part files."""
    return table_stream(spark, f"{root}/{table}.parquet*", table)


def stream_ledger(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "stream_ledger")
    sink = jobs.ledger_changelog(VersionedStore(spark, f"{work}/out"))
    jobs.start_ledger(_stream(spark, root, "p2p"), SchoolTables(spark, root).checks, sink,
                      f"{work}/checkpoint").awaitTermination()
    return sink.current()


def stream_admit_xp(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "stream_admit_xp")
    t = SchoolTables(spark, root)
    store = VersionedStore(spark, f"{work}/out")
    jobs.start_admit_xp(_stream(spark, root, "xp"), t.checks, t.p2p, t.verter, t.tasks, store,
                        f"{work}/checkpoint").awaitTermination()
    return jobs.admitted_xp(store)


def stream_check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "stream_check_outcomes")
    checks = SchoolTables(spark, root).checks
    sink = jobs.outcomes_changelog(VersionedStore(spark, f"{work}/out"))
    jobs.start_check_outcomes(_stream(spark, root, "p2p"), _stream(spark, root, "verter"), checks, sink,
                              f"{work}/checkpoint").awaitTermination()
    return jobs.current_outcomes(checks, sink)


def stream_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "stream_daily_visitors")
    store = VersionedStore(spark, f"{work}/out")
    visitors, entries = KeyedChangelog(store, "visitors", ["day"]), KeyedChangelog(store, "entries", ["day"])
    for q in jobs.start_daily_visitors(_stream(spark, root, "time_tracking"), visitors, entries,
                                       f"{work}/checkpoint"):
        q.awaitTermination()
    return jobs.daily_visitors(visitors, entries)


def live_standings(spark: SparkSession, root: str) -> DataFrame:
    work = run_folder(spark, "live_standings")
    t, store = SchoolTables(spark, root), VersionedStore(spark, f"{work}/out")
    live.start_standings(*(_stream(spark, root, name) for name in ("checks", "p2p", "verter", "xp")), t.tasks, store,
                         f"{work}/checkpoint").awaitTermination()
    return live.standings(store, t.peers)
