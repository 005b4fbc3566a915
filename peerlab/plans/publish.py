"""Run the seventeen school reports and store each result under its name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from peerlab.functions.iteration import cut_lineage, release
from peerlab.operators import attendance, curriculum, ledger, reports, social
from peerlab.operators.outcomes import check_outcomes
from peerlab.plans.workspace import run_folder
from peerlab.schemas import TABLES
from peerlab.sources.store import VersionedStore
from peerlab.sources.tables import SchoolTables

#: Tables by name, as attributes. ``outcomes`` and ``transfers`` may hold what several reports need, computed once.
Tables = SimpleNamespace


@dataclass
class ReportParameters:
    """Report arguments; they always come from the caller, never from the clock."""
    day: str = "2024-01-15"
    block: str = "C"
    block1: str = "C"
    block2: str = "SQL"
    task1: str = "C2_text_filters"
    task2: str = "C3_string_lib+"
    task3: str = "DO1_linux_box"
    lucky_n: int = 3
    early_time: str = "09:00:00"
    early_m: int = 3
    leave_n: int = 30
    leave_m: int = 2
    as_of: str = "2024-12-28"
    names: list[str] = field(default_factory=list)


def _known(tables: SchoolTables | Tables, name: str) -> DataFrame | None:
    return getattr(tables, name, None)


#: Each report as a function of the tables and the parameters, in their documented order.
REPORTS: dict[str, Callable[[SchoolTables | Tables, ReportParameters], DataFrame]] = {
    "net_transfers": lambda t, p: ledger.net_transfers(t.transferred_points),
    "passed_tasks_xp": lambda t, p: reports.passed_tasks_xp(t.xp, t.checks, t.peers),
    "stayed_all_day": lambda t, p: attendance.stayed_all_day(t.time_tracking, p.day),
    "points_change": lambda t, p: ledger.points_change(t.transferred_points),
    "points_change_from_net": lambda t, p: ledger.points_change_from_net(t.transferred_points, _known(t, "transfers")),
    "top_task_per_day": lambda t, p: reports.top_task_per_day(t.checks),
    "block_finishers": lambda t, p: reports.block_finishers(t.checks, t.tasks, t.p2p, t.verter, p.block, _known(t, "outcomes")),
    "recommended_reviewer": lambda t, p: social.recommended_reviewer(t.friends, t.recommendations),
    "block_participation": lambda t, p: reports.block_participation(t.peers, t.checks, p.block1, p.block2),
    "birthday_checks": lambda t, p: reports.birthday_checks(t.peers, t.checks, t.p2p, t.verter, _known(t, "outcomes")),
    "passed_two_not_third": lambda t, p: reports.passed_two_not_third(t.xp, t.checks, p.task1, p.task2, p.task3),
    "prerequisite_depth": lambda t, p: curriculum.prerequisite_depth(t.tasks),
    "lucky_days": lambda t, p: reports.lucky_days(t.checks, t.p2p, t.verter, t.xp, t.tasks, p.lucky_n, outcomes=_known(t, "outcomes")),
    "top_xp_peer": lambda t, p: reports.top_xp_peer(t.xp, t.checks),
    "early_arrivers": lambda t, p: attendance.early_arrivers(t.time_tracking, p.early_time, p.early_m),
    "frequent_leavers": lambda t, p: attendance.frequent_leavers(t.time_tracking, p.leave_n, p.leave_m, p.as_of),
    "early_entry_share": lambda t, p: attendance.early_entry_share(t.time_tracking, t.peers),
}


def publish_tables(tables: SchoolTables | Tables, store: VersionedStore, version: int, params: ReportParameters) -> None:
    """Store every report on ``tables`` as ``version`` of a table named after it.

    Outcomes of checks and net transfers, which several reports need, are computed once.
    """
    shared = {"outcomes": cut_lineage(check_outcomes(tables.checks, tables.p2p, tables.verter), "zstd"),
              "transfers": cut_lineage(ledger.net_transfers(tables.transferred_points), "zstd")}
    known = Tables(**{name: getattr(tables, name) for name in TABLES}, **shared)
    store.write_all({name: report(known, params) for name, report in REPORTS.items()}, version)
    release(*shared.values())


def publish_reports(spark: SparkSession, root: str, store: VersionedStore, version: int,
                    params: ReportParameters | None = None) -> DataFrame:
    """Store every report as ``version`` of a table named after it.

    Returns ``(report_name, rows)``, counted from the stored results.
    """
    publish_tables(SchoolTables(spark, root), store, version, params or ReportParameters())
    return store.row_counts(version, list(REPORTS)).withColumnRenamed("table", "report_name")


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """``publish_reports`` with default parameters into a fresh run folder."""
    store = VersionedStore(spark, run_folder(spark, "publish_reports"))
    return publish_reports(spark, root, store, 1)
