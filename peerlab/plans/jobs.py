"""One job per report, relation and check, each taking ``(spark, root)``.

``root`` is a folder holding the ten tables as ``<name>.parquet``. Jobs that
store nothing only build lazy plans: Catalyst sees the whole query and prunes columns
and filters down to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release
from peerlab.operators import (attendance, concurrency, curriculum, ledger, outcomes, progress, repair, reports,
                               social, validation, writes)
from peerlab.plans.workspace import run_folder
from peerlab.sources.store import VersionedStore
from peerlab.sources.tables import SchoolTables


def _t(spark: SparkSession, root: str) -> SchoolTables:
    return SchoolTables(spark, root)


# Derived relations
def check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return outcomes.check_outcomes(t.checks, t.p2p, t.verter)


def task_blocks(spark: SparkSession, root: str) -> DataFrame:
    return outcomes.task_blocks(_t(spark, root).tasks)


def campus_exits(spark: SparkSession, root: str) -> DataFrame:
    return attendance.campus_exits(_t(spark, root).time_tracking)


def friend_edges(spark: SparkSession, root: str) -> DataFrame:
    return social.friend_edges(_t(spark, root).friends)


# Validation
def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.null_violations(_t(spark, root).all())


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.key_violations(_t(spark, root).all())


def reference_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.reference_violations(_t(spark, root).all())


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.domain_violations(_t(spark, root).all())


def review_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.review_violations(t.checks, t.p2p, t.verter)


def attendance_violations(spark: SparkSession, root: str) -> DataFrame:
    return validation.attendance_violations(_t(spark, root).time_tracking)


def prerequisite_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return validation.prerequisite_violations(t.checks, t.tasks, t.p2p, t.verter)


def quarantine_bad_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each table's clean and quarantined rows to ``target`` (default: a new run
    folder) and return the per-table counts, read back from what was written."""
    tables = _t(spark, root).all()
    flagged = cut_lineage(validation.flagged_keys(tables))
    parts = {}
    for name, rows in validation.mark_bad_rows(tables, flagged).items():
        columns = tables[name].columns
        parts[f"clean_{name}"] = rows.where("reasons IS NULL").select(*columns)
        parts[f"quarantine_{name}"] = (rows.where("reasons IS NOT NULL")
                                       .select(F.lit(name).alias("table_name"), "row_key", "reasons", *columns))
    store = VersionedStore(spark, target or run_folder(spark, "quarantine_bad_rows"))
    store.write_all(parts, 1)
    release(flagged)
    part = F.split("table", "_", 2)
    return (store.row_counts(1, list(parts)).groupBy(part[1].alias("table_name"))
            .agg(F.sum(F.when(part[0] == "clean", F.col("rows")).otherwise(0)).alias("rows_kept"),
                 F.sum(F.when(part[0] == "quarantine", F.col("rows")).otherwise(0)).alias("rows_quarantined")))


def dedupe_event_feeds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write deduplicated ``p2p`` and ``time_tracking`` to ``target`` and return the counts."""
    t = _t(spark, root)
    summary, clean = validation.dedupe_event_feeds(t.p2p, t.time_tracking)
    store = VersionedStore(spark, target or run_folder(spark, "dedupe_event_feeds"))
    for name, df in clean.items():
        store.write(name, df, 1)
    return summary


# Ledger
def net_transfers(spark: SparkSession, root: str) -> DataFrame:
    return ledger.net_transfers(_t(spark, root).transferred_points)


def points_change(spark: SparkSession, root: str) -> DataFrame:
    return ledger.points_change(_t(spark, root).transferred_points)


def points_change_from_net(spark: SparkSession, root: str) -> DataFrame:
    return ledger.points_change_from_net(_t(spark, root).transferred_points)


def rebuild_ledger(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the rebuilt ledger as a new version of ``transferred_points`` under ``target``
    (default: a new run folder) and return it as stored."""
    t = _t(spark, root)
    store = VersionedStore(spark, target or run_folder(spark, "rebuild_ledger"))
    version = (store.latest_version("transferred_points") or 0) + 1
    store.write("transferred_points", ledger.as_stored(ledger.rebuild_ledger(t.p2p, t.checks)), version)
    return store.latest("transferred_points").select("checking_peer", "checked_peer",
                                                     F.col("points_amount").cast("long").alias("points_amount"))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.ledger_reconciliation(t.transferred_points, t.p2p, t.checks)


def mutual_review_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ledger.mutual_review_pairs(t.p2p, t.checks)


# Reports
def passed_tasks_xp(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.passed_tasks_xp(t.xp, t.checks, t.peers)


def stayed_all_day(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    return attendance.stayed_all_day(_t(spark, root).time_tracking, day)


def stayed_all_day_as_coded(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    return attendance.stayed_all_day_as_coded(_t(spark, root).time_tracking, day)


def top_task_per_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_task_per_day(_t(spark, root).checks)


def block_finishers(spark: SparkSession, root: str, block: str = "C") -> DataFrame:
    t = _t(spark, root)
    return reports.block_finishers(t.checks, t.tasks, t.p2p, t.verter, block)


def block_finishers_as_coded(spark: SparkSession, root: str, block: str = "C") -> DataFrame:
    t = _t(spark, root)
    return reports.block_finishers_as_coded(t.checks, t.tasks, t.p2p, t.verter, block)


def recommended_reviewer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return social.recommended_reviewer(t.friends, t.recommendations)


def recommended_reviewer_as_coded(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return social.recommended_reviewer_as_coded(t.friends, t.recommendations)


def block_participation(spark: SparkSession, root: str, block1: str = "C", block2: str = "SQL") -> DataFrame:
    t = _t(spark, root)
    return reports.block_participation(t.peers, t.checks, block1, block2)


def block_participation_as_coded(spark: SparkSession, root: str, block1: str = "C",
                                 block2: str = "SQL") -> DataFrame:
    t = _t(spark, root)
    return reports.block_participation_as_coded(t.peers, t.checks, block1, block2)


def birthday_checks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.birthday_checks(t.peers, t.checks, t.p2p, t.verter)


def birthday_checks_as_coded(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.birthday_checks_as_coded(t.peers, t.checks, t.p2p)


def passed_two_not_third(spark: SparkSession, root: str, task1: str = "C2_text_filters",
                         task2: str = "C3_string_lib+", task3: str = "DO1_linux_box") -> DataFrame:
    t = _t(spark, root)
    return reports.passed_two_not_third(t.xp, t.checks, task1, task2, task3)


def prerequisite_depth(spark: SparkSession, root: str) -> DataFrame:
    return curriculum.prerequisite_depth(_t(spark, root).tasks)


def lucky_days(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    t = _t(spark, root)
    return reports.lucky_days(t.checks, t.p2p, t.verter, t.xp, t.tasks, n)


def lucky_days_as_coded(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    t = _t(spark, root)
    return reports.lucky_days_as_coded(t.checks, t.p2p, t.xp, t.tasks, n)


def top_xp_peer(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.top_xp_peer(t.xp, t.checks)


def early_arrivers(spark: SparkSession, root: str, t: str = "09:00:00", m: int = 3) -> DataFrame:
    return attendance.early_arrivers(_t(spark, root).time_tracking, t, m)


def early_arrivers_as_coded(spark: SparkSession, root: str, t: str = "09:00:00", m: int = 3) -> DataFrame:
    return attendance.early_arrivers_as_coded(_t(spark, root).time_tracking, t, m)


def frequent_leavers(spark: SparkSession, root: str, n: int = 30, m: int = 2,
                     as_of: str = "2024-12-28") -> DataFrame:
    return attendance.frequent_leavers(_t(spark, root).time_tracking, n, m, as_of)


def frequent_leavers_as_coded(spark: SparkSession, root: str, n: int = 30, m: int = 2,
                              as_of: str = "2024-12-28") -> DataFrame:
    return attendance.frequent_leavers_as_coded(_t(spark, root).time_tracking, n, m, as_of)


def early_entry_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return attendance.early_entry_share(t.time_tracking, t.peers)


def early_entry_share_as_coded(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return attendance.early_entry_share_as_coded(t.time_tracking, t.peers)


# Progress and attendance analytics
def peer_progress(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.peer_progress(t.peers, t.checks, t.p2p, t.verter, t.xp, t.transferred_points)


def task_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.task_pass_rates(t.tasks, t.checks, t.p2p, t.verter)


def attempts_to_first_pass(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.attempts_to_first_pass(t.checks, t.p2p, t.verter)


def review_durations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.review_durations(t.p2p, t.verter)


def open_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.open_reviews(t.checks, t.p2p)


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    return progress.reviewer_workload(_t(spark, root).p2p)


def xp_leaderboard(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    t = _t(spark, root)
    return progress.xp_leaderboard(t.xp, t.checks, t.tasks, k)


def daily_campus_time(spark: SparkSession, root: str) -> DataFrame:
    return attendance.daily_campus_time(_t(spark, root).time_tracking)


def campus_occupancy_hourly(spark: SparkSession, root: str) -> DataFrame:
    return attendance.campus_occupancy_hourly(_t(spark, root).time_tracking)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return attendance.approx_daily_visitors(_t(spark, root).time_tracking)


def approx_away_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return attendance.approx_away_time_quantiles(_t(spark, root).time_tracking)


def late_door_rows(spark: SparkSession, root: str) -> DataFrame:
    return attendance.late_door_rows(_t(spark, root).time_tracking)


def next_available_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curriculum.next_available_tasks(t.peers, t.tasks, t.checks, t.p2p, t.verter)


def friend_circles(spark: SparkSession, root: str) -> DataFrame:
    return social.friend_circles(_t(spark, root).friends)


def task_ancestors(spark: SparkSession, root: str) -> DataFrame:
    return curriculum.task_ancestors(_t(spark, root).tasks)


def prerequisite_cycles(spark: SparkSession, root: str) -> DataFrame:
    return curriculum.prerequisite_cycles(_t(spark, root).tasks)


def recommendation_popularity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return social.recommendation_popularity(t.recommendations, t.friends)


# Writes over the stored tables
def _admitted(spark: SparkSession, root: str, target: str | None, strict: bool, as_coded: bool) -> DataFrame:
    t = _t(spark, root)
    store = VersionedStore(spark, target or run_folder(spark, "admit_xp"))
    decisions = cut_lineage(writes.admit_xp(t.xp, t.checks, t.p2p, t.verter, t.tasks, as_coded=as_coded))
    writes.commit_xp(store, (store.latest_version("xp") or 0) + 1, decisions, strict)
    return decisions


def admit_xp(spark: SparkSession, root: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Judge every award, append it to ``xp`` or ``xp_rejects`` under ``target`` (default: a new
    run folder) and return the decisions. With ``strict``, a refused award fails the whole job."""
    return _admitted(spark, root, target, strict, as_coded=False)


def admit_xp_as_coded(spark: SparkSession, root: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """As :func:`admit_xp`, refusing only awards for failed checks."""
    return _admitted(spark, root, target, strict, as_coded=True)


# Records of single checks and peers
def xp_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.xp_reconciliation(t.checks, t.p2p, t.verter, t.xp)


def peer_transcripts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.peer_transcripts(t.peers, t.checks, t.p2p, t.verter, t.xp)


# Habits and balance
def peer_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.activity_streaks(t.checks, t.p2p, t.verter)


def monthly_xp(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return progress.monthly_xp(t.xp, t.checks)


def reviewer_balance(spark: SparkSession, root: str, first_day: str = "2024-01-01",
                     last_day: str = "2024-12-31") -> DataFrame:
    t = _t(spark, root)
    return ledger.reviewer_balance(t.p2p, t.checks, first_day, last_day)


def peer_retention(spark: SparkSession, root: str) -> DataFrame:
    return progress.peer_retention(_t(spark, root).checks)


def curriculum_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return curriculum.curriculum_funnel(t.tasks, t.checks, t.p2p, t.verter)


def overlapping_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return concurrency.overlapping_reviews(t.p2p, t.checks)


def repair_references(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the tables with misspelt peer and task names mended under ``target`` (default: a new
    run folder), all together, and return one row per mended value."""
    tables = _t(spark, root).all()
    mended, report = repair.repair(tables, cut_lineage(repair.corrections(tables)))
    store = VersionedStore(spark, target or run_folder(spark, "repair_references"))
    store.write_all(mended, max(store.latest_version(name) or 0 for name in mended) + 1)
    return report
