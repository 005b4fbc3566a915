"""Bring published reports up to date with new rows, computing anew only the groups that these can change.

A report is a set of groups: a peer's rows, a day's, a pair's. New rows name the groups
they can change, through the checks they belong to if need be. Only those groups are
computed again, from the rows that count for them, and take the place of the stored ones.
Reports that condense a whole table into a few numbers are computed again as a whole if
one of their tables has new rows. All other results stay as they are stored.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release
from peerlab.operators.outcomes import check_outcomes
from peerlab.operators.social import friend_edges
from peerlab.plans.publish import REPORTS, ReportParameters, Tables
from peerlab.schemas import SCHEMAS, TABLES
from peerlab.sources.store import WRITERS, VersionedStore

#: Tables of checks and of what belongs to them.
OF_CHECKS = ("checks", "p2p", "verter", "xp")


def _matching(rows: DataFrame, groups: DataFrame, *keys: Column, how: str = "left_semi") -> DataFrame:
    """``rows`` whose keys equal the columns of one of the ``groups``, nulls equal; ``left_anti`` gives the others."""
    named = groups.toDF(*(f"_group_{i}" for i in range(len(keys))))
    return rows.join(named, reduce(Column.__and__, (k.eqNullSafe(F.col(f"_group_{i}")) for i, k in enumerate(keys))), how)


def _with(tables: Tables, **changed: DataFrame) -> Tables:
    return Tables(**(vars(tables) | changed))


def _touched_checks(new: Tables, now: Tables) -> DataFrame:
    """Peer and date of each check that is new or has new rows, with a column per table that says whether they are in it."""
    ids = reduce(DataFrame.union, [getattr(new, name).select(F.col("id" if name == "checks" else "check_id").alias("id"),
                                                            *(F.lit(name == other).alias(other) for other in OF_CHECKS)) for name in OF_CHECKS])
    marks = ids.groupBy("id").agg(*(F.bool_or(name).alias(name) for name in OF_CHECKS))
    return now.checks.select("id", "peer", "date").join(marks, "id").drop("id")


def _changed_checks(new: Tables, *events: str) -> DataFrame:
    """Checks that are new or have new rows in the tables of ``events``."""
    return new.touched.where(reduce(Column.__or__, map(F.col, ("checks", *events))))


def _checks_of(now: Tables, groups: DataFrame, key: str) -> Tables:
    """Checks of the given groups; rows of other checks then find no partner."""
    return _with(now, checks=_matching(now.checks, groups, F.col(key)))


def _outcomes_of(now: Tables, groups: DataFrame, key: str) -> Tables:
    """Checks of the given groups with their outcomes, if these are known, else with the rows that decide them."""
    known = getattr(now, "outcomes", None)
    return _with(now, outcomes=_matching(known, groups, F.col(key))) if known else _only_checks(now, groups, key)


def _only_checks(now: Tables, groups: DataFrame, key: str) -> Tables:
    """Checks of the given groups, with their reviews, autotests and awards."""
    checks = _matching(now.checks, groups, F.col(key))
    ids = checks.select(F.col("id").alias("check_id")).distinct()
    return _with(now, checks=checks, **{name: getattr(now, name).join(ids, "check_id", "left_semi").select(*SCHEMAS[name].names)
                                        for name in ("p2p", "verter", "xp")})


def _peers_in(rows: DataFrame, *columns: str) -> DataFrame:
    return reduce(DataFrame.union, [rows.select(F.col(c).alias("peer")) for c in columns])


def _ledger_of(ledger: DataFrame, peers: DataFrame) -> DataFrame:
    """Ledger rows that name one of the peers on either side, each once."""
    giving = _matching(ledger, peers, F.col("checked_peer"))
    taking = _matching(_matching(ledger, peers, F.col("checked_peer"), how="left_anti"), peers, F.col("checking_peer"))
    return giving.unionByName(taking)


def _pair(first: str, second: str) -> tuple[Column, Column]:
    return F.least(first, second), F.greatest(first, second)


def _friends_reached(new: Tables, now: Tables, p: ReportParameters) -> DataFrame:
    """Peers with a new friend, or with a friend who has made a new recommendation."""
    advised = friend_edges(now.friends).join(new.recommendations.select(F.col("peer").alias("friend")).distinct(), "friend", "left_semi")
    return _peers_in(new.friends, "peer_1", "peer_2").union(advised.select("peer"))


def _door_rows_of(now: Tables, peers: DataFrame) -> Tables:
    return _with(now, time_tracking=_matching(now.time_tracking, peers, F.col("peer")))


@dataclass(frozen=True)
class Groups:
    """How a report falls into groups.

    ``keys`` give the group of a report's row. ``changed`` finds the groups that new rows can
    change, and ``needed`` the rows that count for them. New rows in the tables of ``shared``
    can change any group.
    """
    keys: tuple[Column | str, ...]
    changed: Callable[[Tables, Tables, ReportParameters], DataFrame]
    needed: Callable[[Tables, DataFrame], Tables]
    shared: tuple[str, ...] = ()


def _rules() -> dict[str, Groups | tuple[str, ...]]:
    """Groups of each report, or the tables it reads if it has none."""
    by_ledger = Groups(("peer",), lambda new, now, p: new.traders, lambda now, peers: _with(now, transferred_points=now.traded))
    return {
        "net_transfers": Groups(
            _pair("peer1", "peer2"), lambda new, now, p: new.transferred_points.select(*_pair("checking_peer", "checked_peer")),
            lambda now, pairs: _with(now, transferred_points=_matching(now.transferred_points, pairs, *_pair("checking_peer", "checked_peer")))),
        "passed_tasks_xp": Groups(("peer",), lambda new, now, p: _changed_checks(new, "xp").select("peer"),
                                  lambda now, peers: _checks_of(now, peers, "peer"), ("peers",)),
        "stayed_all_day": Groups(("peer",), lambda new, now, p: new.time_tracking.where(F.col("date") == F.lit(p.day).cast("date")).select("peer"),
                                 _door_rows_of),
        "points_change": by_ledger,
        "points_change_from_net": by_ledger,
        "top_task_per_day": Groups(("day",), lambda new, now, p: new.checks.select("date"),
                                   lambda now, days: _with(now, checks=_matching(now.checks, days, F.col("date")))),
        "block_finishers": Groups(("peer",), lambda new, now, p: _changed_checks(new, "p2p", "verter").select("peer"),
                                  lambda now, peers: _outcomes_of(now, peers, "peer"), ("tasks",)),
        "recommended_reviewer": Groups(("peer",), _friends_reached, lambda now, peers: _with(
            now, friends=_matching(friend_edges(now.friends), peers, F.col("peer")).select(F.col("peer").alias("peer_1"), F.col("friend").alias("peer_2")))),
        "block_participation": ("peers", "checks"),
        "birthday_checks": ("peers", "checks", "p2p", "verter"),
        "passed_two_not_third": Groups(("peer",), lambda new, now, p: _changed_checks(new, "xp").select("peer"),
                                       lambda now, peers: _checks_of(now, peers, "peer")),
        "prerequisite_depth": ("tasks",),
        "lucky_days": Groups(("day",), lambda new, now, p: _changed_checks(new, "p2p", "verter", "xp").select("date"),
                             lambda now, days: _outcomes_of(now, days, "date"), ("tasks",)),
        "top_xp_peer": ("checks", "xp"),
        "early_arrivers": Groups(("peer",), lambda new, now, p: new.time_tracking.where(F.col("time") < p.early_time).select("peer"), _door_rows_of),
        "frequent_leavers": Groups(
            ("peer",), lambda new, now, p: new.time_tracking.where(
                F.col("date").between(F.date_sub(F.lit(p.as_of).cast("date"), p.leave_n - 1), F.lit(p.as_of).cast("date"))).select("peer"),
            _door_rows_of),
        "early_entry_share": ("peers", "time_tracking"),
    }


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of which one side holds more copies, with the number of copies added (or, below zero, removed)."""
    both = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1)))
    return both.groupBy(*after.columns).agg(F.sum("copies").alias("copies")).where("copies != 0")


def refresh_reports(stored: dict[str, DataFrame], arrived: dict[str, DataFrame], store: VersionedStore, version: int,
                    params: ReportParameters | None = None) -> DataFrame:
    """Refresh the reports in ``store``, published from ``stored`` with the same parameters, after rows have ``arrived``.

    Both hold tables by name; tables without new rows can be left out of ``arrived``. A report that the new rows can change gets
    ``version``, together with the table ``<report>_changes``: its added and removed rows, with ``copies`` above or below zero.
    Returns ``(report_name, rows, rows_added, rows_removed)`` for every report.
    """
    params = params or ReportParameters()
    new = Tables(**{name: arrived.get(name, stored[name].limit(0)) for name in TABLES})
    now = Tables(**{name: stored[name].unionByName(arrived[name]) if name in arrived else stored[name] for name in TABLES})
    filled = {name for name, rows in arrived.items() if not rows.isEmpty()}
    versions = {name: store.latest_before(name, version) for name in REPORTS}  # a replay starts from the same results
    made = []

    def once(rows: DataFrame, *sources: str) -> DataFrame:
        """``rows``, stored for all reports that need them if one of their ``sources`` has new rows."""
        if filled.intersection(sources):
            rows = cut_lineage(rows, "zstd")
            made.append(rows)
        return rows

    new.touched = once(_touched_checks(new, now), *OF_CHECKS)
    new.traders = once(_peers_in(new.transferred_points, "checking_peer", "checked_peer").distinct(), "transferred_points")
    now.traded = once(_ledger_of(now.transferred_points, new.traders), "transferred_points")
    if filled.intersection(("checks", "p2p", "verter")):  # the report on birthdays then needs the outcomes of all checks
        now.outcomes = once(check_outcomes(now.checks, now.p2p, now.verter), "checks", "p2p", "verter")

    def renewed(item: tuple[str, Groups | tuple[str, ...]]) -> dict[str, DataFrame]:
        """The new result and its changes, or nothing if the stored result stands."""
        name, rule = item
        before = store.version(name, versions[name])
        if filled.intersection(rule.shared if isinstance(rule, Groups) else rule):
            after = cut_lineage(REPORTS[name](now, params))
            made.append(after)
            return {name: after, f"{name}_changes": _changes(before, after)}
        if not (filled and isinstance(rule, Groups)):
            return {}
        keys = [F.col(k) if isinstance(k, str) else k for k in rule.keys]
        groups = cut_lineage(rule.changed(new, now, params).distinct())
        made.append(groups)
        if groups.isEmpty():
            return {}
        after = cut_lineage(_matching(REPORTS[name](rule.needed(now, groups), params), groups, *keys))
        made.append(after)
        return {name: _matching(before, groups, *keys, how="left_anti").unionByName(after),
                f"{name}_changes": _changes(_matching(before, groups, *keys), after)}

    with ThreadPoolExecutor(WRITERS) as pool:
        results = reduce(dict.__or__, pool.map(inheritable_thread_target(store.spark)(renewed), _rules().items()))
    if results:
        store.write_all(results, version)
    release(*made)
    return _summary(store, {name: version if name in results else v for name, v in versions.items()}, version)


def _summary(store: VersionedStore, versions: dict[str, int], version: int) -> DataFrame:
    """Rows of each report, and how many were added and removed by ``version``."""
    counts = [store.row_counts(v, [name for name in versions if versions[name] == v]) for v in sorted(set(versions.values()))]
    none = F.lit(0).cast("long")
    parts = [part.select(F.col("table").alias("report_name"), "rows", none.alias("rows_added"), none.alias("rows_removed")) for part in counts]
    for name in (name for name, v in versions.items() if v == version):
        copies = F.col("copies")
        parts.append(store.version(f"{name}_changes", version).select(
            F.lit(name).alias("report_name"), none.alias("rows"), F.greatest(copies, none).alias("rows_added"),
            F.greatest(-copies, none).alias("rows_removed")))
    sums = (F.sum(c).alias(c) for c in ("rows", "rows_added", "rows_removed"))
    return reduce(DataFrame.unionByName, parts).groupBy("report_name").agg(*sums)
