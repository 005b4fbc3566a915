"""Refreshed reports against reports computed from all rows."""

import datetime as dt
from collections import Counter

from peerlab import schemas as S
from peerlab.operators import reports
from peerlab.plans.publish import REPORTS, ReportParameters, publish_tables
from peerlab.plans.refresh import Tables, refresh_reports
from peerlab.sources.store import VersionedStore
from peerlab.sources.tables import SchoolTables


def contents(store):
    return {name: Counter(map(tuple, store.latest(name).collect())) for name in REPORTS}


def test_refreshed_reports_equal_those_of_all_rows(spark, data_dir, scratch):
    tables = SchoolTables(spark, f"{data_dir}/odd").all()
    dealt = {name: rows.selectExpr("*", "xxhash64(*) % 10 = 0 AS late") for name, rows in tables.items() if name not in ("peers", "tasks")}
    old = tables | {name: rows.where("NOT late").drop("late") for name, rows in dealt.items()}
    late = {name: rows.where("late").drop("late") for name, rows in dealt.items()}
    store, whole = VersionedStore(spark, f"{scratch}/store"), VersionedStore(spark, f"{scratch}/whole")
    publish_tables(Tables(**old), store, 1, ReportParameters())
    publish_tables(Tables(**tables), whole, 1, ReportParameters())
    before, want = contents(store), contents(whole)
    changes = refresh_reports(old, late, store, 2).collect()
    assert contents(store) == want
    assert {tuple(r) for r in changes} == {
        (name, want[name].total(), (want[name] - before[name]).total(), (before[name] - want[name]).total()) for name in REPORTS}
    again = refresh_reports(tables, {}, store, 3).collect()
    assert {tuple(r) for r in again} == {(name, want[name].total(), 0, 0) for name in REPORTS}


def test_reports_share_outcomes_and_transfers(spark, scratch, monkeypatch):
    def computed_again(*tables):
        raise AssertionError("a report computes what is known already")

    monkeypatch.setattr(reports, "check_outcomes", computed_again)
    ledger_rows = [(1, "ann", "bob", 2), (2, "bob", "ann", 1)]
    tables = {name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()}
    tables |= {"peers": spark.createDataFrame([("ann", dt.date(2000, 3, 1)), ("bob", None)], S.PEERS),
               "tasks": spark.createDataFrame([("C1", None, 100)], S.TASKS),
               "checks": spark.createDataFrame([(1, "ann", "C1", dt.date(2024, 3, 1))], S.CHECKS),
               "p2p": spark.createDataFrame([(1, 1, "bob", "Start", "10:00:00"), (2, 1, "bob", "Success", "10:30:00")], S.P2P),
               "transferred_points": spark.createDataFrame(ledger_rows, S.TRANSFERRED_POINTS)}
    store = VersionedStore(spark, scratch)
    publish_tables(Tables(**tables), store, 1, ReportParameters())
    late = {"p2p": spark.createDataFrame([(3, 1, "bob", "Failure", "11:00:00")], S.P2P)}
    found = contents(store)
    refresh_reports(tables, late, store, 2)
    assert contents(store)["birthday_checks"] == {(0, 50): 1} and not contents(store)["block_finishers"]
    assert found["block_finishers"] == {("ann", dt.date(2024, 3, 1)): 1} and found["birthday_checks"] == {(50, 0): 1}
    assert found["points_change_from_net"] == {("ann", 1): 1, ("bob", -1): 1}


def test_results_that_new_rows_cannot_change_stay_as_stored(spark, scratch):
    tables = {name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()}
    tables["transferred_points"] = spark.createDataFrame([(1, "ann", "bob", 2), (2, "cat", "dan", 1)], S.TRANSFERRED_POINTS)
    store = VersionedStore(spark, scratch)
    publish_tables(Tables(**tables), store, 1, ReportParameters())
    new = {"transferred_points": spark.createDataFrame([(3, "bob", "ann", 1)], S.TRANSFERRED_POINTS),
           "time_tracking": spark.createDataFrame([(1, "ann", dt.date(2020, 1, 1), "10:00:00", 2)], S.TIME_TRACKING)}
    changes = {r.report_name: tuple(r)[1:] for r in refresh_reports(tables, new, store, 2).collect()}
    assert changes["points_change"] == (4, 2, 2) and changes["net_transfers"] == (3, 2, 1)
    assert {r.report_name: tuple(r)[1:] for r in refresh_reports(tables, new, store, 2).collect()} == changes  # replayed
    assert {name for name in REPORTS if store.latest_version(name) == 2} == {
        "net_transfers", "points_change", "points_change_from_net", "early_entry_share"}
