"""The versioned store, all-or-nothing loads, strict writes and streams over table folders, on small rows made here."""

import datetime as dt

import pytest
from peerlab.operators import ledger, progress, writes
from peerlab.plans import jobs, stream_jobs
from peerlab.schemas import SCHEMAS, TABLES
from peerlab.sources import csv_io
from peerlab.sources.store import VersionedStore

DAY = dt.date(2024, 3, 1)


def school(spark, **changed):
    """A small data set that breaks no rule; names and results are invented."""
    content = {
        "peers": [("ann", dt.date(2000, 1, 1)), ("bob", dt.date(1999, 5, 5))],
        "tasks": [("C1", None, 100)],
        "checks": [(1, "ann", "C1", DAY), (2, "bob", "C1", DAY)],
        "p2p": [(1, 1, "bob", "Start", "10:00:00"), (2, 1, "bob", "Success", "10:30:00"),
                (3, 2, "ann", "Start", "11:00:00"), (4, 2, "ann", "Failure", "11:10:00")],
        "verter": [], "xp": [(1, 1, 90)], "friends": [(1, "ann", "bob")], "recommendations": [(1, "ann", "bob")],
        "transferred_points": [(1, "bob", "ann", 1), (2, "ann", "bob", 1)],
        "time_tracking": [(1, "ann", DAY, "09:00:00", 1), (2, "ann", DAY, "18:00:00", 2)],
    } | changed
    return {name: spark.createDataFrame(content[name], SCHEMAS[name]) for name in TABLES}


def save(tables, folder, parts=1):
    for name, df in tables.items():
        df.repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_empty_versions_replace_and_are_read(spark, scratch):
    store = VersionedStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], "n int, s string")
    store.write("t", rows, 1)
    store.write("t", rows, 2)
    store.write("t", rows.limit(0), 2)
    assert store.latest_version("t") == 2 and store.latest("t").count() == 0 and store.latest("t").schema == rows.schema
    assert store.log("t").count() == 1 and store.latest_before("t", 2) == 1 and not store.exists("u")
    with pytest.raises(FileNotFoundError):
        store.latest("u")


def test_clean_data_loads_and_a_bad_row_loads_nothing(spark, scratch):
    tables, store = school(spark), VersionedStore(spark, f"{scratch}/store")
    csv_io.export_dataset(tables, f"{scratch}/text")
    loaded = csv_io.load_dataset(spark, f"{scratch}/text", store, 1, file_name="{table}", line_breaks=False)
    assert {r.table_name: (r.rows_loaded, r.violating_rows) for r in loaded.collect()} == {
        name: (df.count(), 0) for name, df in tables.items()}
    bad = f"{scratch}/text/{TABLES[-1]}"
    with open(f"{bad}/more.csv", "w") as file:
        file.write(",".join(SCHEMAS[TABLES[-1]].names) + "\nnot a number" + "," * (len(SCHEMAS[TABLES[-1]]) - 1) + "\n")
    with pytest.raises(Exception):
        csv_io.load_dataset(spark, f"{scratch}/text", store, 2, file_name="{table}")
    assert all(store.latest_version(name) == 1 for name in TABLES)


def test_bad_rows_are_set_apart_with_their_reasons(spark, scratch):
    tables = school(
        spark, checks=[(1, "ann", "C1", DAY), (1, "ann", "C1", DAY), (2, "bob", "C1", DAY), (3, "Bob", "C1", DAY), (4, "bob", "C1", None),
                       (5, "ann", "C1", DAY), (5, "bob", "C1", DAY)],
        time_tracking=[(1, "ann", DAY, "09:00:00", 1), (2, "ann", DAY, None, 3), (None, "ann", DAY, "18:00:00", 2)])
    counts = {r.table_name: (r.rows_kept, r.rows_quarantined)
              for r in jobs.quarantine_bad_rows(spark, save(tables, f"{scratch}/in"), f"{scratch}/out").collect()}
    assert counts == {name: (df.count(), 0) for name, df in tables.items()} | {"checks": (2, 4), "time_tracking": (1, 2)}
    store = VersionedStore(spark, f"{scratch}/out")
    assert sorted(r.id for r in store.latest("clean_checks").collect()) == [1, 2]
    assert store.latest("clean_checks").columns == SCHEMAS["checks"].names
    assert {(r.row_key, *r.reasons) for r in store.latest("quarantine_checks").collect()} == {
        ("3", "missing_reference"), ("4", "null_value"), ("5", "duplicate_key")}
    assert {(r.row_key, *r.reasons) for r in store.latest("quarantine_time_tracking").collect()} == {
        ("2", "bad_value", "null_value"), (None, "null_value")}


def test_admitted_xp_is_stored_and_strict_stores_nothing(spark, scratch):
    root = save(school(spark, xp=[(1, 1, 90), (2, 2, 50)]), f"{scratch}/in")
    got = jobs.admit_xp(spark, root, f"{scratch}/out")
    assert {(r.id, r.accepted, r.reason) for r in got.collect()} == {(1, True, None), (2, False, "not_successful")}
    store = VersionedStore(spark, f"{scratch}/out")
    assert store.log("xp").count() == 1 and store.log("xp_rejects").count() == 1
    with pytest.raises(writes.RejectedCommands):
        jobs.admit_xp(spark, root, f"{scratch}/strict", strict=True)
    assert not VersionedStore(spark, f"{scratch}/strict").exists("xp")


def test_rebuilt_ledger_is_current_and_usable(spark, scratch):
    root, store = save(school(spark), f"{scratch}/in"), VersionedStore(spark, f"{scratch}/out")
    store.write("transferred_points", school(spark)["transferred_points"].limit(0), 5)
    assert jobs.rebuild_ledger(spark, root, f"{scratch}/out").count() == 2
    current = store.latest("transferred_points", SCHEMAS["transferred_points"])
    assert current.select("id").distinct().count() == 2 and ledger.net_transfers(current).count() > 0


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_in_folders(spark, scratch, parts):
    root = save(school(spark), f"{scratch}/in", parts)
    assert {(r.check_id, r.outcome) for r in stream_jobs.stream_check_outcomes(spark, root).collect()} == {
        (1, "Success"), (2, "Failure")}
    assert [(r.id, r.accepted) for r in stream_jobs.stream_admit_xp(spark, root).collect()] == [(1, True)]


def test_streaks_months_and_balance(spark):
    days = [DAY - dt.timedelta(1), DAY, DAY, DAY + dt.timedelta(2)]  # 29 February to 3 March
    checks = [(i, "ann", "C1", d) for i, d in enumerate(days)] + [(9, "bob", "C1", None), (10, "bob", "C1", DAY)]
    p2p = [(2 * c[0] + k, c[0], "bob", s, "10:00:00") for c in checks for k, s in enumerate(("Start", "Success" if c[0] != 10 else "Failure"))]
    t = school(spark, checks=checks, p2p=p2p, xp=[(1, 0, 5), (2, 1, 7), (3, 1, 7), (4, 9, 3), (5, 2, None), (6, 77, 1)])
    assert [tuple(r) for r in progress.activity_streaks(t["checks"], t["p2p"], t["verter"]).collect()] == [("ann", 2)]
    assert sorted(tuple(r) for r in progress.monthly_xp(t["xp"], t["checks"]).collect()) == [("ann", "2024-02", 5), ("ann", "2024-03", 14)]
    got = ledger.reviewer_balance(t["p2p"], t["checks"], "2024-03-01", "2024-03-31")
    assert sorted(tuple(r) for r in got.collect()) == [("ann", 0, 3, -3), ("bob", 4, 1, 3)]
