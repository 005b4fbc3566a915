"""Streams that judge by the current state, several writers of one store, and long runs; small rows made here."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

from peerlab import schemas as S
from peerlab.operators import outcomes, writes
from peerlab.plans import stream_jobs
from peerlab.sources.files import list_names
from peerlab.sources.store import LISTED_EVERY, VersionedStore
from peerlab.streaming import desk
from peerlab.streaming import standings as live
from peerlab.streaming.io import KeyedChangelog, table_stream
from tests.conftest import rows

DAY = dt.date(2024, 3, 1)


def test_writers_do_not_disturb_one_another(spark, scratch):
    store = VersionedStore(spark, scratch)

    def write(writer):
        for version in range(4):
            store.write(f"t{writer}", spark.range(version), version)

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(write, range(6)))
    assert all(store.log(f"t{w}").count() == 6 and len(store.versions(f"t{w}")) == 4 for w in range(6))


def test_long_runs_stay_readable_from_few_files(spark, scratch):
    """Keys change in every batch, and the last batch is replayed after earlier ones were merged."""
    store = VersionedStore(spark, scratch)
    log = KeyedChangelog(store, "t", ["k"], merge_every=5)
    for batch in [*range(LISTED_EVERY + 5), LISTED_EVERY + 4]:
        log.write_batch(spark.createDataFrame([(0, batch), (batch, batch)], "k long, v long"), batch)
    last = LISTED_EVERY + 4
    assert rows(log.current()) == sorted([(0, last), *((k, k) for k in range(1, last + 1))], key=repr)
    assert len(store.versions("t")) <= 6 and list_names(spark, f"{scratch}/_lists")


def test_standings_wait_for_what_they_depend_on(spark, scratch):
    """An award comes before its verdict, and its check last; every row arrives twice and the stream stops between batches."""
    tasks = spark.createDataFrame([("C1", None, 100)], S.TASKS)
    peers = spark.createDataFrame([("ann", None), ("bob", None)], S.PEERS)
    feeds = [{"xp": [(1, 1, 90), (2, 1, 101)], "p2p": [(1, 1, "bob", "Start", "10:00:00"), (9, 7, "bob", "Start", "10:00:00")]},
             {"checks": [(1, "ann", "C1", DAY)], "xp": [(1, 1, 90)]},
             {"p2p": [(2, 1, "bob", "Success", "10:30:00"), (1, 1, "bob", "Start", "10:00:00")]},
             {"verter": [(1, 1, "Failure", "11:00:00")], "checks": [(1, "ann", "C1", DAY)]}]
    expected = [[("ann", 0, 0, 0), ("bob", 0, 0, 0)], [("ann", 0, 0, -1), ("bob", 0, 0, 1)],
                [("ann", 1, 90, -1), ("bob", 0, 0, 1)], [("ann", 0, 0, -1), ("bob", 0, 0, 1)]]
    reasons = [{1: "unknown_check", 2: "unknown_check"}, {1: "not_successful", 2: "over_max"}, {1: None, 2: "over_max"},
               {1: "not_successful", 2: "over_max"}]
    store = VersionedStore(spark, f"{scratch}/out")
    names = ("checks", "p2p", "verter", "xp")
    for name in names:
        spark.createDataFrame([], S.SCHEMAS[name]).write.parquet(f"{scratch}/{name}/none")
    for i, feed in enumerate(feeds):
        for name, content in feed.items():
            spark.createDataFrame(content, S.SCHEMAS[name]).coalesce(1).write.parquet(f"{scratch}/{name}/{i}")
        live.start_standings(*(table_stream(spark, f"{scratch}/{name}/*", name) for name in names), tasks, store,
                             f"{scratch}/checkpoint").awaitTermination()
        assert rows(live.standings(store, peers)) == expected[i]
        judged = KeyedChangelog(store, "awards", ["id"]).current().collect()
        assert {r.id: r.reason for r in judged} == reasons[i]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_standings_match_reference_sql(spark, data_dir, data):
    con = duckdb.connect()
    for table in S.TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{data}/{table}.parquet')")
    sql = live.standings_sql(outcomes.CHECK_OUTCOMES_SQL, writes.admit_xp_sql(outcomes.CHECK_OUTCOMES_SQL))
    want = sorted(((p, int(t), int(x), int(c)) for p, t, x, c in con.execute(sql).fetchall()), key=repr)
    assert rows(stream_jobs.live_standings(spark, f"{data_dir}/{data}")) == want


def test_desk_judges_by_the_state_at_the_moment(spark, scratch):
    """The same commands cut into one, two and seven micro-batches, with a stop between them."""
    said = [("p2p", 1, "bob", "Start"), ("verter", 1, None, "Start"), ("p2p", 2, "bob", "Start"), ("p2p", 3, "cat", "Start"),
            ("p2p", 4, "bob", "Success"), ("verter", 2, None, "Start"), ("p2p", 5, "cat", "Success"), ("verter", 3, None, "Success"),
            ("p2p", 6, "bob", "Failure"), ("p2p", 7, "bob", "Start"), ("verter", 4, None, "Success")]
    expected = [("p2p", 1, True, None, 1), ("p2p", 2, False, "review_open", None), ("p2p", 3, True, None, 3), ("p2p", 4, True, None, 1),
                ("p2p", 5, True, None, 3), ("p2p", 6, False, "no_open_review", None), ("p2p", 7, True, None, 7),
                ("verter", 1, False, "no_p2p_success", None), ("verter", 2, True, None, 1), ("verter", 3, True, None, 3), ("verter", 4, True, None, 3)]
    commands = spark.createDataFrame([(i, kind, n, "ann", by, "C1", status, DAY, f"10:{i:02}:00") for i, (kind, n, by, status) in enumerate(said)],
                                     "seq long, kind string, id long, checked string, checker string, task string, status string, date date, time string")
    for cuts in ([11], [6, 11], [1, 2, 4, 5, 7, 9, 11]):
        home = f"{scratch}/{len(cuts)}"
        store = VersionedStore(spark, f"{home}/out")
        for lo, hi in zip([0, *cuts], cuts):
            commands.where(F.col("seq").between(lo, hi - 1)).coalesce(1).write.parquet(f"{home}/feed/{hi}")
            stream = spark.readStream.schema(commands.schema).parquet(f"{home}/feed/*")
            desk.start_review_desk(stream, store, f"{home}/checkpoint").awaitTermination()
        assert rows(desk.desk_decisions(store)) == sorted(expected, key=repr)
        assert rows(desk.desk_ledger(store)) == [("bob", "ann", 2), ("cat", "ann", 1)]
        assert rows(store.log("verter").select("id")) == [(1,), (2,), (3,)]
