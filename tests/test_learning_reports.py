"""Hand-built cases for retention, funnel, overlap and repair, and for hot keys spread over blocks."""

import datetime as dt

from pyspark.sql import functions as F

from peerlab import schemas as S
from peerlab.functions.ordering import running_sum
from peerlab.operators import attendance, concurrency, progress, repair
from tests.conftest import rows

D = dt.date


def test_cohorts_count_each_peer_once_a_month(spark):
    days = [("ann", D(2023, 12, 30)), ("ann", D(2024, 2, 1)), ("ann", D(2024, 2, 9)), ("bob", D(2023, 12, 1)), ("cat", D(2024, 2, 3)),
            ("dan", None)]
    checks = spark.createDataFrame([(i, p, "C1_a", d) for i, (p, d) in enumerate(days)], S.CHECKS)
    assert rows(progress.peer_retention(checks)) == [("2023-12", 0, 2, 1.0), ("2023-12", 2, 1, 0.5), ("2024-02", 0, 1, 1.0)]


def test_overlaps_exclude_reviews_that_only_touch(spark):
    spans = {1: ("10:00:00", "11:00:00"), 2: ("10:30:00", "12:00:00"), 3: ("11:00:00", "11:30:00"), 4: ("12:00:00", "13:00:00")}
    checks = spark.createDataFrame([(i, "ann", "C1_a", D(2024, 1, 1)) for i in spans], S.CHECKS)
    events = [(10 * i + k, i, "bob", state, time) for i, span in spans.items() for k, (state, time) in enumerate(zip(("Start", "Success"), span))]
    p2p = spark.createDataFrame(events + events[:1], S.P2P)
    got = {r.check_id: r.overlaps for r in concurrency.overlapping_reviews(p2p, checks).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_names_are_mended_only_when_one_parent_fits(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in S.SCHEMAS.items()}
    tables["peers"] = spark.createDataFrame([("Ann", None), ("bob", None), ("BOB", None)], S.PEERS)
    tables["friends"] = spark.createDataFrame([(1, " ann", "Ann"), (1, " ann", "Ann"), (2, "Bob", "ánn"), (3, None, "ANN ")], S.FRIENDS)
    mended, report = repair.repair(tables, repair.corrections(tables))
    assert rows(report) == [("friends", "peer_1", "1", " ann", "Ann"), ("friends", "peer_2", "3", "ANN ", "Ann")]
    assert rows(mended["friends"]) == [(1, "Ann", "Ann"), (1, "Ann", "Ann"), (2, "Bob", "ánn"), (3, None, "Ann")]
    again = tables | mended
    assert repair.repair(again, repair.corrections(again))[1].isEmpty()


def test_a_day_that_fills_the_log_is_followed_in_parts(spark):
    n = 3000
    passes = [(i, "desk", D(2024, 1, 1), f"{i * 28 // 3600:02}:{i * 28 // 60 % 60:02}:{i * 28 % 60:02}", 1 + i % 2) for i in range(n)]
    log = spark.createDataFrame(passes + [(n, "ann", D(2024, 1, 1), "09:00:00", 1)], S.TIME_TRACKING)
    followed = attendance.door_passes(log)
    got = {r.id: r.next_time for r in followed.collect()}
    assert got == {i: passes[i + 1][3] if i + 1 < n else None for i in range(n + 1)}
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # small partitions would be read together
    try:
        tasks = attendance.door_passes(log).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < n / 2


def test_sparse_and_clustered_numbers_give_few_even_blocks(spark):
    numbers = [i if i < 500 else i << 50 for i in range(1000)]
    df = spark.createDataFrame([(s, 1) for s in numbers], "seq long, v int")
    summed = running_sum(df, "seq", "v", "total", block_size=100)
    assert [r.total for r in summed.orderBy("seq").collect()] == list(range(1, 1001))


def test_transcripts_list_every_attempt_in_order(spark):
    peers = spark.createDataFrame([("ann", None), ("bob", None)], S.PEERS)
    checks = spark.createDataFrame([(1, "ann", "C1_a", None), (2, "ann", "C1_a", D(2024, 1, 2)), (3, "ann", None, D(2024, 1, 1)),
                                    (4, "zed", "C1_a", D(2024, 1, 1))], S.CHECKS)
    p2p = spark.createDataFrame([(1, 2, "cat", "Start", "10:00:00"), (2, 2, "cat", "Success", "10:10:00"), (3, 2, "Bob", "?", None)], S.P2P)
    xp = spark.createDataFrame([(1, 2, 50), (2, 2, 50), (3, 2, None), (4, 3, 7)], S.XP)
    got = {r.peer: [tuple(a) for a in r.attempts]
           for r in progress.peer_transcripts(peers, checks, p2p, spark.createDataFrame([], S.VERTER), xp).collect()}
    assert got == {"bob": [], "ann": [(3, None, D(2024, 1, 1), "Pending", [], 7),
                                      (2, "C1_a", D(2024, 1, 2), "Success", ["Bob", "cat"], 100),
                                      (1, "C1_a", None, "Pending", [], 0)]}


def test_unsettled_awards(spark):
    checks = spark.createDataFrame([(i, "ann", "C1_a", D(2024, 1, 1)) for i in range(1, 7)], S.CHECKS)
    p2p = spark.createDataFrame([(i, i, "bob", "Success" if i < 4 else "Failure", "10:00:00") for i in range(1, 6)], S.P2P)
    xp = spark.createDataFrame([(1, 1, 5), (2, 2, 5), (3, 2, 5), (4, 3, None), (5, 4, 9), (6, 99, 1)], S.XP)
    got = rows(progress.xp_reconciliation(checks, p2p, spark.createDataFrame([], S.VERTER), xp).select("check_id", "outcome", "awards", "xp"))
    assert got == [(2, "Success", 2, 10), (3, "Success", 0, 0), (4, "Failure", 1, 9)]
