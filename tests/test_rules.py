"""Hand-built cases for the rules behind outcomes, blocks, exits and reports."""

import datetime as dt

import pytest

from peerlab import schemas as S
from peerlab.operators import attendance, curriculum, ledger, outcomes, reports, social, writes
from tests.conftest import rows

D = dt.date


def df(spark, schema, data):
    return spark.createDataFrame(data, schema)


def test_outcome_combinations(spark):
    checks = df(spark, S.CHECKS, [(i, "ann", "C1_a", D(2024, 1, 1)) for i in range(1, 9)])
    p2p = df(spark, S.P2P, [
        (1, 1, "bob", "Start", "10:00:00"), (2, 1, "bob", "Success", "10:30:00"),   # pass, no autotest
        (3, 2, "bob", "Start", "10:00:00"), (4, 2, "bob", "Failure", "10:30:00"),   # review failed
        (5, 3, "bob", "Start", "10:00:00"),                                          # still open
        (6, 4, "bob", "Start", "10:00:00"), (7, 4, "bob", "Success", "10:30:00"),   # autotest failed
        (8, 5, "bob", "Start", "10:00:00"), (9, 5, "bob", "Success", "10:30:00"),   # autotest passed
        (10, 6, "bob", "Start", "10:00:00"), (11, 6, "bob", "Success", "10:30:00"),  # autotest started only
        (12, 7, "bob", "Success", "11:00:00"),                                       # verdict without Start
        (13, 8, "bob", "start", "09:00:00"),                                         # bad state only
        (14, 99, "bob", "Failure", "09:00:00"),                                      # unknown check
    ])
    verter = df(spark, S.VERTER, [
        (1, 4, "Start", "11:00:00"), (2, 4, "Failure", "11:01:00"),
        (3, 5, "Start", "11:00:00"), (4, 5, "Success", "11:01:00"),
        (5, 6, "Start", "11:00:00"),
    ])
    got = {r.check_id: (r.outcome, r.start_time) for r in outcomes.check_outcomes(checks, p2p, verter).collect()}
    assert got == {1: ("Success", "10:00:00"), 2: ("Failure", "10:00:00"), 3: ("Pending", "10:00:00"),
                   4: ("Failure", "10:00:00"), 5: ("Success", "10:00:00"), 6: ("Pending", "10:00:00"),
                   7: ("Success", "11:00:00"), 8: ("Pending", None)}


@pytest.mark.parametrize("title,block", [
    ("CPP3_x", "CPP"), ("C10_y", "C"), ("SQL1_school db", "SQL"), ("1abc", None), ("nodigit", None),
    ("DO3_sys monitor v1.0", "DO"), ("X2_a+", "X"), ("ab1c2", "ab")])
def test_task_block(spark, title, block):
    tasks = df(spark, S.TASKS, [(title, None, 100)])
    assert outcomes.task_blocks(tasks).first().block == block


def test_exits_order_by_time_then_id_and_skip_repeats(spark):
    tt = df(spark, S.TIME_TRACKING, [
        (1, "ann", D(2024, 1, 2), "08:00:00", 1),
        (3, "ann", D(2024, 1, 2), "10:00:00", 2),
        (2, "ann", D(2024, 1, 2), "10:00:00", 1),   # same time, smaller id: comes first
        (3, "ann", D(2024, 1, 2), "10:00:00", 2),   # exact repeat
        (4, "ann", D(2024, 1, 2), "12:00:00", 2),
        (5, "ann", D(2024, 1, 2), "13:00:00", 1),
        (6, "ann", D(2024, 1, 2), "17:00:00", 2),   # last of the day: not an exit
        (7, "ann", D(2024, 1, 2), None, 2),          # no time: ignored
    ])
    got = rows(attendance.campus_exits(tt))
    assert got == [(3, "ann", D(2024, 1, 2), "10:00:00", "12:00:00", 7200),
                   (4, "ann", D(2024, 1, 2), "12:00:00", "13:00:00", 3600)]


def test_stayed_all_day_variants_differ(spark):
    tt = df(spark, S.TIME_TRACKING, [
        (1, "ann", D(2024, 1, 15), "08:00:00", 1), (2, "ann", D(2024, 1, 15), "18:00:00", 2),
        (3, "bob", D(2024, 1, 15), "08:00:00", 1), (4, "bob", D(2024, 1, 15), "09:00:00", 2),
        (5, "bob", D(2024, 1, 15), "10:00:00", 1), (6, "bob", D(2024, 1, 15), "18:00:00", 2),
        (7, "cat", D(2024, 1, 15), "08:00:00", 1),
    ])
    assert rows(attendance.stayed_all_day(tt, "2024-01-15")) == [("ann",), ("cat",)]
    assert rows(attendance.stayed_all_day_as_coded(tt, "2024-01-15")) == [("cat",)]


def test_percent_rounds_half_up_and_feb_29(spark):
    peers = df(spark, S.PEERS, [("a", D(2000, 2, 29)), ("b", D(1999, 3, 1)), ("c", None), ("d", D(1990, 5, 5)),
                                ("e", D(1990, 6, 6)), ("f", D(1990, 7, 7)), ("g", D(1990, 8, 8)),
                                ("h", D(1990, 9, 9))])
    checks = df(spark, S.CHECKS, [(1, "a", "C1_a", D(2024, 2, 29)), (2, "b", "C1_a", D(2023, 3, 1)),
                                  (3, "b", "C1_a", D(2024, 3, 1)), (4, "c", "C1_a", D(2024, 3, 1))])
    p2p = df(spark, S.P2P, [(1, 1, "x", "Start", "10:00:00"), (2, 1, "x", "Success", "11:00:00"),
                            (3, 2, "x", "Start", "10:00:00"), (4, 2, "x", "Failure", "11:00:00"),
                            (5, 3, "x", "Start", "10:00:00"), (6, 3, "x", "Success", "11:00:00")])
    verter = df(spark, S.VERTER, [(1, 3, "Start", "12:00:00"), (2, 3, "Failure", "12:01:00")])
    # 1 of 8 passed, 1 of 8 failed: 12.5% rounds half up to 13; truncated it is 12.
    assert rows(reports.birthday_checks(peers, checks, p2p, verter)) == [(13, 13)]
    # As coded, check 3 counts as passed on the review verdict alone.
    assert rows(reports.birthday_checks_as_coded(peers, checks, p2p)) == [(25, 12)]


def test_block_participation_both_forms(spark):
    peers = df(spark, S.PEERS, [(n, None) for n in "abcd"])
    checks = df(spark, S.CHECKS, [(1, "a", "C1_x", None), (2, "b", "SQL1_y", None), (3, "c", "C2_x", None),
                                  (4, "c", "SQL2_y", None), (5, "zz", "C1_x", None)])
    assert rows(reports.block_participation(peers, checks)) == [(25, 25, 25, 25)]
    assert rows(reports.block_participation_as_coded(peers, checks)) == [(50, 25, 50, 50)]
    only_sql = df(spark, S.CHECKS, [(1, "b", "SQL1_y", None)])
    assert rows(reports.block_participation_as_coded(peers, only_sql)) == [(0, 25, 25, 75)]


def test_lucky_days_skips_pending_and_breaks_on_low_xp(spark):
    tasks = df(spark, S.TASKS, [("C1_a", None, 100)])
    day = D(2024, 1, 3)
    checks = df(spark, S.CHECKS, [(i, "ann", "C1_a", day) for i in range(1, 7)])
    events = []
    for i, verdict in enumerate(["Success", "Success", None, "Success", "Success", "Success"], start=1):
        events.append((2 * i, i, "bob", "Start", f"1{i}:00:00"))
        if verdict:
            events.append((2 * i + 1, i, "bob", verdict, f"1{i}:30:00"))
    xp = df(spark, S.XP, [(1, 1, 80), (2, 2, 90), (3, 4, 79), (4, 4, 85), (5, 5, 100), (6, 6, 80)])
    p2p = df(spark, S.P2P, events)
    verter = df(spark, S.VERTER, [])
    # Runs: 1, 2 (3 is pending, skipped), 4 (best XP 85), 5, 6 -> one run of 5.
    assert rows(reports.lucky_days(checks, p2p, verter, xp, tasks, 5)) == [(day,)]
    low = df(spark, S.XP, [(1, 1, 80), (2, 2, 90), (3, 4, 79), (5, 5, 100), (6, 6, 80)])
    assert rows(reports.lucky_days(checks, p2p, verter, low, tasks, 3)) == []


def test_top_xp_tie_goes_to_smallest_name(spark):
    checks = df(spark, S.CHECKS, [(1, "bob", "C1_a", None), (2, "amy", "C1_a", None), (3, "bob", "C1_a", None)])
    xp = df(spark, S.XP, [(1, 1, 50), (2, 2, 100), (3, 3, 50), (4, 3, None)])
    assert rows(reports.top_xp_peer(xp, checks)) == [("amy", 100)]


def test_prerequisite_forest_cycle_and_missing_parent(spark):
    tasks = df(spark, S.TASKS, [("A1", None, 1), ("A2", "A1", 1), ("A3", "A2", 1), ("B1", None, 1),
                                ("B2", "B1", 1), ("M1", "GONE", 1), ("M2", "M1", 1),
                                ("X1", "X2", 1), ("X2", "X3", 1), ("X3", "X1", 1), ("Y1", "X1", 1)])
    assert rows(curriculum.prerequisite_depth(tasks)) == [
        ("A1", 0), ("A2", 1), ("A3", 2), ("B1", 0), ("B2", 1)]
    assert rows(curriculum.prerequisite_cycles(tasks)) == [("X1", 3), ("X2", 3), ("X3", 3)]
    anc = {(r.task, r.ancestor): r.distance for r in curriculum.task_ancestors(tasks).collect()}
    assert anc[("A3", "A1")] == 2 and anc[("M2", "M1")] == 1 and ("M1", "GONE") not in anc
    assert anc[("Y1", "X3")] == 3 and ("X1", "X1") not in anc and anc[("X1", "X3")] == 2


def test_deep_chain_needs_few_rounds(spark):
    tasks = df(spark, S.TASKS, [("T0", None, 1)] + [(f"T{i}", f"T{i - 1}", 1) for i in range(1, 70)])
    depth = {r.task: r.prev_count for r in curriculum.prerequisite_depth(tasks).collect()}
    assert depth["T69"] == 69 and len(depth) == 70


def test_friend_circles_with_self_link_and_chain(spark):
    friends = df(spark, S.FRIENDS, [(1, "d", "c"), (2, "c", "b"), (3, "b", "a"), (4, "z", "z"), (5, "y", "x"),
                                    (6, "x", "y")])
    got = rows(social.friend_circles(friends))
    assert got == [("a", "a", 4), ("b", "a", 4), ("c", "a", 4), ("d", "a", 4),
                   ("x", "x", 2), ("y", "x", 2), ("z", "z", 1)]


def test_recommended_reviewer_counts_distinct_friends(spark):
    friends = df(spark, S.FRIENDS, [(1, "p", "f1"), (2, "f2", "p"), (3, "p", "f3"), (4, "f1", "p")])
    recs = df(spark, S.RECOMMENDATIONS, [(1, "f1", "r2"), (2, "f1", "r2"), (3, "f2", "r2"), (4, "f3", "r1"),
                                         (5, "f3", "p"), (6, "f1", "r1"), (7, "f2", "r1")])
    got = dict(rows(social.recommended_reviewer(friends, recs)))
    assert got["p"] == "r1"  # r1 and r2 both have two distinct friends; r1 sorts first


def test_net_transfers_self_rows_and_points_sum_to_zero(spark):
    tp = df(spark, S.TRANSFERRED_POINTS, [(1, "a", "b", 3), (2, "b", "a", 1), (3, "a", "a", 2), (4, "a", "a", 5),
                                          (5, "c", "a", 2)])
    got = rows(ledger.net_transfers(tp))
    assert got == [("a", "a", -3), ("a", "a", 0), ("a", "a", 0), ("a", "a", 3), ("a", "b", 2),
                   ("b", "a", -2), ("c", "a", 2)]
    change = dict(rows(ledger.points_change(tp)))
    assert sum(change.values()) == 0 and change == {"a": 0, "b": -2, "c": 2}


def test_next_available_tasks(spark):
    peers = df(spark, S.PEERS, [("ann", None), ("bob", None)])
    tasks = df(spark, S.TASKS, [("R1", None, 1), ("R2", None, 1), ("A", "R1", 1), ("B", "A", 1)])
    checks = df(spark, S.CHECKS, [(1, "ann", "R1", D(2024, 1, 1))])
    p2p = df(spark, S.P2P, [(1, 1, "bob", "Start", "10:00:00"), (2, 1, "bob", "Success", "11:00:00")])
    verter = df(spark, S.VERTER, [])
    got = rows(curriculum.next_available_tasks(peers, tasks, checks, p2p, verter))
    assert got == [("ann", "A"), ("ann", "R2"), ("bob", "R1"), ("bob", "R2")]


def test_early_entry_share_noon_is_not_early(spark):
    peers = df(spark, S.PEERS, [("ann", D(1990, 3, 4)), ("bob", D(1991, 3, 9))])
    tt = df(spark, S.TIME_TRACKING, [(1, "ann", D(2024, 1, 1), "11:59:59", 1), (2, "ann", D(2024, 1, 1), "12:00:00", 1),
                                     (3, "bob", D(2024, 1, 1), "09:00:00", 1), (4, "bob", D(2024, 1, 1), "13:00:00", 2)])
    assert rows(attendance.early_entry_share(tt, peers)) == [("March", 67)]


def test_frequent_leavers_window_edges(spark):
    day = D(2024, 12, 28)
    data = []
    for k, d in enumerate([day, day - dt.timedelta(days=29), day - dt.timedelta(days=30), day + dt.timedelta(days=1)]):
        data += [(10 * k + 1, "ann", d, "09:00:00", 1), (10 * k + 2, "ann", d, "10:00:00", 2),
                 (10 * k + 3, "ann", d, "11:00:00", 1), (10 * k + 4, "ann", d, "12:00:00", 2)]
    tt = df(spark, S.TIME_TRACKING, data)
    assert rows(attendance.frequent_leavers(tt, 30, 1, "2024-12-28")) == [("ann",)]
    assert rows(attendance.frequent_leavers(tt, 30, 2, "2024-12-28")) == []
    assert rows(attendance.frequent_leavers_as_coded(tt, 30, 2, "2024-12-28")) == [("ann",)]


def test_approximations_stay_within_bounds(spark, data_dir):
    from peerlab.sources.tables import SchoolTables
    from pyspark.sql import functions as F

    t = SchoolTables(spark, f"{data_dir}/sf0.01")
    est = {r.day: r.visitors_estimate for r in attendance.approx_daily_visitors(t.time_tracking).collect()}
    exact = {r.day: r.n for r in t.time_tracking.where("state = 1").groupBy(F.col("date").alias("day"))
             .agg(F.count_distinct("peer").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exits = attendance.campus_exits(t.time_tracking).toPandas()
    for r in attendance.approx_away_time_quantiles(t.time_tracking).collect():
        xs = sorted(exits[exits.date == r.day].away_seconds)
        n = len(xs)
        assert r.exits == n
        for q, lo, hi in ((r.p50, 0.49, 0.51), (r.p90, 0.89, 0.91)):
            a = min(max(int(lo * n), 1), n)
            b = min(max(-int(-hi * n // 1), 1), n)
            assert xs[a - 1] <= q <= xs[b - 1]


def test_door_passes_use_more_tasks_for_more_rows(spark):
    data = [(i, f"p{i % 50}", D(2024, 1, 1 + i % 20), f"{8 + i % 12:02d}:{i % 60:02d}:00", 1 + i // 7 % 2) for i in range(900)]
    log = df(spark, S.TIME_TRACKING, data)
    few, many = attendance.door_passes(log), attendance.door_passes(log, task_rows=10)
    assert rows(few) == rows(many)
    assert ", 90), REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()


def test_hours_on_campus_count_each_peer_once(spark):
    day = D(2024, 1, 1)
    log = df(spark, S.TIME_TRACKING, [(1, "ann", day, "09:10:00", 1), (2, "ann", day, "09:20:00", 2), (3, "ann", day, "09:30:00", 1),
                                      (4, "ann", day, "11:00:00", 2), (5, "bob", day, "10:00:00", 1), (6, "bob", day, "10:00:00", 2),
                                      (7, "cy", day, "10:59:59", 1), (8, "cy", day, "23:59:59", 2)])
    got = {r.hour: r.peers_present for r in attendance.campus_occupancy_hourly(log).collect()}
    assert got == {9: 1, 10: 2} | {h: 1 for h in range(11, 24)}


def test_busy_days_are_looked_for_by_hash(spark):
    log = df(spark, S.TIME_TRACKING, [(i, f"p{i}", D(2024, 1, 1), "09:00:00", 2) for i in range(9)] + [(9, "p1", D(2024, 1, 1), "10:00:00", 1)])
    left = attendance.campus_exits(log)
    assert [r[:2] for r in rows(left)] == [(1, "p1")]
    assert "pmod(hash(peer" in left._jdf.queryExecution().executedPlan().toString()


def test_time_on_campus_uses_more_tasks_for_more_rows(spark):
    data = [(i, f"p{i % 50}", D(2024, 1, 1 + i % 20), f"{8 + i % 12:02d}:{i % 60:02d}:00", 1 + i // 7 % 2) for i in range(900)]
    log = df(spark, S.TIME_TRACKING, data)
    few, many = attendance.daily_campus_time(log), attendance.daily_campus_time(log, task_rows=10)
    assert rows(few) == rows(many)
    assert ", 90), REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()


def test_autotests_are_matched_to_their_checks_once(spark):
    checks = df(spark, S.CHECKS, [(1, "ann", "C1_a", D(2024, 1, 1)), (2, "ann", "C1_a", D(2023, 1, 1))])
    p2p = df(spark, S.P2P, [(1, 1, "bob", "Success", "10:00:00"), (2, 2, "bob", "Success", "10:00:00")])
    commands = spark.createDataFrame([(5, "ann", "C1_a", "Start", "11:00:00"), (6, "eve", "C1_a", "Start", "11:00:00")],
                                     "seq long, checked string, task string, status string, time string")
    for as_coded, check in ((False, 1), (True, 2)):
        done = writes.record_autotests(commands, checks, p2p, 7, as_coded=as_coded)
        assert rows(done.decisions) == [(5, True, None, check), (6, False, "no_p2p_success", None)]
        assert rows(done.new_verter) == [(8, check, "Start", "11:00:00")]
        assert "Join" not in done.decisions._jdf.queryExecution().executedPlan().toString()
