"""Global-order helpers across block boundaries, and batch writes on small command sets."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peerlab import schemas as S
from peerlab.functions.ordering import (previous_max, prior_in_blocks, prior_per_key, rank_by_sequence, running_sum,
                                          split_busy_keys)
from peerlab.operators import writes
from tests.conftest import rows

D = dt.date
CMD = "seq long, checked string, checker string, task string, status string, date date, time string"


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 200), unique=True, min_size=1, max_size=40), st.integers(1, 16))
def test_rank_and_running_values_across_blocks(spark, seqs, block):
    data = [(s, (s * 7) % 23) for s in seqs]
    df = spark.createDataFrame(data, "seq long, v long")
    ranked = {r.seq: r.position for r in rank_by_sequence(df, "seq", block_size=block).collect()}
    assert ranked == {s: i + 1 for i, s in enumerate(sorted(seqs))}
    sums = {r.seq: r.total for r in running_sum(df, "seq", "v", "total", block).collect()}
    acc, want, best, want_max = 0, {}, None, {}
    for s, v in sorted(data):
        acc += v
        want[s] = acc
        want_max[s] = best
        best = v if best is None else max(best, v)
    assert sums == want
    assert {r.seq: r.m for r in previous_max(df, "seq", "v", "m", block).collect()} == want_max


def _cmds(spark, data):
    return spark.createDataFrame([(s, c, r, t, st_, D(2024, 1, 1), tm) for s, c, r, t, st_, tm in data], CMD)


def test_review_commands_drain_stored_open_reviews_first(spark):
    # Two stored open reviews for (ann, T, bob): checks 5 and 7.
    opened = spark.createDataFrame([("ann", "T", "bob", 5), ("ann", "T", "bob", 7)],
                                   "checked string, task string, checker string, check_id long")
    cmds = _cmds(spark, [(1, "ann", "bob", "T", "Start", "09:00:00"),
                         (2, "ann", "bob", "T", "Success", "10:00:00"),
                         (3, "ann", "bob", "T", "Start", "10:10:00"),
                         (4, "ann", "bob", "T", "Failure", "11:00:00"),
                         (5, "ann", "bob", "T", "Start", "12:00:00"),
                         (6, "ann", "bob", "T", "Start", "12:10:00"),
                         (7, "ann", "bob", "T", "Success", "13:00:00"),
                         (8, "ann", "bob", "T", "Success", "14:00:00"),
                         (9, "cat", "bob", "T", "Failure", "09:00:00")])
    batch = writes.record_p2p_reviews(cmds, opened, 10, 100, block_size=2)
    assert rows(batch.decisions) == [
        (1, False, "review_open", None), (2, True, None, 7), (3, False, "review_open", None),
        (4, True, None, 5), (5, True, None, 11), (6, False, "review_open", None), (7, True, None, 11),
        (8, False, "no_open_review", None), (9, False, "no_open_review", None)]
    assert rows(batch.new_checks) == [(11, "ann", "T", D(2024, 1, 1))]
    assert [r.id for r in batch.new_p2p.orderBy("id").collect()] == [101, 102, 103, 104]
    assert rows(batch.open_reviews) == []
    assert rows(batch.started) == [("bob", "ann")]


def test_review_batches_split_anywhere_give_the_same_decisions(spark):
    data = [(i, "ann" if i % 3 else "amy", "bob" if i % 2 else "cy", "T",
             ["Start", "Success", "Start", "Failure", "Success"][i % 5], f"1{i % 10}:00:00") for i in range(1, 30)]
    opened = spark.createDataFrame([], "checked string, task string, checker string, check_id long")
    whole = rows(writes.record_p2p_reviews(_cmds(spark, data), opened, 0, 0).decisions)
    first = writes.record_p2p_reviews(_cmds(spark, data[:13]), opened, 0, 0)
    top = writes.max_id(first.new_checks)
    second = writes.record_p2p_reviews(_cmds(spark, data[13:]), first.open_reviews, top, 0)
    assert sorted(rows(first.decisions) + rows(second.decisions), key=repr) == whole


def test_point_transfers_in_two_batches_equal_one(spark):
    ledger = spark.createDataFrame([(1, "a", "b", 2), (2, "a", "b", 1), (3, "c", "a", 1)], S.TRANSFERRED_POINTS)
    ev = [("a", "b"), ("b", "a"), ("c", "c"), ("a", "b")]
    pairs = spark.createDataFrame(ev, "checking_peer string, checked_peer string")
    once = rows(writes.apply_point_transfers(ledger, pairs))
    step = writes.apply_point_transfers(ledger, spark.createDataFrame(ev[:2], pairs.schema))
    twice = rows(writes.apply_point_transfers(step, spark.createDataFrame(ev[2:], pairs.schema)))
    assert once == twice == [("a", "b", 5), ("b", "a", 1), ("c", "a", 1), ("c", "c", 1)]


def test_point_transfers_as_coded_scores_first_verdict_of_new_pair(spark):
    ledger = spark.createDataFrame([(1, "a", "b", 2)], S.TRANSFERRED_POINTS)
    events = spark.createDataFrame([(10, "a", "b", "Success"), (11, "x", "y", "Failure"), (12, "x", "y", "Start"),
                                    (13, "z", "y", "Start"), (14, "z", "y", "Success")],
                                   "id long, checking_peer string, checked_peer string, state string")
    assert rows(writes.apply_point_transfers_as_coded(ledger, events)) == [
        ("a", "b", 2), ("x", "y", 2), ("z", "y", 1)]


def test_admit_xp_reasons_in_order(spark):
    tasks = spark.createDataFrame([("C1_a", None, 100)], S.TASKS)
    checks = spark.createDataFrame([(1, "ann", "C1_a", None), (2, "ann", "GONE1", None), (3, "ann", "C1_a", None),
                                    (4, "ann", "C1_a", None)], S.CHECKS)
    p2p = spark.createDataFrame([(1, 1, "b", "Start", "10:00:00"), (2, 1, "b", "Success", "11:00:00"),
                                 (3, 3, "b", "Start", "10:00:00"), (4, 4, "b", "Start", "10:00:00"),
                                 (5, 4, "b", "Failure", "11:00:00")], S.P2P)
    verter = spark.createDataFrame([], S.VERTER)
    xp = spark.createDataFrame([(1, 1, 100), (2, 9, 50), (3, 2, 50), (4, 1, None), (5, 1, 101), (6, 3, 50),
                                (7, 4, 50)], S.XP)
    got = {r.id: r.reason for r in writes.admit_xp(xp, checks, p2p, verter, tasks).collect()}
    assert got == {1: None, 2: "unknown_check", 3: "unknown_task", 4: "null_amount", 5: "over_max",
                   6: "not_successful", 7: "not_successful"}
    coded = {r.id: r.reason for r in writes.admit_xp(xp, checks, p2p, verter, tasks, as_coded=True).collect()}
    assert coded[6] is None and coded[7] == "not_successful"


def test_commands_by_key_are_exchanged_once_and_busy_keys_are_split(spark):
    data = [(i, "ann" if i % 4 else f"p{i}", "T", i % 5) for i in range(60)]
    df = spark.createDataFrame(data, "seq long, checked string, task string, v long")
    key, specs = ["checked", "task"], {"before": (F.col("v"), "sum"), "last": (F.struct("seq", "v"), "max")}
    one = prior_per_key(df, key, "seq", specs)
    assert one._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    split = split_busy_keys(df, key, "seq", block_size=10)
    assert split.where("checked = 'ann'").select("_block").distinct().count() > 2
    assert split.where("checked <> 'ann'").agg(F.max("_block")).first()[0] == 0
    assert rows(prior_in_blocks(split, key, "seq", specs).drop("_block")) == rows(one)
    ann = [(s, v) for s, c, _, v in data if c == "ann"]
    assert {r.seq: r.before for r in one.where("checked = 'ann'").collect()} == {s: sum(v for o, v in ann if o < s) for s, _ in ann}
