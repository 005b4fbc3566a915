"""Batch writes: applying review commands, autotests, ledger points and XP awards.

The school's stored routines handle one event per call. Here each write takes a
DataFrame of commands ordered by a unique ``seq`` column and returns, per
command, whether it was accepted, why not, and which check it touched,
together with the new rows to append. ``commit_*`` functions store those rows
in a :class:`~peerlab.sources.store.VersionedStore` under a batch id, so a
replayed batch overwrites its own output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release
from peerlab.functions.ordering import DEFAULT_BLOCK, prior_in_blocks, prior_per_key, rank_by_sequence, split_busy_keys
from peerlab.operators.ledger import as_stored
from peerlab.operators.outcomes import check_outcomes
from peerlab.schemas import REVIEW_STATES, VERDICTS
from peerlab.sources.store import VersionedStore

REVIEW_KEY = ["checked", "task", "checker"]


class RejectedCommands(ValueError):
    """Raised in strict mode when a batch holds commands that were refused."""


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column`` (0 for an empty table): one scalar aggregate."""
    row = df.agg(F.max(column)).first()
    return int(row[0]) if row is not None and row[0] is not None else 0


def raise_on_rejects(decisions: DataFrame, what: str) -> None:
    bad = decisions.where(~F.col("accepted")).limit(5).collect()
    if bad:
        raise RejectedCommands(f"{what}: rejected commands, first ones: {[r.asDict() for r in bad]}")


def open_reviews_of(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Stored reviews started and not yet closed: ``(checked, task, checker, check_id)``."""
    s = F.col("state")
    unclosed = (p2p.where(s.isin(*REVIEW_STATES)).groupBy("check_id")
                .agg(F.bool_or(s.isin(*VERDICTS)).alias("closed"))
                .where(~F.col("closed")).select("check_id"))
    starts = (p2p.where(s == "Start")
              .select("check_id", F.col("checking_peer").alias("checker")).distinct())
    owners = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked"), "task").distinct()
    return starts.join(unclosed, "check_id").join(owners, "check_id").select(*REVIEW_KEY, "check_id")


@dataclass
class ReviewBatch:
    decisions: DataFrame     # seq, accepted, reason, check_id
    new_checks: DataFrame    # id, peer, task, date
    new_p2p: DataFrame       # id, check_id, checking_peer, state, time
    open_reviews: DataFrame  # open reviews after the batch
    started: DataFrame       # checking_peer, checked_peer: one row per accepted Start
    judged: DataFrame        # all columns of the commands, accepted, reason, check_id


def _new_event_rows(accepted: DataFrame, after_id: int, block_size: int) -> DataFrame:
    return rank_by_sequence(accepted, "seq", "pos", block_size).withColumn("id", F.col("pos") + F.lit(after_id))


def record_p2p_reviews(commands: DataFrame, open_reviews: DataFrame, max_check_id: int, max_p2p_id: int,
                       block_size: int = DEFAULT_BLOCK) -> ReviewBatch:
    """Apply review commands ``(seq, checked, checker, task, status, date, time)`` in seq order.

    Per key (checked, task, checker) a Start is accepted when no review is open
    and opens one on a new check; a verdict is accepted when one is open and
    closes the most recent. After any command the key is open exactly when the
    command was a Start. So once the stored open reviews of a key are used up,
    a command's fate depends only on the previous command of its key (``lag``).
    While stored open reviews remain (a running count of verdicts below their
    number), Starts are refused and verdicts close them, most recent first.
    New checks get ids after ``max_check_id`` in seq order, new events ids
    after ``max_p2p_id``. All steps by key share one exchange of the commands, and a
    busy key spreads over many tasks (:func:`~peerlab.functions.ordering.split_busy_keys`).
    A verdict and the Start that opened its review then look up the same new check
    id in one join. The open reviews, the judged commands and the decisions are written to the checkpoint
    folder once, and every output reads them from there.
    """
    open_reviews = cut_lineage(open_reviews, "zstd")
    stored = (open_reviews
              .withColumn("open_rank", F.row_number().over(
                  Window.partitionBy(*REVIEW_KEY).orderBy(F.desc("check_id")))))
    held = stored.groupBy(*REVIEW_KEY).agg(F.count(F.lit(1)).alias("held"))
    is_start = F.col("status") == "Start"
    cmd = prior_in_blocks(
        split_busy_keys(commands, REVIEW_KEY, "seq", block_size), REVIEW_KEY, "seq",
        {"prior_verdicts": (F.when(is_start, 0).otherwise(1), "sum"),
         "prev_event": (F.struct(F.col("seq"), F.col("status")), "max")})
    draining = F.col("prior_verdicts") < F.coalesce("held", F.lit(0))
    prev = F.col("prev_event.status")
    prev_closed = prev.isNull() | (prev != "Start")
    accepted = F.when(draining, ~is_start).when(is_start, prev_closed).otherwise(~prev_closed)
    cmd = (cmd.join(held, REVIEW_KEY, "left").withColumn("accepted", accepted).withColumn("draining", draining)
           .drop("held", "prev_event"))
    if "_block" in cmd.columns:
        cmd = cut_lineage(cmd)  # the summary of the blocks reads it too
    cmd = cut_lineage(prior_in_blocks(cmd, REVIEW_KEY, "seq", {"opened_by": (F.when(F.col("accepted") & is_start, F.col("seq")), "max")})
                      .drop("_block"), "zstd")
    closes_stored = F.col("draining") & ~is_start
    closing = stored.select(*REVIEW_KEY, (F.col("open_rank") - 1).alias("prior_verdicts"), "check_id")
    new_ids = (_new_event_rows(cmd.where(F.col("accepted") & is_start).select("seq"), max_check_id, block_size)
               .select(F.col("seq").alias("start"), F.col("id").alias("check_id")))
    # Refused commands look up their own seq, which started nothing.
    start = F.when(F.col("accepted") & ~is_start, F.col("opened_by")).otherwise(F.col("seq"))
    d = (cmd.where(~closes_stored).withColumn("start", start).join(new_ids, "start", "left").drop("start")
         .unionByName(cmd.where(closes_stored).join(closing, [*REVIEW_KEY, "prior_verdicts"], "left")))
    reason = (F.when(F.col("accepted"), F.lit(None).cast("string"))
              .when(is_start, F.lit("review_open")).otherwise(F.lit("no_open_review")))
    d = cut_lineage(d.withColumn("reason", reason).drop("draining", "prior_verdicts", "opened_by"), "zstd")
    release(cmd)
    decisions = d.select("seq", "accepted", "reason", "check_id")
    starts = d.where(F.col("accepted") & is_start)
    new_checks = starts.select(F.col("check_id").alias("id"), F.col("checked").alias("peer"), "task", "date")
    new_p2p = (_new_event_rows(d.where("accepted").select("seq", "check_id", "checker", "status", "time"),
                               max_p2p_id, block_size)
               .select("id", "check_id", F.col("checker").alias("checking_peer"),
                       F.col("status").alias("state"), "time"))
    closed = d.where(F.col("accepted") & ~is_start).select("check_id")
    still_open = (open_reviews.unionByName(starts.select(*REVIEW_KEY, "check_id"))
                  .join(closed, "check_id", "left_anti"))
    started = starts.select(F.col("checker").alias("checking_peer"), F.col("checked").alias("checked_peer"))
    return ReviewBatch(decisions, new_checks, new_p2p, still_open, started, d)


def record_p2p_reviews_as_coded(commands: DataFrame, checks: DataFrame, max_check_id: int, max_p2p_id: int,
                                block_size: int = DEFAULT_BLOCK) -> ReviewBatch:
    """Apply review commands as the stored routine does.

    Every Start opens a new check. A verdict attaches to the highest-numbered
    check of its peer and task: the newest Start earlier in the batch if any
    (new ids are above every stored one), else the highest stored check.
    """
    latest = (checks.groupBy(F.col("peer").alias("checked"), "task")
              .agg(F.max("id").alias("stored_id")))
    is_start = F.col("status") == "Start"
    cmd = (prior_per_key(commands, ["checked", "task"], "seq", {"opened_by": (F.when(is_start, F.col("seq")), "max")}, block_size)
           .join(latest, ["checked", "task"], "left"))
    new_ids = (_new_event_rows(commands.dropna(subset=["checked", "task"]).where(is_start).select("seq"), max_check_id, block_size)
               .select(F.col("seq").alias("start"), F.col("id").alias("start_id")))
    # A verdict without an earlier Start looks up its own seq, which started nothing.
    start = F.when(is_start, F.col("seq")).otherwise(F.coalesce("opened_by", "seq"))
    d = cmd.withColumn("start", start).join(new_ids, "start", "left")
    d = cut_lineage(d.withColumn("check_id", F.coalesce("start_id", "stored_id")).drop("start", "opened_by", "start_id", "stored_id")
                    .withColumn("accepted", F.col("check_id").isNotNull())
                    .withColumn("reason", F.when(F.col("accepted"), F.lit(None).cast("string"))
                                .otherwise(F.lit("no_check"))), "zstd")
    starts = d.where(is_start)
    new_p2p = (_new_event_rows(d.where("accepted").select("seq", "check_id", "checker", "status", "time"),
                               max_p2p_id, block_size)
               .select("id", "check_id", F.col("checker").alias("checking_peer"),
                       F.col("status").alias("state"), "time"))
    return ReviewBatch(
        decisions=d.select("seq", "accepted", "reason", "check_id"),
        new_checks=starts.select(F.col("check_id").alias("id"), F.col("checked").alias("peer"), "task", "date"),
        new_p2p=new_p2p,
        open_reviews=starts.select(*REVIEW_KEY, "check_id"),
        started=starts.select(F.col("checker").alias("checking_peer"), F.col("checked").alias("checked_peer")),
        judged=d)


@dataclass
class AutotestBatch:
    decisions: DataFrame   # seq, accepted, reason, check_id
    new_verter: DataFrame  # id, check_id, state, time
    judged: DataFrame      # all columns of the commands, accepted, reason, check_id


def autotest_targets(checks: DataFrame, p2p: DataFrame, as_coded: bool = False) -> DataFrame:
    """Per (peer, task): the check an autotest attaches to, ``(checked, task, target)``.

    Among checks with a review Success: the latest by (date, earliest Success
    time, id), nulls lowest; as coded, simply the highest id. One aggregation
    per (peer, task), combined map-side.
    """
    passed = (p2p.where(F.col("state") == "Success").groupBy("check_id")
              .agg(F.min("time").alias("passed_at")))
    cands = (checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked"), "task", "date")
             .distinct().join(passed, "check_id"))
    if as_coded:
        pick = F.max("check_id")
    else:
        pick = F.max(F.struct(F.coalesce("date", F.lit("0001-01-01").cast("date")).alias("d"),
                              F.coalesce("passed_at", F.lit("")).alias("t"), "check_id"))["check_id"]
    return cands.groupBy("checked", "task").agg(pick.alias("target"))


def record_autotests(commands: DataFrame, checks: DataFrame, p2p: DataFrame, max_verter_id: int,
                     as_coded: bool = False, block_size: int = DEFAULT_BLOCK) -> AutotestBatch:
    """Attach autotest commands ``(seq, checked, task, status, time)`` to each peer's
    latest check passed by peer review; commands with no such check are refused."""
    return record_autotests_against(commands, autotest_targets(checks, p2p, as_coded), max_verter_id, block_size)


def record_autotests_against(commands: DataFrame, targets: DataFrame, max_verter_id: int,
                             block_size: int = DEFAULT_BLOCK) -> AutotestBatch:
    """:func:`record_autotests` with precomputed :func:`autotest_targets`.

    Commands are written to the checkpoint folder with their checks once, and every output reads them from there.
    """
    return judge_autotests(cut_lineage(commands.join(targets, ["checked", "task"], "left"), "zstd"), max_verter_id, block_size)


def judge_autotests(commands: DataFrame, max_verter_id: int, block_size: int = DEFAULT_BLOCK) -> AutotestBatch:
    """:func:`record_autotests` of commands that already have the check they join, or null, as ``target``."""
    d = (commands
         .withColumn("accepted", F.col("target").isNotNull())
         .withColumn("reason", F.when(F.col("accepted"), F.lit(None).cast("string"))
                     .otherwise(F.lit("no_p2p_success")))
         .withColumn("check_id", F.col("target")))
    new_verter = (_new_event_rows(d.where("accepted").select("seq", "check_id", "status", "time"),
                                  max_verter_id, block_size)
                  .select("id", "check_id", F.col("status").alias("state"), "time"))
    return AutotestBatch(d.select("seq", "accepted", "reason", "check_id"), new_verter, d)


PAIR = ["checking_peer", "checked_peer"]


def apply_point_transfers(ledger: DataFrame, started: DataFrame) -> DataFrame:
    """The ledger with one more point per newly started review.

    ``started`` holds one ``(checking_peer, checked_peer)`` row per new Start.
    The ledger is merged to one row per pair first. Both sides are aggregated
    before the full outer join, so each pair meets the join once.
    """
    stored = ledger.groupBy(*PAIR).agg(F.sum("points_amount").cast("long").alias("stored"))
    added = started.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("added"))
    return (stored.join(added, PAIR, "full")
            .select(*PAIR, (F.coalesce("stored", F.lit(0)) + F.coalesce("added", F.lit(0)))
                    .cast("long").alias("points_amount")))


def apply_point_transfers_as_coded(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """The ledger updated as the stored trigger does.

    ``events`` are ``(id, checking_peer, checked_peer, state)`` review events.
    Every Start adds a point. A pair not yet in the ledger whose first new event
    is a verdict also scores that verdict.
    """
    stored = ledger.groupBy(*PAIR).agg(F.sum("points_amount").cast("long").alias("stored"))
    added = (events.groupBy(*PAIR)
             .agg(F.count_if(F.col("state") == "Start").alias("added"),
                  F.min_by("state", "id").alias("first_state")))
    bonus = F.when(F.col("stored").isNull() & (F.col("first_state") != "Start"), 1).otherwise(0)
    return (stored.join(added, PAIR, "full")
            .select(*PAIR, (F.coalesce("stored", F.lit(0)) + F.coalesce("added", F.lit(0)) + bonus)
                    .cast("long").alias("points_amount")))


def admit_xp(candidates: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame,
             tasks: DataFrame, as_coded: bool = False) -> DataFrame:
    """Judge XP awards ``(id, check_id, xp_amount)`` against outcomes and task maxima.

    Reasons, first that applies: unknown_check, unknown_task, null_amount,
    over_max, not_successful (as coded: only an explicit Failure).
    """
    return judge_xp(candidates, check_outcomes(checks, p2p, verter), tasks, as_coded)


def judge_xp(candidates: DataFrame, outcomes: DataFrame, tasks: DataFrame, as_coded: bool = False) -> DataFrame:
    """:func:`admit_xp` against precomputed check outcomes."""
    known = outcomes.select("check_id", "task", "outcome", F.lit(True).alias("known_check"))
    caps = tasks.select(F.col("title").alias("task"), "max_xp", F.lit(True).alias("known_task")).distinct()
    j = candidates.distinct().join(known, "check_id", "left").join(caps, "task", "left")
    refused = (F.col("outcome") == "Failure") if as_coded else (F.col("outcome") != "Success")
    reason = (F.when(F.col("known_check").isNull(), "unknown_check")
              .when(F.col("known_task").isNull(), "unknown_task")
              .when(F.col("xp_amount").isNull(), "null_amount")
              .when(F.col("xp_amount") > F.col("max_xp"), "over_max")
              .when(refused, "not_successful"))
    return j.select("id", "check_id", "xp_amount", reason.isNull().alias("accepted"), reason.alias("reason"))


def append_with_ids(batch: DataFrame, seq: str, after_id: int, name: str = "new_id",
                    block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Give ``batch`` consecutive ids ``after_id + 1, after_id + 2, ...`` in ``seq`` order."""
    ranked = rank_by_sequence(batch, seq, "_pos", block_size)
    return ranked.withColumn(name, F.col("_pos") + F.lit(after_id)).drop("_pos")


def door_log_increment(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` not already in ``stored``, once each (null-safe, all columns).

    Identical rows share their id, so only stored rows inside the batch's id
    range can match. That range is a plain filter on ``id``, so the Parquet scan
    skips the row groups outside it.
    """
    bounds = batch.agg(F.min("id"), F.max("id")).first()
    if bounds is None or bounds[0] is None:
        return batch.limit(0)
    overlap = stored.where(F.col("id").between(bounds[0], bounds[1]))
    return batch.distinct().subtract(overlap)


def commit_review_batch(store: VersionedStore, batch_id: int, result: ReviewBatch, ledger: DataFrame,
                        strict: bool = False) -> None:
    """Append the batch's checks and review events and write the updated ledger, all at once.

    With ``strict``, a refused command raises ``RejectedCommands`` and nothing is stored.
    """
    if strict:
        raise_on_rejects(result.decisions, "reviews")
    store.write_all({"checks": result.new_checks, "p2p": result.new_p2p, "open_reviews": result.open_reviews,
                     "review_rejects": result.decisions.where(~F.col("accepted")),
                     "transferred_points": as_stored(apply_point_transfers(ledger, result.started))}, batch_id)


def commit_autotests(store: VersionedStore, batch_id: int, result: AutotestBatch, strict: bool = False) -> None:
    """Append the batch's autotest events; ``strict`` as in :func:`commit_review_batch`."""
    if strict:
        raise_on_rejects(result.decisions, "autotests")
    store.write_all({"verter": result.new_verter,
                     "autotest_rejects": result.decisions.where(~F.col("accepted"))}, batch_id)


def commit_xp(store: VersionedStore, batch_id: int, decisions: DataFrame, strict: bool = False) -> None:
    """Append accepted awards to ``xp`` and refused ones, with reasons, to ``xp_rejects``.

    ``strict`` as in :func:`commit_review_batch`.
    """
    if strict:
        raise_on_rejects(decisions, "XP awards")
    store.write_all({"xp": decisions.where("accepted").select("id", "check_id", "xp_amount"),
                     "xp_rejects": decisions.where(~F.col("accepted"))}, batch_id)


def admit_xp_sql(from_outcomes: str, as_coded: bool = False) -> str:
    """Reference SQL (DuckDB) of :func:`admit_xp` over the stored xp table."""
    refused = "o.outcome = 'Failure'" if as_coded else "o.outcome <> 'Success'"
    return f"""WITH o AS ({from_outcomes}),
r AS (SELECT x.id, x.check_id, x.xp_amount,
             CASE WHEN o.check_id IS NULL THEN 'unknown_check'
                  WHEN t.title IS NULL THEN 'unknown_task'
                  WHEN x.xp_amount IS NULL THEN 'null_amount'
                  WHEN x.xp_amount > t.max_xp THEN 'over_max'
                  WHEN {refused} THEN 'not_successful' END AS reason
      FROM (SELECT DISTINCT * FROM xp) x
      LEFT JOIN o ON o.check_id = x.check_id
      LEFT JOIN (SELECT DISTINCT title, max_xp FROM tasks) t ON t.title = o.task)
SELECT id, check_id, xp_amount, reason IS NULL AS accepted, reason FROM r"""
