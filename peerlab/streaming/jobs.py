"""Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame into a query and returns
the running ``StreamingQuery``. Progress lives in ``checkpoint``, so a stopped
query resumes where it left off without counting an event twice. Results land
in a :class:`~peerlab.sources.store.VersionedStore` keyed by micro-batch id, so
a replayed micro-batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlab.functions.iteration import cut_lineage
from peerlab.operators import writes
from peerlab.operators.outcomes import check_outcomes, outcome_rows
from peerlab.schemas import REVIEW_STATES, XP
from peerlab.sources.store import VersionedStore
from peerlab.streaming.io import KeyedChangelog, start_stream

PAIR = ["checking_peer", "checked_peer"]


def start_ledger(p2p_stream: DataFrame, checks: DataFrame, sink: KeyedChangelog, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """All-time started-review points per (reviewer, reviewed peer).

    Starts are deduplicated by id in the state store (copies may arrive at any
    time, so there is no watermark). They are joined to the static checks and
    counted per pair in update mode, so each micro-batch emits only the pairs
    it changed.
    """
    owners = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).distinct()
    totals = (p2p_stream.where(F.col("state") == "Start").dropDuplicates(["id"])
              .join(owners, "check_id")
              .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("points_amount")))
    return start_stream(totals, checkpoint, sink.write_batch, available_now=available_now)


def ledger_changelog(store: VersionedStore) -> KeyedChangelog:
    return KeyedChangelog(store, "ledger_updates", PAIR)


def start_admit_xp(xp_stream: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame,
                   tasks: DataFrame, store: VersionedStore, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Judge each XP award once, routing it to ``xp`` or ``xp_rejects``.

    Check outcomes of the static tables are computed once and checkpointed,
    so each micro-batch joins against a stored result instead of recomputing it.
    """
    outcomes = cut_lineage(check_outcomes(checks, p2p, verter))
    fixed_tasks = cut_lineage(tasks)

    def judge(batch: DataFrame, batch_id: int) -> None:
        writes.commit_xp(store, batch_id, writes.judge_xp(batch, outcomes, fixed_tasks))

    return start_stream(xp_stream.dropDuplicates(["id"]), checkpoint, judge, mode="append",
                  available_now=available_now)


def admitted_xp(store: VersionedStore) -> DataFrame:
    """Every award judged so far: ``(id, check_id, xp_amount, accepted, reason)``."""
    judged = T.StructType(XP.fields + [T.StructField("accepted", T.BooleanType()),
                                       T.StructField("reason", T.StringType())])
    ok = (store.log("xp", XP).select("id", "check_id", "xp_amount", F.lit(True).alias("accepted"),
                                     F.lit(None).cast("string").alias("reason")))
    return ok.unionByName(store.log("xp_rejects", judged).select("id", "check_id", "xp_amount", "accepted", "reason"))


COMMAND_COLUMNS = ["kind", "seq", "checked", "checker", "task", "status", "date", "time"]


def _ids_row(spark, checks: int, p2p: int, verter: int) -> DataFrame:
    return spark.createDataFrame([(checks, p2p, verter)], "checks long, p2p long, verter long")


def start_review_events(p2p_commands: DataFrame, verter_commands: DataFrame, stored_checks: DataFrame,
                        stored_p2p: DataFrame, checks: DataFrame, p2p: DataFrame, max_verter_id: int,
                        store: VersionedStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply streamed review commands, then autotest commands, per micro-batch.

    Open reviews start from ``stored_checks`` and ``stored_p2p``. They are
    carried between micro-batches, with the highest ids, as versions of
    ``open_reviews`` and ``ids`` in ``store``. A micro-batch reads the versions
    below its own id, so replaying it gives the same output. Autotest targets
    come from ``checks`` and ``p2p``, as in the batch job.
    """
    spark = stored_checks.sparkSession
    p2p_part = p2p_commands.select(F.lit("p2p").alias("kind"), "seq", "checked", "checker", "task", "status",
                                   "date", "time")
    verter_part = verter_commands.select(F.lit("verter").alias("kind"), "seq", "checked",
                                         F.lit(None).cast("string").alias("checker"), "task", "status",
                                         F.lit(None).cast("date").alias("date"), "time")
    if not store.exists("ids"):
        store.write("open_reviews", writes.open_reviews_of(stored_checks, stored_p2p), -1)
        store.write("ids", _ids_row(spark, writes.max_id(stored_checks), writes.max_id(stored_p2p),
                                    int(max_verter_id)), -1)
    targets = cut_lineage(writes.autotest_targets(checks, p2p))

    def apply(batch: DataFrame, batch_id: int) -> None:
        ids = store.version("ids", store.latest_before("ids", batch_id)).first()
        opened = store.version("open_reviews", store.latest_before("open_reviews", batch_id))
        batch = cut_lineage(batch, "zstd")
        reviews = writes.record_p2p_reviews(batch.where(F.col("kind") == "p2p"), opened,
                                            int(ids["checks"]), int(ids["p2p"]))
        autotests = writes.record_autotests_against(batch.where(F.col("kind") == "verter"), targets,
                                                    int(ids["verter"]))
        decisions = autotests.decisions
        # New ids follow the highest one without gaps.
        started, events = reviews.judged.where("accepted").agg(F.count_if(F.col("status") == "Start"), F.count(F.lit(1))).first()
        tested = autotests.judged.where("accepted").count()
        store.write_all({
            "checks": reviews.new_checks, "p2p": reviews.new_p2p, "verter": autotests.new_verter, "open_reviews": reviews.open_reviews,
            "decisions": reviews.decisions.select(F.lit("p2p").alias("kind"), "*")
            .unionByName(decisions.select(F.lit("verter").alias("kind"), "*")),
            "ids": _ids_row(spark, int(ids["checks"]) + started, int(ids["p2p"]) + events, int(ids["verter"]) + tested)}, batch_id)

    commands = p2p_part.unionByName(verter_part)
    return start_stream(commands, checkpoint, apply, mode="append", available_now=available_now)


def review_event_decisions(store: VersionedStore) -> DataFrame:
    """Every command decided so far: ``(kind, seq, accepted, reason, check_id)``."""
    return store.log("decisions").select("kind", "seq", "accepted", "reason", "check_id")


def start_check_outcomes(p2p_stream: DataFrame, verter_stream: DataFrame, checks: DataFrame,
                         sink: KeyedChangelog, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain each check's outcome from both event streams.

    Events are deduplicated per stream and id, then folded per check into the
    same summaries the batch relation uses. Every micro-batch upserts the
    outcomes of the checks it touched.
    """
    events = (p2p_stream.select(F.lit("p2p").alias("kind"), "id", "check_id", "state", "time")
              .unionByName(verter_stream.select(F.lit("verter").alias("kind"), "id", "check_id", "state", "time"))
              .where(F.col("state").isin(*REVIEW_STATES))
              .dropDuplicates(["kind", "id"]))
    k, s = F.col("kind"), F.col("state")
    review, test = k == "p2p", k == "verter"
    folded = events.groupBy("check_id").agg(
        F.bool_or(review & (s == "Failure")).alias("p2p_failed"),
        F.bool_or(review & (s == "Success")).alias("p2p_passed"),
        F.min(F.when(review & (s == "Start"), F.col("time"))).alias("first_start"),
        F.min(F.when(review, F.col("time"))).alias("first_event"),
        F.bool_or(test & (s == "Failure")).alias("verter_failed"),
        F.bool_or(test & (s == "Success")).alias("verter_passed"),
        F.bool_or(test).alias("tested"))
    owners = checks.select(F.col("id").alias("check_id"), "peer", "task", "date").distinct()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        summary = batch.withColumn("verter_passed", F.when(F.col("tested"), F.col("verter_passed")))
        sink.write_batch(outcome_rows(owners.join(summary, "check_id")), batch_id)

    return start_stream(folded, checkpoint, upsert, available_now=available_now)


def outcomes_changelog(store: VersionedStore) -> KeyedChangelog:
    return KeyedChangelog(store, "outcomes", ["check_id"])


def current_outcomes(checks: DataFrame, sink: KeyedChangelog) -> DataFrame:
    """Outcomes upserted so far, plus checks no event has touched yet (Pending)."""
    seen = sink.current()
    untouched = (checks.select(F.col("id").alias("check_id"), "peer", "task", "date").distinct()
                 .join(seen.select("check_id"), "check_id", "left_anti")
                 .select("check_id", "peer", "task", "date", F.lit(None).cast("string").alias("start_time"),
                         F.lit("Pending").alias("outcome")))
    return seen.select("check_id", "peer", "task", "date", "start_time", "outcome").unionByName(untouched)


def start_daily_visitors(tt_stream: DataFrame, visitors: KeyedChangelog, entries: KeyedChangelog,
                         checkpoint: str, lateness_days: int = 10,
                         available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Distinct entering peers and distinct entry ids per day, tolerating late rows.

    Event time is date plus time. The watermark trails the latest event by
    ``lateness_days + 1`` days: a row dated ``lateness_days`` before the latest
    date still counts, whatever its time of day. Two queries share the source.
    One deduplicates (peer, date) and the other entry ids, within the watermark,
    and each counts per day in update mode. Dedup state is dropped once the
    watermark passes.
    """
    delay = f"{lateness_days + 1} days"
    e = (tt_stream.where((F.col("state") == 1) & F.col("time").isNotNull())
         .withColumn("ts", F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), F.col("time"))))
         .withWatermark("ts", delay))
    per_peer = (e.dropDuplicatesWithinWatermark(["peer", "date"]).groupBy(F.col("date").alias("day"))
                .agg(F.count(F.lit(1)).alias("visitors")))
    per_id = (e.dropDuplicatesWithinWatermark(["id"]).groupBy(F.col("date").alias("day"))
              .agg(F.count(F.lit(1)).alias("entries")))
    q1 = start_stream(per_peer, f"{checkpoint}/visitors", visitors.write_batch, available_now=available_now)
    q2 = start_stream(per_id, f"{checkpoint}/entries", entries.write_batch, available_now=available_now)
    return q1, q2


def daily_visitors(visitors: KeyedChangelog, entries: KeyedChangelog) -> DataFrame:
    return (visitors.current().join(entries.current(), "day", "full")
            .select("day", F.coalesce("visitors", F.lit(0)).cast("long").alias("visitors"),
                    F.coalesce("entries", F.lit(0)).cast("long").alias("entries")))
