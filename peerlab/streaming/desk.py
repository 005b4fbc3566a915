"""The review desk, live: every command is judged by the state at its moment.

Commands arrive in one stream in the order of ``seq``. A verdict closes the review that its
own Start opened, and an autotest joins the check whose review passed last so far, be it in an
earlier micro-batch or a moment ago in the same one. A micro-batch reads what earlier ones
stored and publishes all of its results in one commit, so cutting the stream elsewhere, or
replaying a part of it, gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlab.functions.iteration import cut_lineage, release
from peerlab.functions.ordering import prior_per_key
from peerlab.operators import writes
from peerlab.sources.store import VersionedStore
from peerlab.streaming.io import KeyedChangelog, start_stream

_OPEN = T.StructType().add("checked", "string").add("task", "string").add("checker", "string").add("check_id", "long")
_PASSED = T.StructType().add("checked", "string").add("task", "string").add("target", "long")
_KEY = ["checked", "task"]


def _autotests(batch: DataFrame, reviews: writes.ReviewBatch, passed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Autotest commands with the check they join as ``target``, and the checks that this batch's reviews passed last."""
    closed = (reviews.judged.where("status = 'Success' AND accepted")
              .select(*_KEY, "seq", F.struct("seq", "check_id").alias("passing")))
    tests = batch.where("kind = 'verter'").withColumn("passing", F.lit(None).cast("struct<seq: long, check_id: long>"))
    before = prior_per_key(tests.unionByName(closed, allowMissingColumns=True), _KEY, "seq", {"last": (F.col("passing"), "max")})
    found = (before.where("passing IS NULL").join(passed, _KEY, "left").withColumn("target", F.coalesce("last.check_id", "target"))
             .drop("passing", "last"))
    return found, closed.groupBy(*_KEY).agg(F.max("passing")["check_id"].alias("target"))


def start_review_desk(commands: DataFrame, store: VersionedStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply the stream of ``(seq, kind, id, checked, checker, task, status, date, time)``; ``kind`` is p2p or verter.

    ``seq`` is unique and rises along the stream. New rows go to ``checks``, ``p2p`` and ``verter``, decisions
    with reasons to ``decisions``, and one point per started review to ``points``. The desk starts empty.
    """
    spark = commands.sparkSession
    passed = KeyedChangelog(store, "passed", _KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = store.latest_before("ids", batch_id)
        ids = (0, 0, 0) if before is None else tuple(store.version("ids", before).first())
        opened = spark.createDataFrame([], _OPEN) if before is None else store.version("open_reviews", before)
        batch = cut_lineage(batch, "zstd")
        reviews = writes.record_p2p_reviews(batch.where("kind = 'p2p'"), opened, ids[0], ids[1])
        tests, now_passed = _autotests(batch, reviews, passed.current(_PASSED, before=batch_id))
        tests = cut_lineage(tests, "zstd")
        judged = writes.judge_autotests(tests, ids[2])
        kept = ["kind", "id", "status", "accepted", "reason", "check_id"]
        decided = reviews.judged.select(kept).unionByName(judged.judged.select(kept))
        added = [reviews.judged.where("accepted").agg(
            F.count_if(F.col("status") == "Start"), F.count(F.lit(1))).first(), tests.agg(F.count("target")).first()]
        store.write_all({
            "checks": reviews.new_checks, "p2p": reviews.new_p2p, "verter": judged.new_verter, "open_reviews": reviews.open_reviews,
            "passed": now_passed, "decisions": decided,
            "points": reviews.started.groupBy(*writes.PAIR).agg(F.count(F.lit(1)).alias("points_amount")),
            "ids": spark.createDataFrame([(ids[0] + added[0][0], ids[1] + added[0][1], ids[2] + added[1][0])],
                                         "checks long, p2p long, verter long")}, batch_id)
        release(batch, tests)
        passed.merge_old(batch_id)

    return start_stream(commands, checkpoint, apply, mode="append", available_now=available_now)


def desk_decisions(store: VersionedStore) -> DataFrame:
    """Every command decided so far: ``(kind, id, accepted, reason, opened_by)``, the last being the Start of its check."""
    decided = store.log("decisions")
    starts = decided.where("kind = 'p2p' AND status = 'Start' AND accepted").select("check_id", F.col("id").alias("opened_by"))
    return decided.join(starts, "check_id", "left").select("kind", "id", "accepted", "reason", "opened_by")


def desk_ledger(store: VersionedStore) -> DataFrame:
    """Points per reviewer and reviewed peer, one for each review started at the desk."""
    return store.log("points").groupBy(*writes.PAIR).agg(F.sum("points_amount").alias("points_amount"))
