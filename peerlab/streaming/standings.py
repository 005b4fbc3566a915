"""Standings that follow four streams: attempts, reviews, autotests and XP awards.

Everything known about a check is folded into one state row per check, from whichever
stream it comes first. An award may so arrive before its check or its verdict: it is refused
until then, and judged again with every change of its check. Rows that arrive again change
nothing, as starts and awards are kept as sets.

Each micro-batch stores the checks it changed and the awards it judged, in one commit.
``standings`` reads them at any time, also while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from peerlab.operators.outcomes import outcome_rows
from peerlab.operators.writes import judge_xp
from peerlab.schemas import REVIEW_STATES
from peerlab.sources.store import VersionedStore
from peerlab.streaming.io import KeyedChangelog, start_stream

_START = T.StructType().add("id", "long").add("reviewer", "string")
_ATTEMPTS = T.StructType().add("check_id", "long").add("peer", "string").add("task", "string").add("outcome", "string").add("starts", T.ArrayType(_START))
_AWARDS = T.StructType().add("id", "long").add("check_id", "long").add("xp_amount", "integer").add("accepted", "boolean").add("reason", "string")


def _logs(store: VersionedStore) -> tuple[KeyedChangelog, KeyedChangelog]:
    return KeyedChangelog(store, "attempts", ["check_id"]), KeyedChangelog(store, "awards", ["id"])


def _events(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame) -> DataFrame:
    """Rows of all four streams in one form; ``kind`` tells where a row comes from."""
    def event(df: DataFrame, kind: str, check_id: str, **given: str) -> DataFrame:
        own = {"peer": "string", "task": "string", "reviewer": "string", "state": "string", "amount": "int"}
        return df.select(F.lit(kind).alias("kind"), F.col(check_id).alias("check_id"), "id",
                         *(F.col(given[c]).alias(c) if c in given else F.lit(None).cast(t).alias(c) for c, t in own.items()))

    return (event(checks, "check", "id", peer="peer", task="task")
            .unionByName(event(p2p.where(F.col("state").isin(*REVIEW_STATES)), "review", "check_id", reviewer="checking_peer", state="state"))
            .unionByName(event(verter.where(F.col("state").isin(*REVIEW_STATES)), "test", "check_id", state="state"))
            .unionByName(event(xp, "award", "check_id", amount="xp_amount")))


def start_standings(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame, tasks: DataFrame, store: VersionedStore,
                    checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Follow the streams ``checks``, ``p2p``, ``verter`` and ``xp``; ``tasks`` is a fixed table.

    Refused awards stay in the table ``awards`` with their reason.
    """
    kind, state = F.col("kind"), F.col("state")
    review, test = kind == "review", kind == "test"
    folded = _events(checks, p2p, verter, xp).groupBy("check_id").agg(
        F.max(F.when(kind == "check", F.struct("peer", "task"))).alias("attempt"),
        F.bool_or(review & (state == "Failure")).alias("p2p_failed"), F.bool_or(review & (state == "Success")).alias("p2p_passed"),
        F.bool_or(test & (state == "Failure")).alias("verter_failed"), F.bool_or(test & (state == "Success")).alias("verter_passed"),
        F.bool_or(test).alias("tested"),
        F.collect_set(F.when(review & (state == "Start"), F.struct("id", "reviewer"))).alias("starts"),
        F.collect_set(F.when(kind == "award", F.struct("id", F.col("amount").alias("xp_amount")))).alias("awards"))
    attempts, awards = _logs(store)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        none = F.lit(None).cast("string")
        known = batch.where("attempt IS NOT NULL").select("*", "attempt.*").withColumns(
            {"verter_passed": F.when(F.col("tested"), F.col("verter_passed")), "date": none, "first_start": none, "first_event": none})
        outcomes = outcome_rows(known).select("check_id", "peer", "task", "outcome")
        judged = judge_xp(batch.select("check_id", F.inline("awards")).select("id", "check_id", "xp_amount"), outcomes, tasks)
        store.write_all({"attempts": outcomes.join(batch.select("check_id", "starts"), "check_id"), "awards": judged}, batch_id)
        batch.unpersist()
        attempts.merge_old(batch_id)
        awards.merge_old(batch_id)

    return start_stream(folded, checkpoint, upsert, available_now=available_now)


def standings(store: VersionedStore, peers: DataFrame) -> DataFrame:
    """Per row of ``peers``: distinct tasks passed, accepted XP, and reviews given minus reviews received."""
    attempts, awards = (log.current(schema) for log, schema in zip(_logs(store), (_ATTEMPTS, _AWARDS)))
    passed = (attempts.where("outcome = 'Success'").select("peer", "task").distinct()
              .groupBy("peer").agg(F.count(F.lit(1)).alias("tasks_passed")))
    earned = (awards.where("accepted").join(attempts.select("check_id", "peer"), "check_id")
              .groupBy("peer").agg(F.sum("xp_amount").alias("xp")))
    points = (attempts.select(F.explode("starts.reviewer").alias("peer"), F.lit(1).alias("n"))
              .unionByName(attempts.select("peer", (-F.size("starts")).alias("n")))
              .groupBy("peer").agg(F.sum("n").alias("points_change")))
    found = peers.select(F.col("nickname").alias("peer"))
    for part in (passed, earned, points):
        found = found.join(part, "peer", "left")
    return found.select("peer", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("tasks_passed", "xp", "points_change")))


def standings_sql(outcomes: str, admitted: str) -> str:
    """Reference SQL (DuckDB) of the standings once all streams have ended."""
    return f"""WITH o AS ({outcomes}), a AS ({admitted}),
s AS (SELECT DISTINCT p.id, p.checking_peer, o.peer FROM p2p p JOIN o USING (check_id) WHERE p.state = 'Start')
SELECT nickname AS peer,
       (SELECT count(DISTINCT task) FROM o WHERE o.peer = nickname AND outcome = 'Success') AS tasks_passed,
       (SELECT coalesce(sum(xp_amount), 0) FROM a JOIN o USING (check_id) WHERE o.peer = nickname AND accepted) AS xp,
       (SELECT count(*) FROM s WHERE checking_peer = nickname) - (SELECT count(*) FROM s WHERE s.peer = nickname) AS points_change
FROM peers"""
