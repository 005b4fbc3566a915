"""Learner and reviewer progress: per-peer, per-task and per-review summaries.

Every summary is aggregated per key before any join, so joins only ever see one
row per peer, task or check and a busy peer cannot skew them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.columns import fraction, seconds_of_day, task_block
from peerlab.operators.ledger import points_change
from peerlab.operators.outcomes import check_outcomes
from peerlab.schemas import REVIEW_STATES, VERDICTS

def _outcome_counts() -> tuple:
    return (F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("outcome") == "Success").alias("passed"),
            F.count_if(F.col("outcome") == "Failure").alias("failed"),
            F.count_if(F.col("outcome") == "Pending").alias("pending"))


def peer_progress(peers: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame,
                  xp: DataFrame, transferred_points: DataFrame) -> DataFrame:
    """One summary row per peer: attempts, outcomes, tasks passed, XP and net points."""
    outcomes = check_outcomes(checks, p2p, verter)
    attempts = outcomes.groupBy("peer").agg(
        *_outcome_counts(),
        F.count_distinct(F.when(F.col("outcome") == "Success", F.col("task"))).alias("tasks_passed"))
    earned = (xp.join(checks.select(F.col("id").alias("check_id"), "peer").distinct(), "check_id")
              .groupBy("peer").agg(F.sum("xp_amount").alias("xp")))
    points = points_change(transferred_points)
    zero = F.lit(0).cast("long")
    return (peers.select(F.col("nickname").alias("peer"))
            .join(attempts, "peer", "left").join(earned, "peer", "left").join(points, "peer", "left")
            .select("peer", *(F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in (
                "checks", "passed", "failed", "pending", "tasks_passed", "xp", "points_change"))))


def task_pass_rates(tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per task: attempts, outcomes, distinct peers who passed and the pass rate."""
    per_task = check_outcomes(checks, p2p, verter).groupBy("task").agg(
        *_outcome_counts(),
        F.count_distinct(F.when(F.col("outcome") == "Success", F.col("peer"))).alias("peers_passed"))
    zero = F.lit(0).cast("long")
    counts = (tasks.select(F.col("title").alias("task")).join(per_task, "task", "left")
              .select("task", *(F.coalesce(F.col(c), zero).alias(c) for c in (
                  "checks", "passed", "failed", "pending", "peers_passed"))))
    return counts.select("task", F.col("checks").alias("attempts"), "passed", "failed", "pending",
                         "peers_passed",
                         fraction("passed", F.col("passed") + F.col("failed")).alias("pass_rate"))


def attempts_to_first_pass(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per (peer, task) with a pass: date of the first pass, its attempt number and
    the failures before it.

    Attempts are ordered by (date, start_time with nulls first, check_id). The
    first pass is a ``min`` over that key; attempts before it are then counted
    with one more aggregation, so no window holds a pair's whole history.
    """
    dated = (check_outcomes(checks, p2p, verter).where(F.col("date").isNotNull())
             .withColumn("k", F.struct("date", F.coalesce("start_time", F.lit("")).alias("t"), "check_id")))
    first = (dated.where(F.col("outcome") == "Success").groupBy("peer", "task")
             .agg(F.min("k").alias("first")))
    return (dated.join(first, ["peer", "task"]).where(F.col("k") <= F.col("first"))
            .groupBy("peer", "task")
            .agg(F.min(F.col("first.date")).alias("first_pass"),
                 F.count(F.lit(1)).cast("int").alias("attempts"),
                 F.count_if((F.col("outcome") == "Failure") & (F.col("k") < F.col("first")))
                 .cast("int").alias("failures_before")))


def _stage_seconds(events: DataFrame, name: str) -> DataFrame:
    s = F.col("state")
    return (events.where(s.isin(*REVIEW_STATES) & F.col("time").isNotNull())
            .select("id", "check_id", "state", "time").distinct()
            .groupBy("check_id")
            .agg(F.count_if(s == "Start").alias("starts"), F.count_if(s.isin(*VERDICTS)).alias("verdicts"),
                 F.min(F.when(s == "Start", F.col("time"))).alias("t0"),
                 F.min(F.when(s.isin(*VERDICTS), F.col("time"))).alias("t1"))
            .select("check_id",
                    F.when((F.col("starts") == 1) & (F.col("verdicts") == 1),
                           seconds_of_day("t1") - seconds_of_day("t0")).cast("int").alias(name)))


def review_durations(p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Seconds from Start to verdict of the review and of the autotest, per check."""
    return _stage_seconds(p2p, "p2p_seconds").join(_stage_seconds(verter, "verter_seconds"), "check_id", "full")


def open_reviews(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Checks whose review was started and has no verdict."""
    s = F.col("state")
    per_check = (p2p.where(s.isin(*REVIEW_STATES))
                 .groupBy("check_id")
                 .agg(F.bool_or(s == "Start").alias("started"), F.bool_or(s.isin(*VERDICTS)).alias("closed"),
                      F.min(F.when(s == "Start", F.col("checking_peer"))).alias("checking_peer"),
                      F.min(F.when(s == "Start", F.col("time"))).alias("started_at"))
                 .where(F.col("started") & ~F.col("closed")))
    return (checks.select(F.col("id").alias("check_id"), "peer", "task", "date").distinct()
            .join(per_check, "check_id")
            .select("check_id", "peer", "task", "checking_peer", "date", "started_at"))


def reviewer_workload(p2p: DataFrame) -> DataFrame:
    """Per reviewer: reviews started, passed and failed, and the share failed."""
    s = F.col("state")
    return (p2p.where(s.isin(*REVIEW_STATES)).distinct()
            .groupBy(F.col("checking_peer").alias("reviewer"))
            .agg(F.count_if(s == "Start").alias("started"), F.count_if(s == "Success").alias("passed"),
                 F.count_if(s == "Failure").alias("failed"))
            .withColumn("fail_share", fraction("failed", F.col("passed") + F.col("failed"))))


def xp_leaderboard(xp: DataFrame, checks: DataFrame, tasks: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` peers by XP within each block.

    ``row_number() <= k`` lets Spark insert a partial per-block limit before the
    shuffle (WindowGroupLimit), so each map task ships at most k peers per block.
    """
    from pyspark.sql import Window

    known = tasks.select(F.col("title").alias("task")).distinct()
    totals = (xp.join(checks.select(F.col("id").alias("check_id"), "peer", "task").distinct(), "check_id")
              .join(known, "task", "left_semi")
              .groupBy(task_block("task").alias("block"), "peer")
              .agg(F.coalesce(F.sum("xp_amount"), F.lit(0)).cast("long").alias("xp")))
    order = Window.partitionBy("block").orderBy(F.desc("xp"), "peer")
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("block", F.col("rank").cast("int"), "peer", "xp"))


def progress_sql(from_outcomes: str) -> dict[str, str]:
    """Reference SQL of the progress reports that need check outcomes."""
    o = f"WITH outcomes AS ({from_outcomes})"
    return {
        "peer_progress": f"""{o},
a AS (SELECT peer, count(*) AS checks, count(*) FILTER (WHERE outcome = 'Success') AS passed,
             count(*) FILTER (WHERE outcome = 'Failure') AS failed,
             count(*) FILTER (WHERE outcome = 'Pending') AS pending,
             count(DISTINCT CASE WHEN outcome = 'Success' THEN task END) AS tasks_passed
      FROM outcomes GROUP BY peer),
x AS (SELECT c.peer, sum(x.xp_amount) AS xp FROM xp x JOIN (SELECT DISTINCT id, peer FROM checks) c
      ON c.id = x.check_id GROUP BY c.peer),
pc AS (SELECT peer, sum(d) AS points_change FROM (
        SELECT checking_peer AS peer, points_amount AS d FROM transferred_points
        UNION ALL SELECT checked_peer, -points_amount FROM transferred_points) GROUP BY peer)
SELECT p.nickname AS peer, CAST(coalesce(a.checks, 0) AS BIGINT) AS checks,
       CAST(coalesce(a.passed, 0) AS BIGINT) AS passed, CAST(coalesce(a.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(a.pending, 0) AS BIGINT) AS pending,
       CAST(coalesce(a.tasks_passed, 0) AS BIGINT) AS tasks_passed,
       CAST(coalesce(x.xp, 0) AS BIGINT) AS xp, CAST(coalesce(pc.points_change, 0) AS BIGINT) AS points_change
FROM peers p LEFT JOIN a ON a.peer = p.nickname LEFT JOIN x ON x.peer = p.nickname
LEFT JOIN pc ON pc.peer = p.nickname""",
        "task_pass_rates": f"""{o},
a AS (SELECT task, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'Success') AS passed,
             count(*) FILTER (WHERE outcome = 'Failure') AS failed,
             count(*) FILTER (WHERE outcome = 'Pending') AS pending,
             count(DISTINCT CASE WHEN outcome = 'Success' THEN peer END) AS peers_passed
      FROM outcomes GROUP BY task)
SELECT t.title AS task, coalesce(attempts, 0) AS attempts, coalesce(passed, 0) AS passed,
       coalesce(failed, 0) AS failed, coalesce(pending, 0) AS pending,
       coalesce(peers_passed, 0) AS peers_passed,
       CASE WHEN coalesce(passed, 0) + coalesce(failed, 0) > 0
            THEN passed::DOUBLE / (passed + failed) END AS pass_rate
FROM tasks t LEFT JOIN a ON a.task = t.title""",
        "attempts_to_first_pass": f"""{o},
r AS (SELECT *, row_number() OVER (PARTITION BY peer, task ORDER BY "date", start_time NULLS FIRST, check_id) AS pos
      FROM outcomes WHERE "date" IS NOT NULL),
f AS (SELECT peer, task, min(pos) AS pos FROM r WHERE outcome = 'Success' GROUP BY 1, 2)
SELECT r.peer, r.task, max(CASE WHEN r.pos = f.pos THEN r."date" END) AS first_pass,
       CAST(f.pos AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE r.pos < f.pos AND r.outcome = 'Failure') AS INTEGER) AS failures_before
FROM r JOIN f ON f.peer = r.peer AND f.task = r.task
GROUP BY r.peer, r.task, f.pos""",
    }


def _stage_sql(table: str, name: str) -> str:
    secs = ("(CAST(substr({c}, 1, 2) AS INTEGER) * 3600 + CAST(substr({c}, 4, 2) AS INTEGER) * 60"
            " + CAST(substr({c}, 7, 2) AS INTEGER))")
    return f"""
SELECT check_id, CASE WHEN count(*) FILTER (WHERE state = 'Start') = 1
                       AND count(*) FILTER (WHERE state IN ('Success', 'Failure')) = 1
  THEN CAST({secs.format(c="min(CASE WHEN state <> 'Start' THEN \"time\" END)")}
          - {secs.format(c="min(CASE WHEN state = 'Start' THEN \"time\" END)")} AS INTEGER) END AS {name}
FROM (SELECT DISTINCT id, check_id, state, "time" FROM {table}
      WHERE state IN ('Start', 'Success', 'Failure') AND "time" IS NOT NULL)
GROUP BY check_id"""


def activity_streaks(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Longest run of consecutive days with a passed check, per peer that passed any.

    Days are distinct before the window, so a peer's partition is at most as long as the calendar.
    """
    days = (check_outcomes(checks, p2p, verter).where((F.col("outcome") == "Success") & F.col("date").isNotNull())
            .select("peer", "date").distinct())
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("peer").orderBy("date")))
    return (days.withColumn("run", run).groupBy("peer", "run").agg(F.count(F.lit(1)).cast("int").alias("days"))
            .groupBy("peer").agg(F.max("days").alias("longest_streak")))


def monthly_xp(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """XP earned per peer and calendar month of the check; all awards of a check count."""
    dated = checks.where(F.col("date").isNotNull()).select(F.col("id").alias("check_id"), "peer", "date").distinct()
    return (xp.where(F.col("xp_amount").isNotNull()).groupBy("check_id").agg(F.sum("xp_amount").alias("n"))
            .join(dated, "check_id").groupBy("peer", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.sum("n").alias("xp")))


def peer_retention(checks: DataFrame) -> DataFrame:
    """Per month of first checks and number of months since: how many of those peers have a check then, and their share.

    (Peer, month) pairs are distinct before the windows, so a peer's partition is at most as long as the calendar.
    """
    months = checks.where(F.col("date").isNotNull()).select("peer", F.trunc("date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("peer"))
    since = F.months_between("month", "first").cast("int")
    active = (months.withColumn("first", first).groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_peers")))
    size = F.max("active_peers").over(Window.partitionBy("cohort"))
    return active.withColumn("share", F.col("active_peers") / size)


def _awards(xp: DataFrame) -> DataFrame:
    """Awards and their total per check; rows without an amount are no awards."""
    return (xp.where(F.col("xp_amount").isNotNull()).groupBy("check_id")
            .agg(F.count(F.lit(1)).alias("awards"), F.sum("xp_amount").alias("xp")))


def xp_reconciliation(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame) -> DataFrame:
    """Checks whose XP is not settled: passed without exactly one award, or awarded without having passed."""
    awards = F.coalesce("awards", F.lit(0))
    due = F.when(F.col("outcome") == "Success", 1).otherwise(0)
    return (check_outcomes(checks, p2p, verter).join(_awards(xp), "check_id", "left").where(awards != due)
            .select("check_id", "peer", "task", "outcome", awards.alias("awards"), F.coalesce("xp", F.lit(0)).alias("xp")))


def peer_transcripts(peers: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame) -> DataFrame:
    """Per peer, the list of all attempts by date (undated last) and check, with outcome, reviewers and XP.

    Tasks that the curriculum no longer has stay in the list, and peers without attempts have an empty one.
    """
    reviewers = p2p.groupBy("check_id").agg(F.array_sort(F.collect_set("checking_peer")).alias("reviewers"))
    entry = F.struct("check_id", "task", "date", "outcome",
                     F.coalesce("reviewers", F.array().cast("array<string>")).alias("reviewers"),
                     F.coalesce("xp", F.lit(0)).alias("xp"))
    order = F.struct(F.col("date").isNull().alias("undated"), "date", "check_id", entry.alias("entry"))
    attempts = (check_outcomes(checks, p2p, verter).join(reviewers, "check_id", "left").join(_awards(xp), "check_id", "left")
                .groupBy("peer").agg(F.transform(F.sort_array(F.collect_list(order)), lambda x: x["entry"]).alias("attempts")))
    joined = peers.select(F.col("nickname").alias("peer")).join(attempts, "peer", "left")
    return joined.select("peer", F.coalesce("attempts", F.array().cast(attempts.schema["attempts"].dataType)).alias("attempts"))


REVIEW_DURATIONS_SQL = f"""
SELECT coalesce(p.check_id, v.check_id) AS check_id, p.p2p_seconds, v.verter_seconds
FROM ({_stage_sql('p2p', 'p2p_seconds')}) p FULL JOIN ({_stage_sql('verter', 'verter_seconds')}) v
  ON p.check_id = v.check_id
"""

OPEN_REVIEWS_SQL = """
WITH a AS (SELECT check_id, bool_or(state = 'Start') AS started,
                  bool_or(state IN ('Success', 'Failure')) AS closed,
                  min(CASE WHEN state = 'Start' THEN checking_peer END) AS checking_peer,
                  min(CASE WHEN state = 'Start' THEN "time" END) AS started_at
           FROM p2p WHERE state IN ('Start', 'Success', 'Failure') GROUP BY 1)
SELECT c.id AS check_id, c.peer, c.task, a.checking_peer, c."date", a.started_at
FROM (SELECT DISTINCT * FROM checks) c JOIN a ON a.check_id = c.id WHERE a.started AND NOT a.closed
"""

REVIEWER_WORKLOAD_SQL = """
SELECT checking_peer AS reviewer, count(*) FILTER (WHERE state = 'Start') AS started,
       count(*) FILTER (WHERE state = 'Success') AS passed, count(*) FILTER (WHERE state = 'Failure') AS failed,
       CASE WHEN count(*) FILTER (WHERE state IN ('Success', 'Failure')) > 0
            THEN (count(*) FILTER (WHERE state = 'Failure'))::DOUBLE
                 / count(*) FILTER (WHERE state IN ('Success', 'Failure')) END AS fail_share
FROM (SELECT DISTINCT * FROM p2p WHERE state IN ('Start', 'Success', 'Failure')) GROUP BY 1
"""

XP_LEADERBOARD_SQL = """
WITH t AS (SELECT nullif(regexp_extract(c.task, '(?s)^(.+?)[0-9]', 1), '') AS block, c.peer,
                  CAST(coalesce(sum(x.xp_amount), 0) AS BIGINT) AS xp
           FROM xp x JOIN (SELECT DISTINCT id, peer, task FROM checks) c ON c.id = x.check_id
           WHERE c.task IN (SELECT title FROM tasks) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY block ORDER BY xp DESC, peer) AS rank FROM t)
SELECT block, CAST(rank AS INTEGER) AS rank, peer, xp FROM r WHERE rank <= 10
"""

PEER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT peer, date_trunc('month', "date") AS month FROM checks WHERE "date" IS NOT NULL),
f AS (SELECT peer, min(month) AS first FROM m GROUP BY 1),
n AS (SELECT first, count(*) AS peers FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_since,
       count(*) AS active_peers, count(*)::DOUBLE / any_value(n.peers) AS share
FROM m JOIN f USING (peer) JOIN n USING (first) GROUP BY first, month
"""


def xp_reconciliation_sql(from_outcomes: str) -> str:
    return f"""
SELECT o.check_id, o.peer, o.task, o.outcome, count(x.xp_amount) AS awards, coalesce(sum(x.xp_amount), 0) AS xp
FROM ({from_outcomes}) o LEFT JOIN xp x USING (check_id) GROUP BY o.check_id, o.peer, o.task, o."date", o.outcome
HAVING count(x.xp_amount) <> CASE WHEN o.outcome = 'Success' THEN 1 ELSE 0 END
"""
