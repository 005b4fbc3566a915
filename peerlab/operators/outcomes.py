"""What happened to each check, and which block each task belongs to.

A check is one attempt at a task. Its peer review (p2p) and optional autotest
(verter) each log a Start row and then a verdict row. These relations condense
the two event streams into one outcome per check, and are reused by most reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.functions.columns import task_block
from peerlab.schemas import REVIEW_STATES


def review_summary(p2p: DataFrame) -> DataFrame:
    """Per check_id: whether the peer review failed or passed, and its start time.

    ``first_start`` is the earliest Start time; ``first_event`` the earliest time
    of any valid event. Only the three exact states count. One partial
    aggregation per map task, so repeated rows and hot checks cost nothing extra.
    """
    state = F.col("state")
    return (p2p.where(state.isin(*REVIEW_STATES))
            .groupBy("check_id")
            .agg(F.bool_or(state == "Failure").alias("p2p_failed"),
                 F.bool_or(state == "Success").alias("p2p_passed"),
                 F.min(F.when(state == "Start", F.col("time"))).alias("first_start"),
                 F.min("time").alias("first_event")))


def autotest_summary(verter: DataFrame) -> DataFrame:
    """Per check_id with a valid autotest event: whether it failed or passed."""
    state = F.col("state")
    return (verter.where(state.isin(*REVIEW_STATES))
            .groupBy("check_id")
            .agg(F.bool_or(state == "Failure").alias("verter_failed"),
                 F.bool_or(state == "Success").alias("verter_passed")))


def check_outcomes(checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """One row per distinct check with its start time and outcome.

    Failure if any peer-review or autotest event failed; Success if the peer
    review passed and the autotest passed or never ran; otherwise Pending.
    ``start_time`` is the earliest review Start, else the earliest review event.
    Events of unknown checks drop out of the left joins. One exchange of the
    checks serves the removal of repeated rows and both joins.
    """
    c = checks.select(F.col("id").alias("check_id"), "peer", "task", "date").repartition("check_id").distinct()
    joined = (c.join(review_summary(p2p), "check_id", "left")
              .join(autotest_summary(verter), "check_id", "left"))
    return outcome_rows(joined)


def outcome_rows(joined: DataFrame) -> DataFrame:
    """Outcome per check from checks joined with both stage summaries.

    A null ``verter_passed`` means the check has no valid autotest event.
    """
    failed = F.coalesce(F.col("p2p_failed"), F.lit(False)) | F.coalesce(F.col("verter_failed"), F.lit(False))
    passed = (F.coalesce(F.col("p2p_passed"), F.lit(False))
              & (F.col("verter_passed").isNull() | F.col("verter_passed")))
    outcome = F.when(failed, "Failure").when(passed, "Success").otherwise("Pending")
    return joined.select(
        "check_id", "peer", "task", "date",
        F.coalesce("first_start", "first_event").alias("start_time"),
        outcome.alias("outcome"))


def passed_checks(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "Success")


def task_blocks(tasks: DataFrame) -> DataFrame:
    """One row per task with its block (title prefix before the first digit)."""
    return tasks.select("title", task_block("title").alias("block"))


CHECK_OUTCOMES_SQL = """
WITH p AS (
  SELECT check_id,
         bool_or(state = 'Failure') AS p2p_failed,
         bool_or(state = 'Success') AS p2p_passed,
         min(CASE WHEN state = 'Start' THEN "time" END) AS first_start,
         min("time") AS first_event
  FROM p2p WHERE state IN ('Start', 'Success', 'Failure') GROUP BY check_id),
v AS (
  SELECT check_id,
         bool_or(state = 'Failure') AS verter_failed,
         bool_or(state = 'Success') AS verter_passed
  FROM verter WHERE state IN ('Start', 'Success', 'Failure') GROUP BY check_id),
c AS (SELECT DISTINCT id AS check_id, peer, task, "date" FROM checks)
SELECT c.check_id, c.peer, c.task, c."date",
       coalesce(p.first_start, p.first_event) AS start_time,
       CASE WHEN coalesce(p.p2p_failed, false) OR coalesce(v.verter_failed, false) THEN 'Failure'
            WHEN coalesce(p.p2p_passed, false) AND (v.verter_passed IS NULL OR v.verter_passed) THEN 'Success'
            ELSE 'Pending' END AS outcome
FROM c LEFT JOIN p USING (check_id) LEFT JOIN v USING (check_id)
"""

TASK_BLOCKS_SQL = """
SELECT title, nullif(regexp_extract(title, '(?s)^(.+?)[0-9]', 1), '') AS block FROM tasks
"""
