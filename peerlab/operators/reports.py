"""The school's reports on checks, XP, blocks and birthdays.

Each ``*_as_coded`` function reproduces the stored routine where its behaviour
differs from the documented meaning; the plain name follows the documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.columns import percent_half_up, percent_truncated, seconds_of_day, task_block
from peerlab.functions.ordering import DEFAULT_BLOCK, running_sum
from peerlab.operators.outcomes import check_outcomes, task_blocks


def _check_keys(checks: DataFrame, *columns: str) -> DataFrame:
    """Distinct checks rows as ``check_id`` plus only the ``columns`` a report uses,
    so the scan reads no other column. One exchange serves the removal of repeated rows and joins by check."""
    return checks.select(F.col("id").alias("check_id"), *(columns or ("peer", "task", "date"))).repartition("check_id").distinct()


def passed_tasks_xp(xp: DataFrame, checks: DataFrame, peers: DataFrame) -> DataFrame:
    """Every XP award with the peer and task it was given for."""
    names = peers.select(F.col("nickname").alias("peer")).distinct()
    return (xp.join(_check_keys(checks, "peer", "task"), "check_id")
            .join(names, "peer", "left_semi")
            .select("peer", "task", F.col("xp_amount").alias("xp")))


def top_task_per_day(checks: DataFrame) -> DataFrame:
    """The most-checked tasks of each day, ties kept."""
    counts = (checks.where(F.col("date").isNotNull())
              .groupBy(F.col("date").alias("day"), "task").agg(F.count(F.lit(1)).alias("amount")))
    best = Window.partitionBy("day").orderBy(F.desc("amount"))
    return (counts.withColumn("r", F.rank().over(best)).where(F.col("r") == 1)
            .select("day", "task", "amount"))


def _first_passes(outcomes: DataFrame) -> DataFrame:
    """Earliest dated Success per (peer, task)."""
    return (outcomes.where((F.col("outcome") == "Success") & F.col("date").isNotNull())
            .groupBy("peer", "task").agg(F.min("date").alias("first_pass")))


def block_finishers(checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame,
                    block: str = "C", outcomes: DataFrame | None = None) -> DataFrame:
    """Peers who passed every task of ``block``, with the day they completed it.

    Relational division: count each peer's passed block tasks and compare with
    the block's size, joined on the block name. ``outcomes`` may hold the checks' outcomes if they are known already.
    """
    in_block = (task_blocks(tasks).where(F.col("block") == F.lit(block))
                .select(F.col("title").alias("task"), "block").distinct())
    size = in_block.groupBy("block").agg(F.count(F.lit(1)).alias("size"))
    done = (_first_passes(outcomes or check_outcomes(checks, p2p, verter)).join(in_block, "task")
            .groupBy("peer", "block")
            .agg(F.count(F.lit(1)).alias("passed"), F.max("first_pass").alias("day")))
    return (done.join(size, "block").where(F.col("passed") == F.col("size"))
            .select("peer", "day"))


def block_finishers_as_coded(checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame,
                             block: str = "C") -> DataFrame:
    """Checks of the block's last-sorting task with both a review and an autotest
    Success, one row per check."""
    last = (task_blocks(tasks).where(F.col("block") == F.lit(block))
            .agg(F.max("title").alias("task")).where(F.col("task").isNotNull()))
    review_ok = p2p.where(F.col("state") == "Success").select("check_id").distinct()
    test_ok = verter.where(F.col("state") == "Success").select("check_id").distinct()
    return (checks.withColumnRenamed("id", "check_id").join(last, "task")
            .join(review_ok, "check_id", "left_semi")
            .join(test_ok, "check_id", "left_semi")
            .select("peer", F.col("date").alias("day")))


def _started_blocks(peers: DataFrame, checks: DataFrame, block1: str, block2: str) -> DataFrame:
    """Per distinct peer: whether it has any check in each of the two blocks."""
    b = task_block("task")
    flags = (checks.groupBy("peer")
             .agg(F.bool_or(b == F.lit(block1)).alias("s1"), F.bool_or(b == F.lit(block2)).alias("s2")))
    names = peers.select(F.col("nickname").alias("peer")).distinct()
    return (names.join(flags, "peer", "left")
            .select("peer", F.coalesce("s1", F.lit(False)).alias("s1"),
                    F.coalesce("s2", F.lit(False)).alias("s2")))


def block_participation(peers: DataFrame, checks: DataFrame,
                        block1: str = "C", block2: str = "SQL") -> DataFrame:
    """Percent of peers who started only block 1, only block 2, both, or neither."""
    s1, s2 = F.col("s1"), F.col("s2")
    counts = _started_blocks(peers, checks, block1, block2).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(s1 & ~s2).alias("k1"), F.count_if(~s1 & s2).alias("k2"),
        F.count_if(s1 & s2).alias("kb"), F.count_if(~s1 & ~s2).alias("kn"))
    return counts.select(*(percent_half_up(k, "n").alias(name) for k, name in (
        ("k1", "started_block1"), ("k2", "started_block2"),
        ("kb", "started_both"), ("kn", "started_none"))))


def block_participation_as_coded(peers: DataFrame, checks: DataFrame,
                                 block1: str = "C", block2: str = "SQL") -> DataFrame:
    """Block participation with overlapping groups, as the stored routine computes it."""
    s1, s2 = F.col("s1"), F.col("s2")
    c = _started_blocks(peers, checks, block1, block2).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(s1).alias("k1"),
        F.count_if(s2).alias("k2"), F.count_if(s1 & s2).alias("kb"))
    b1, b2, both = percent_half_up("k1", "n"), percent_half_up("k2", "n"), percent_half_up("kb", "n")
    any1 = F.col("k1") > 0
    return (c.where(F.col("n") > 0)
            .select(F.when(any1, b1).otherwise(F.lit(0)).alias("started_block1"),
                    F.when(any1, both).otherwise(b2).alias("started_block2"),
                    F.when(any1, b1).otherwise(b2).alias("started_both"),
                    F.when(any1, 100 - b1).otherwise(100 - b2).cast("int").alias("started_none")))


def _on_birthday(dated: DataFrame, peers: DataFrame) -> DataFrame:
    """Rows of ``dated`` (with peer, date) falling on the peer's birthday.

    The join key includes month and day, so a peer with many checks spreads
    over many keys instead of one.
    """
    born = (peers.where(F.col("birthday").isNotNull())
            .select(F.col("nickname").alias("peer"), F.month("birthday").alias("m"),
                    F.dayofmonth("birthday").alias("d")))
    return (dated.where(F.col("date").isNotNull())
            .withColumn("m", F.month("date")).withColumn("d", F.dayofmonth("date"))
            .join(born, ["peer", "m", "d"]))


def birthday_checks(peers: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame,
                    outcomes: DataFrame | None = None) -> DataFrame:
    """Percent of peers who passed, and who failed, a check on their birthday.

    ``outcomes`` may hold the checks' outcomes if they are known already.
    """
    decided = (outcomes or check_outcomes(checks, p2p, verter)).where(F.col("outcome") != "Pending")
    o = _on_birthday(decided.select("peer", "date", "outcome"), peers)
    per_peer = (o.groupBy("peer")
                .agg(F.bool_or(F.col("outcome") == "Success").alias("ok"),
                     F.bool_or(F.col("outcome") == "Failure").alias("bad")))
    c = (peers.select(F.col("nickname").alias("peer")).join(per_peer, "peer", "left")
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("ok", F.lit(False))).alias("s"),
              F.count_if(F.coalesce("bad", F.lit(False))).alias("f")))
    return c.select(percent_half_up("s", "n").alias("successful_checks"),
                    percent_half_up("f", "n").alias("unsuccessful_checks"))


def birthday_checks_as_coded(peers: DataFrame, checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Birthday pass and fail percents from the review verdict only, truncated."""
    verdicts = (p2p.where(F.col("state").isin("Success", "Failure"))
                .groupBy("check_id")
                .agg(F.bool_or(F.col("state") == "Success").alias("ok"),
                     F.bool_or(F.col("state") == "Failure").alias("bad")))
    judged = _on_birthday(_check_keys(checks, "peer", "date"), peers).join(verdicts, "check_id")
    per_peer = judged.groupBy("peer").agg(F.bool_or("ok").alias("ok"), F.bool_or("bad").alias("bad"))
    c = (peers.select(F.col("nickname").alias("peer")).join(per_peer, "peer", "left")
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("ok", F.lit(False))).alias("s"),
              F.count_if(F.coalesce("bad", F.lit(False))).alias("f"),
              F.count_if(F.col("ok").isNotNull()).alias("judged")))
    return (c.where(F.col("judged") > 0)
            .select(percent_truncated("s", "n").alias("successful_checks"),
                    percent_truncated("f", "n").alias("unsuccessful_checks")))


def passed_two_not_third(xp: DataFrame, checks: DataFrame, task1: str = "C2_text_filters",
                         task2: str = "C3_string_lib+", task3: str = "DO1_linux_box") -> DataFrame:
    """Peers with XP for ``task1`` and ``task2`` but none for ``task3``."""
    t = F.col("task")
    wanted = _check_keys(checks, "peer", "task").where(t.isin(task1, task2, task3))
    flags = (xp.select("check_id").join(wanted, "check_id").groupBy("peer")
             .agg(F.bool_or(t == task1).alias("a"), F.bool_or(t == task2).alias("b"),
                  F.bool_or(t == task3).alias("c")))
    return flags.where(F.col("a") & F.col("b") & ~F.col("c")).select("peer")


def lucky_days(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame,
               tasks: DataFrame, n: int = 3, block_size: int = DEFAULT_BLOCK,
               outcomes: DataFrame | None = None) -> DataFrame:
    """Days with at least ``n`` consecutive successful checks at 80% or more of max XP.

    Gaps and islands without a window per day. In the global order
    (date, start_time, check_id), a running count of non-qualifying checks gives
    every run of qualifying checks its own number, so runs are counted per
    (date, number). The running count is taken in blocks of about ``block_size``
    checks (``functions.ordering``), so even a day or an hour holding most checks
    is spread over many tasks. ``outcomes`` may hold the checks' outcomes if they are known already.
    """
    decided = ((outcomes or check_outcomes(checks, p2p, verter))
               .where(F.col("date").isNotNull() & F.col("start_time").isNotNull()
                      & (F.col("outcome") != "Pending")))
    best = xp.where(F.col("xp_amount").isNotNull()).groupBy("check_id").agg(F.max("xp_amount").alias("best"))
    caps = tasks.select(F.col("title").alias("task"), "max_xp").distinct()
    at = (F.unix_date("date").cast("long") * 86400 + seconds_of_day("start_time")).alias("at")
    rows = (decided.select("date", "check_id", "task", at, (F.col("outcome") == "Success").alias("passed"))
            .join(best, "check_id", "left").join(caps, "task", "left"))
    qualifies = F.coalesce(F.col("passed") & (F.col("best") * 5 >= F.col("max_xp") * 4), F.lit(False))
    marked = rows.select("date", "check_id", "at", qualifies.alias("q"),
                         F.when(qualifies, 0).otherwise(1).alias("breaks"))
    numbered = running_sum(marked, "at", "breaks", "run", block_size, ["at", "check_id"], places=decided.select(at))
    runs = numbered.where("q").groupBy("date", "run").count()
    return runs.where(F.col("count") >= n).select(F.col("date").alias("day")).distinct()


def lucky_days_as_coded(checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame,
                        n: int = 3) -> DataFrame:
    """Days with at least ``n`` XP rows of peer-approved checks at 80% of the maximum,
    each XP row counted once per review Success event of its check."""
    approvals = p2p.where(F.col("state") == "Success").groupBy("check_id").agg(F.count(F.lit(1)).alias("events"))
    caps = tasks.select(F.col("title").alias("task"), "max_xp")
    rows = (xp.join(_check_keys(checks, "task", "date").where(F.col("date").isNotNull()), "check_id")
            .join(caps, "task")
            .where(F.col("xp_amount") * 5 >= F.col("max_xp") * 4)
            .join(approvals, "check_id"))
    return (rows.groupBy(F.col("date").alias("day")).agg(F.sum("events").alias("rows"))
            .where(F.col("rows") >= n).select("day"))


def top_xp_peer(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """The one peer with the highest XP total; ties to the smallest name."""
    totals = (xp.join(_check_keys(checks, "peer"), "check_id").groupBy("peer")
              .agg(F.coalesce(F.sum("xp_amount"), F.lit(0)).cast("long").alias("xp")))
    return totals.orderBy(F.desc("xp"), "peer").limit(1)


_CHECK_KEYS_SQL = """(SELECT DISTINCT id AS check_id, peer, task, "date" FROM checks)"""

PASSED_TASKS_XP_SQL = f"""
SELECT c.peer, c.task, x.xp_amount AS xp FROM xp x JOIN {_CHECK_KEYS_SQL} c USING (check_id)
WHERE c.peer IN (SELECT nickname FROM peers)
"""

TOP_TASK_PER_DAY_SQL = """
WITH c AS (SELECT "date" AS day, task, count(*) AS amount FROM checks WHERE "date" IS NOT NULL GROUP BY 1, 2)
SELECT day, task, amount FROM c
WHERE amount = (SELECT max(amount) FROM c c2 WHERE c2.day = c.day)
"""


def _outcomes_cte(sql: str) -> str:
    return f"WITH outcomes AS ({sql})"


def block_sql(from_outcomes: str) -> dict[str, str]:
    """Reference SQL of the reports that need check outcomes."""
    o = _outcomes_cte(from_outcomes)
    blocks = "(SELECT title, nullif(regexp_extract(title, '(?s)^(.+?)[0-9]', 1), '') AS block FROM tasks)"
    return {
        "block_finishers": f"""{o},
bt AS (SELECT DISTINCT title AS task FROM {blocks} b WHERE block = 'C'),
fp AS (SELECT peer, task, min("date") AS first_pass FROM outcomes
       WHERE outcome = 'Success' AND "date" IS NOT NULL GROUP BY 1, 2)
SELECT peer, max(first_pass) AS day FROM fp JOIN bt USING (task) GROUP BY peer
HAVING count(*) = (SELECT count(*) FROM bt)""",
        "block_finishers_as_coded": f"""
SELECT c.peer, c."date" AS day FROM checks c
WHERE c.task = (SELECT max(title) FROM {blocks} b WHERE block = 'C')
  AND c.id IN (SELECT check_id FROM p2p WHERE state = 'Success')
  AND c.id IN (SELECT check_id FROM verter WHERE state = 'Success')""",
        "birthday_checks": f"""{o},
b AS (SELECT o.peer, bool_or(outcome = 'Success') AS ok, bool_or(outcome = 'Failure') AS bad
      FROM outcomes o JOIN peers p ON p.nickname = o.peer
      WHERE o."date" IS NOT NULL AND p.birthday IS NOT NULL
        AND month(o."date") = month(p.birthday) AND day(o."date") = day(p.birthday)
      GROUP BY o.peer),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE b.ok) AS s, count(*) FILTER (WHERE b.bad) AS f
      FROM peers p LEFT JOIN b ON b.peer = p.nickname)
SELECT CAST(CASE WHEN n > 0 THEN (200 * s + n) // (2 * n) END AS INTEGER) AS successful_checks,
       CAST(CASE WHEN n > 0 THEN (200 * f + n) // (2 * n) END AS INTEGER) AS unsuccessful_checks FROM c""",
        "lucky_days": f"""{o},
best AS (SELECT check_id, max(xp_amount) AS best FROM xp WHERE xp_amount IS NOT NULL GROUP BY 1),
r AS (SELECT o.*, coalesce(o.outcome = 'Success' AND 5 * best.best >= 4 * t.max_xp, false) AS q
      FROM outcomes o LEFT JOIN best USING (check_id) LEFT JOIN tasks t ON t.title = o.task
      WHERE o."date" IS NOT NULL AND o.start_time IS NOT NULL AND o.outcome <> 'Pending'),
g AS (SELECT *, sum(CASE WHEN q THEN 0 ELSE 1 END)
                OVER (PARTITION BY "date" ORDER BY start_time, check_id) AS run FROM r)
SELECT DISTINCT "date" AS day FROM g WHERE q GROUP BY "date", run HAVING count(*) >= 3""",
    }


BLOCK_PARTICIPATION_SQL = """
WITH f AS (SELECT peer,
                  bool_or(nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '') = 'C') AS s1,
                  bool_or(nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '') = 'SQL') AS s2
           FROM checks GROUP BY peer),
p AS (SELECT n.nickname, coalesce(f.s1, false) AS s1, coalesce(f.s2, false) AS s2
      FROM (SELECT DISTINCT nickname FROM peers) n LEFT JOIN f ON f.peer = n.nickname),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE s1 AND NOT s2) AS k1, count(*) FILTER (WHERE s2 AND NOT s1) AS k2,
             count(*) FILTER (WHERE s1 AND s2) AS kb, count(*) FILTER (WHERE NOT s1 AND NOT s2) AS kn FROM p)
SELECT CAST(CASE WHEN n > 0 THEN (200 * k1 + n) // (2 * n) END AS INTEGER) AS started_block1,
       CAST(CASE WHEN n > 0 THEN (200 * k2 + n) // (2 * n) END AS INTEGER) AS started_block2,
       CAST(CASE WHEN n > 0 THEN (200 * kb + n) // (2 * n) END AS INTEGER) AS started_both,
       CAST(CASE WHEN n > 0 THEN (200 * kn + n) // (2 * n) END AS INTEGER) AS started_none FROM c
"""

BLOCK_PARTICIPATION_AS_CODED_SQL = """
WITH f AS (SELECT peer,
                  bool_or(nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '') = 'C') AS s1,
                  bool_or(nullif(regexp_extract(task, '(?s)^(.+?)[0-9]', 1), '') = 'SQL') AS s2
           FROM checks GROUP BY peer),
p AS (SELECT coalesce(f.s1, false) AS s1, coalesce(f.s2, false) AS s2
      FROM (SELECT DISTINCT nickname FROM peers) n LEFT JOIN f ON f.peer = n.nickname),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE s1) AS k1, count(*) FILTER (WHERE s2) AS k2,
             count(*) FILTER (WHERE s1 AND s2) AS kb FROM p),
pc AS (SELECT n, k1, (200 * k1 + n) // (2 * n) AS b1, (200 * k2 + n) // (2 * n) AS b2,
              (200 * kb + n) // (2 * n) AS bb FROM c WHERE n > 0)
SELECT CAST(CASE WHEN k1 > 0 THEN b1 ELSE 0 END AS INTEGER) AS started_block1,
       CAST(CASE WHEN k1 > 0 THEN bb ELSE b2 END AS INTEGER) AS started_block2,
       CAST(CASE WHEN k1 > 0 THEN b1 ELSE b2 END AS INTEGER) AS started_both,
       CAST(CASE WHEN k1 > 0 THEN 100 - b1 ELSE 100 - b2 END AS INTEGER) AS started_none FROM pc
"""

BIRTHDAY_CHECKS_AS_CODED_SQL = """
WITH v AS (SELECT check_id, bool_or(state = 'Success') AS ok, bool_or(state = 'Failure') AS bad
           FROM p2p WHERE state IN ('Success', 'Failure') GROUP BY 1),
b AS (SELECT c.peer, bool_or(v.ok) AS ok, bool_or(v.bad) AS bad
      FROM (SELECT DISTINCT id, peer, "date" FROM checks) c
      JOIN peers p ON p.nickname = c.peer JOIN v ON v.check_id = c.id
      WHERE c."date" IS NOT NULL AND p.birthday IS NOT NULL
        AND month(c."date") = month(p.birthday) AND day(c."date") = day(p.birthday)
      GROUP BY c.peer),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE b.ok) AS s, count(*) FILTER (WHERE b.bad) AS f,
             count(b.peer) AS judged
      FROM peers p LEFT JOIN b ON b.peer = p.nickname)
SELECT CAST(100 * s // n AS INTEGER) AS successful_checks, CAST(100 * f // n AS INTEGER) AS unsuccessful_checks
FROM c WHERE judged > 0
"""

PASSED_TWO_NOT_THIRD_SQL = f"""
SELECT DISTINCT c.peer FROM xp JOIN {_CHECK_KEYS_SQL} c USING (check_id) WHERE c.task = 'C2_text_filters'
INTERSECT
SELECT DISTINCT c.peer FROM xp JOIN {_CHECK_KEYS_SQL} c USING (check_id) WHERE c.task = 'C3_string_lib+'
EXCEPT
SELECT DISTINCT c.peer FROM xp JOIN {_CHECK_KEYS_SQL} c USING (check_id) WHERE c.task = 'DO1_linux_box'
"""

LUCKY_DAYS_AS_CODED_SQL = f"""
SELECT c."date" AS day FROM xp x
JOIN {_CHECK_KEYS_SQL} c USING (check_id)
JOIN tasks t ON t.title = c.task
JOIN p2p s ON s.check_id = x.check_id AND s.state = 'Success'
WHERE c."date" IS NOT NULL AND 5 * x.xp_amount >= 4 * t.max_xp
GROUP BY 1 HAVING count(*) >= 3
"""

TOP_XP_PEER_SQL = f"""
SELECT c.peer, CAST(coalesce(sum(x.xp_amount), 0) AS BIGINT) AS xp
FROM xp x JOIN {_CHECK_KEYS_SQL} c USING (check_id)
GROUP BY c.peer ORDER BY xp DESC, c.peer LIMIT 1
"""
