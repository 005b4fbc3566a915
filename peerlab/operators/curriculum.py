"""The prerequisite graph of tasks.

Every task names at most one parent task that must be passed first, so the
curriculum is a parent-pointer forest, except that real data also holds parents
missing from the table and cycles. Walks over it use pointer doubling: round k
knows every ancestor up to distance 2^k, so a chain of depth d takes
about log2(d) rounds of joins rather than d.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage
from peerlab.operators.outcomes import check_outcomes


def _parent_links(tasks: DataFrame) -> DataFrame:
    """(task, parent) where the parent is itself a task."""
    titles = tasks.select(F.col("title").alias("parent")).distinct()
    return (tasks.where(F.col("parent_task").isNotNull())
            .select(F.col("title").alias("task"), F.col("parent_task").alias("parent"))
            .distinct()
            .join(titles, "parent"))


def walk_ancestors(tasks: DataFrame, max_rounds: int = 64) -> DataFrame:
    """All nodes met walking parent links from each task: ``(task, ancestor, distance)``.

    ``distance`` is the first step at which the walk meets ``ancestor``. A task
    on a cycle meets itself again; those rows are kept (ancestor == task) so
    callers can find cycles. Doubling: with ``reach`` holding distances up to
    2^k and ``jump`` the exact 2^k-th ancestor, distances up to 2^(k+1) are
    ``jump`` followed by ``reach``. The loop ends when a round finds no new
    pair, which also ends walks that go round a cycle.
    """
    links = _parent_links(tasks)
    reach = cut_lineage(links.select("task", F.col("parent").alias("ancestor"), F.lit(1).alias("distance")))
    jump = links.select("task", F.col("parent").alias("via"))
    span = 1
    known = reach.count()
    for _ in range(max_rounds):
        further = (jump.join(reach.select(F.col("task").alias("via"), "ancestor", "distance"), "via")
                   .select("task", "ancestor", (F.col("distance") + span).alias("distance")))
        merged = cut_lineage(reach.unionByName(further)
                             .groupBy("task", "ancestor").agg(F.min("distance").alias("distance")))
        jump = cut_lineage(jump.join(jump.select(F.col("task").alias("via"), F.col("via").alias("next")), "via")
                           .select("task", F.col("next").alias("via")))
        span *= 2
        found = merged.count()
        reach = merged
        if found == known:
            return reach
        known = found
    raise RuntimeError(f"prerequisite walk did not settle in {max_rounds} rounds")


def task_ancestors(tasks: DataFrame) -> DataFrame:
    """Every direct or indirect prerequisite of every task, with its distance."""
    return (walk_ancestors(tasks).where(F.col("ancestor") != F.col("task"))
            .select("task", "ancestor", F.col("distance").cast("int")))


def prerequisite_cycles(tasks: DataFrame) -> DataFrame:
    """Tasks whose parent chain returns to them, with the length of that cycle."""
    return (walk_ancestors(tasks).where(F.col("ancestor") == F.col("task"))
            .select("task", F.col("distance").cast("int").alias("cycle_length")))


def prerequisite_depth(tasks: DataFrame) -> DataFrame:
    """Number of parent steps from each task to its root; unreachable tasks left out.

    A task is reachable when its walk ends at a root (a task with no parent):
    then its farthest ancestor is a root and the depth is that distance.
    """
    roots = tasks.where(F.col("parent_task").isNull()).select(F.col("title").alias("task")).distinct()
    farthest = (walk_ancestors(tasks).groupBy("task")
                .agg(F.max_by("ancestor", "distance").alias("top"), F.max("distance").alias("depth")))
    below = (farthest.join(roots.select(F.col("task").alias("top")), "top", "left_semi")
             .select("task", F.col("depth").cast("int").alias("prev_count")))
    return roots.select("task", F.lit(0).alias("prev_count")).unionByName(below)


def next_available_tasks(peers: DataFrame, tasks: DataFrame, checks: DataFrame,
                         p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per peer, the tasks not yet passed whose prerequisite is passed or absent.

    Roots pair with every peer through a null-safe join key. Each peer gets an
    extra "passed nothing" row (null task), which matches the null parent of
    the roots. The planner can then use an equi-join against the small tasks
    table, not a cross product.
    """
    names = peers.select(F.col("nickname").alias("peer")).distinct()
    passed = (check_outcomes(checks, p2p, verter).where(F.col("outcome") == "Success")
              .select("peer", "task").distinct()
              .join(names, "peer", "left_semi"))
    unlocked_by = passed.unionByName(names.select("peer", F.lit(None).cast("string").alias("task")))
    opens = tasks.select(F.col("title").alias("next_task"), F.col("parent_task").alias("needs")).distinct()
    candidates = (unlocked_by.join(opens, unlocked_by["task"].eqNullSafe(opens["needs"]))
                  .select("peer", F.col("next_task").alias("task")))
    return candidates.join(passed, ["peer", "task"], "left_anti").distinct()


def curriculum_funnel(tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per task with a prerequisite: peers who passed the prerequisite, and how many of them tried and passed the task."""
    attempted = (check_outcomes(checks, p2p, verter).groupBy("peer", "task")
                 .agg(F.bool_or(F.col("outcome") == "Success").alias("done")))
    links = tasks.where(F.col("parent_task").isNotNull()).select(F.col("title").alias("task"), "parent_task").distinct()
    unlocked = attempted.where("done").select("peer", F.col("task").alias("parent_task")).join(links, "parent_task")
    steps = (unlocked.join(attempted, ["peer", "task"], "left").groupBy("task", "parent_task")
             .agg(F.count(F.lit(1)).alias("unlocked"), F.count("done").alias("tried"), F.count_if("done").alias("passed")))
    return links.join(steps, ["task", "parent_task"], "left").na.fill(0, ["unlocked", "tried", "passed"])


_LINKS_SQL = """
SELECT t.title AS task, t.parent_task AS parent FROM tasks t
WHERE t.parent_task IN (SELECT title FROM tasks)
"""

WALK_ANCESTORS_SQL = f"""
WITH RECURSIVE l AS ({_LINKS_SQL}),
w(task, ancestor, distance) AS (
  SELECT task, parent, 1 FROM l
  UNION ALL
  SELECT w.task, l.parent, w.distance + 1 FROM w JOIN l ON l.task = w.ancestor
  WHERE w.distance < (SELECT count(*) FROM tasks) + 1)
SELECT task, ancestor, min(distance) AS distance FROM w GROUP BY 1, 2
"""

TASK_ANCESTORS_SQL = f"""
SELECT task, ancestor, CAST(distance AS INTEGER) AS distance FROM ({WALK_ANCESTORS_SQL}) a
WHERE ancestor <> task
"""

PREREQUISITE_CYCLES_SQL = f"""
SELECT task, CAST(distance AS INTEGER) AS cycle_length FROM ({WALK_ANCESTORS_SQL}) a
WHERE ancestor = task
"""

PREREQUISITE_DEPTH_SQL = f"""
WITH a AS ({WALK_ANCESTORS_SQL}),
f AS (SELECT task, arg_max(ancestor, distance) AS top, max(distance) AS depth FROM a GROUP BY task)
SELECT title AS task, 0 AS prev_count FROM tasks WHERE parent_task IS NULL
UNION ALL
SELECT f.task, CAST(f.depth AS INTEGER) FROM f JOIN tasks r ON r.title = f.top AND r.parent_task IS NULL
"""


def next_available_tasks_sql(from_outcomes: str) -> str:
    """Reference SQL (DuckDB) of :func:`next_available_tasks`; pairs every peer
    with every task, which only suits small test tables."""
    return f"""WITH o AS ({from_outcomes}),
passed AS (SELECT DISTINCT peer, task FROM o WHERE outcome = 'Success' AND peer IN (SELECT nickname FROM peers))
SELECT DISTINCT p.nickname AS peer, t.title AS task FROM peers p, tasks t
WHERE (p.nickname, t.title) NOT IN (SELECT peer, task FROM passed)
  AND (t.parent_task IS NULL OR (p.nickname, t.parent_task) IN (SELECT peer, task FROM passed))"""


def curriculum_funnel_sql(from_outcomes: str) -> str:
    """Reference SQL (DuckDB) of :func:`curriculum_funnel`."""
    return f"""WITH o AS ({from_outcomes}),
u AS (SELECT DISTINCT t.title, t.parent_task, o.peer FROM tasks t JOIN o ON o.task = t.parent_task AND o.outcome = 'Success')
SELECT t.title AS task, t.parent_task, count(u.peer) AS unlocked,
       count(*) FILTER (WHERE (u.peer, t.title) IN (SELECT (peer, task) FROM o)) AS tried,
       count(*) FILTER (WHERE (u.peer, t.title) IN (SELECT (peer, task) FROM o WHERE outcome = 'Success')) AS passed
FROM (SELECT DISTINCT title, parent_task FROM tasks WHERE parent_task IS NOT NULL) t
LEFT JOIN u USING (title, parent_task) GROUP BY 1, 2"""
