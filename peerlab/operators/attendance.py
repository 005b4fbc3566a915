"""Campus door-log operators.

``time_tracking`` holds one row per pass through the door: state 1 came in,
state 2 went out. Per peer and day the rows are ordered by time, then id. A day of
the shared door account can hold a large part of the log, so the busiest
peer-days are followed in several parts of the day, each in its own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.columns import percent_half_up, seconds_of_day
from peerlab.functions.ordering import DEFAULT_BLOCK, HASHES, TASK_ROWS, previous_max, tasks_for
from peerlab.schemas import ENTRY, EXIT


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def door_passes(time_tracking: DataFrame, shares: int = 1000, task_rows: int = TASK_ROWS) -> DataFrame:
    """Entries and exits with a time, each exact repeated row once, with the next pass of the same peer-day.

    ``next_time`` and ``next_state`` are those of the next row in (time, id) order, null for the last one.

    Peer-days with more than one in ``shares`` of all rows are cut into equal parts of
    the day, the more passes the more parts. There are fewer than ``shares`` of them with
    at most twice as many parts, which bounds both broadcasts at any size of the log. They are looked for
    only among rows that share the hash of a busy one, so no task holds all peer-days. One
    exchange serves the removal of repeated rows and the window, with about ``task_rows`` rows in a task, and a task per core at least.
    ``part`` is the part of the peer-day that the row is in.
    """
    day = ["peer", "date"]
    passes = time_tracking.where(F.col("state").isin(ENTRY, EXIT) & F.col("time").isNotNull())
    rows = time_tracking.count()
    portion = F.col("n") * shares / F.lit(rows)
    place = F.pmod(F.hash(*day), F.lit(HASHES))
    crowded = passes.groupBy(place.alias("at")).agg(F.count(F.lit(1)).alias("n")).where(portion > 1).select("at")
    sizes = passes.join(F.broadcast(crowded), place == F.col("at"), "left_semi").groupBy(*day).agg(F.count(F.lit(1)).alias("n"))
    busy = F.broadcast(sizes.select(*day, F.ceil(portion).alias("parts")).where("parts > 1"))
    part = F.floor(seconds_of_day("time") * F.col("parts") / 86400)
    parted = passes.join(busy, day, "left").withColumn("part", F.coalesce(part, F.lit(0))).drop("parts")
    following = (passes.join(busy, day).groupBy(*day, part.alias("part")).agg(F.min(F.struct("time", "id", "state")).alias("head"))
                 .select(*day, "part", F.lead("head").over(Window.partitionBy(*day).orderBy("part")).alias("later")))
    within = Window.partitionBy(*day, "part").orderBy("time", "id")
    tasks = max(tasks_for(rows, task_rows), time_tracking.sparkSession.sparkContext.defaultParallelism)
    return (parted.repartition(tasks, *day, "part").distinct()
            .withColumn("next", F.lead(F.struct("time", "state")).over(within))
            .join(F.broadcast(following), [*day, "part"], "left")
            .select(*time_tracking.columns, F.coalesce("next.time", "later.time").alias("next_time"),
                    F.coalesce("next.state", "later.state").alias("next_state"), "part"))


def campus_exits(time_tracking: DataFrame) -> DataFrame:
    """Every exit followed by another pass the same day, with the time away.

    An exit is a state-2 row that is not the last row of its peer-day; the
    return is the next row in (time, id) order, whatever its state.
    """
    return (door_passes(time_tracking).where((F.col("state") == EXIT) & F.col("next_time").isNotNull())
            .select(F.col("id").alias("exit_id"), "peer", "date",
                    F.col("time").alias("left_at"), F.col("next_time").alias("returned_at"),
                    (seconds_of_day("next_time") - seconds_of_day("time")).cast("int")
                    .alias("away_seconds")))


def stayed_all_day(time_tracking: DataFrame, day: str | dt.date = "2024-01-15") -> DataFrame:
    """Peers who came in on ``day`` and made no exit before their last departure."""
    d = F.lit(_as_date(day))
    that_day = time_tracking.where(F.col("date") == d)
    entrants = that_day.where(F.col("state") == ENTRY).select("peer").distinct()
    leavers = campus_exits(that_day).select("peer")
    return entrants.join(leavers, "peer", "left_anti")


def stayed_all_day_as_coded(time_tracking: DataFrame, day: str | dt.date = "2024-01-15") -> DataFrame:
    """Peers with an entry on ``day`` and no departure row at all that day."""
    return (time_tracking.where(F.col("date") == F.lit(_as_date(day)))
            .groupBy("peer")
            .agg(F.count_if(F.col("state") == ENTRY).alias("entries"),
                 F.count_if(F.col("state") == EXIT).alias("exits"))
            .where((F.col("entries") > 0) & (F.col("exits") == 0))
            .select("peer"))


def early_arrivers(time_tracking: DataFrame, t: str = "09:00:00", m: int = 3) -> DataFrame:
    """Peers with at least ``m`` entries strictly before time of day ``t``."""
    return (time_tracking
            .where((F.col("state") == ENTRY) & F.col("time").isNotNull() & (F.col("time") < F.lit(t)))
            .distinct()
            .groupBy("peer").count()
            .where(F.col("count") >= m)
            .select("peer"))


def early_arrivers_as_coded(time_tracking: DataFrame, t: str = "09:00:00", m: int = 3) -> DataFrame:
    """Peers with at least ``m`` door rows of either kind before ``t``, repeats counted."""
    return (time_tracking
            .where(F.col("time").isNotNull() & (F.col("time") < F.lit(t)))
            .groupBy("peer").count()
            .where(F.col("count") >= m)
            .select("peer"))


def _window_start(as_of: dt.date, n: int) -> dt.date:
    return as_of - dt.timedelta(days=n - 1)


def frequent_leavers(time_tracking: DataFrame, n: int = 30, m: int = 2,
                     as_of: str | dt.date = "2024-12-28") -> DataFrame:
    """Peers with more than ``m`` exits on the ``n`` days ending at ``as_of``.

    The day range is a plain range on ``date``, so it reaches the Parquet scan.
    """
    end = _as_date(as_of)
    recent = time_tracking.where(F.col("date").between(F.lit(_window_start(end, n)), F.lit(end)))
    return (campus_exits(recent).groupBy("peer").count()
            .where(F.col("count") > m).select("peer"))


def frequent_leavers_as_coded(time_tracking: DataFrame, n: int = 30, m: int = 2,
                              as_of: str | dt.date = "2024-12-28") -> DataFrame:
    """Peers with at least ``m`` departure rows on one day after ``as_of - n``,
    once per distinct qualifying daily count."""
    end = _as_date(as_of)
    return (time_tracking
            .where((F.col("state") == EXIT) & (F.col("date") >= F.lit(_window_start(end, n))))
            .groupBy("peer", "date").count()
            .where(F.col("count") >= m)
            .select("peer", "count").distinct()
            .select("peer"))


def early_entry_share(time_tracking: DataFrame, peers: DataFrame) -> DataFrame:
    """Per birth month, the percent of those peers' entries made before noon.

    Entries are counted per peer before the join, so a peer with a huge door log
    reaches the join as a single row.
    """
    per_peer = (time_tracking
                .where((F.col("state") == ENTRY) & F.col("time").isNotNull())
                .distinct()
                .groupBy("peer")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("time") < F.lit("12:00:00")).alias("k")))
    born = peers.where(F.col("birthday").isNotNull()).select(
        F.col("nickname").alias("peer"), "birthday")
    return (per_peer.join(born, "peer")
            .groupBy(F.date_format("birthday", "MMMM").alias("month"))
            .agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
            .select("month", percent_half_up("k", "n").alias("early_entries")))


def early_entry_share_as_coded(time_tracking: DataFrame, peers: DataFrame) -> DataFrame:
    """Per event month (``yyyy-MM``), the share of door rows before noon among rows
    in the peer's birth month; either state counts and repeats add."""
    per_peer = (time_tracking.where(F.col("time").isNotNull())
                .groupBy("peer", F.date_format("date", "yyyy-MM").alias("month"),
                         F.month("date").alias("event_month"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("time") < F.lit("12:00:00")).alias("k")))
    born = peers.where(F.col("birthday").isNotNull()).select(
        F.col("nickname").alias("peer"), F.month("birthday").alias("event_month"))
    return (per_peer.join(born, ["peer", "event_month"])
            .groupBy("month")
            .agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
            .select("month", percent_half_up("k", "n").alias("early_entries")))


def _visits(time_tracking: DataFrame) -> DataFrame:
    """Passes with the next pass of the same peer-day; ``visit`` marks an entry
    directly followed by an exit."""
    visit = (F.col("state") == ENTRY) & F.coalesce(F.col("next_state") == EXIT, F.lit(False))
    return door_passes(time_tracking).withColumn("visit", visit)


def daily_campus_time(time_tracking: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Per peer-day with any pass: visits, seconds inside and unmatched passes.

    Parts of a peer-day are summed where they are, then together in tasks of about ``task_rows`` of them at most.
    """
    v = _visits(time_tracking)
    length = seconds_of_day("next_time") - seconds_of_day("time")
    return (v.groupBy("peer", "date", "part")
            .agg(F.count_if("visit").alias("visits"),
                 F.sum(F.when(F.col("visit"), length)).alias("seconds_inside"),
                 F.count(F.lit(1)).alias("passes"))
            .repartition(tasks_for(time_tracking.count(), task_rows), "peer", "date")
            .groupBy("peer", "date").agg(*(F.sum(c).alias(c) for c in ("visits", "seconds_inside", "passes")))
            .select("peer", "date",
                    F.col("visits").cast("int").alias("visits"),
                    F.coalesce(F.col("seconds_inside"), F.lit(0)).cast("long").alias("seconds_inside"),
                    (F.col("passes") - 2 * F.col("visits")).cast("int").alias("unmatched")))


def campus_occupancy_hourly(time_tracking: DataFrame) -> DataFrame:
    """Distinct peers present during each hour of each day.

    A visit [in, out] covers hour h when in < (h+1):00 and out > h:00, which is
    h from floor(in / 3600) to ceil(out / 3600) - 1. The hours of a peer-day are the bits
    of one number, so each peer-day is exchanged as one small row.
    """
    v = _visits(time_tracking).where("visit")
    v = v.select("peer", "date", F.floor(seconds_of_day("time") / 3600).cast("int").alias("lo"),
                 (F.ceil(seconds_of_day("next_time") / 3600) - 1).cast("int").alias("hi"))
    present = F.when(F.col("hi") >= F.col("lo"), F.expr("shiftleft(2L, hi) - shiftleft(1L, lo)")).otherwise(F.lit(0))
    hours = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("hours", h) == 1)
    return (v.groupBy("peer", "date").agg(F.bit_or(present).alias("hours"))
            .select(F.col("date").alias("day"), F.explode(hours).alias("hour"), F.col("peer").isNotNull().alias("named"))
            .groupBy("day", "hour")
            .agg(F.count_if("named").alias("peers_present")))


def approx_daily_visitors(time_tracking: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Sketch estimate of distinct entering peers per day.

    A DataSketches HLL sketch per day is built map-side and merged, so no task
    ever holds a day's peers. While a day is small the sketch keeps exact
    coupons, so small days come out exact. Large days have a relative standard
    error of about 1.04 / sqrt(2^lg_config_k), 0.8% at the default. Repeated
    rows and repeated entries of one peer hash to the same coupon.
    """
    return (time_tracking.where(F.col("state") == ENTRY)
            .groupBy(F.col("date").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("peer", lg_config_k)).cast("double")
                 .alias("visitors_estimate")))


def approx_away_time_quantiles(time_tracking: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact exit count and approximate median and 90th percentile of time away per day.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose rank
    error is at most n / ``accuracy``.
    """
    q = F.percentile_approx("away_seconds", [0.5, 0.9], accuracy)
    return (campus_exits(time_tracking)
            .groupBy(F.col("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("exits"), q.alias("q"))
            .select("day", "exits",
                    F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90")))


def late_door_rows(time_tracking: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Rows whose date is before the latest date of rows that arrived earlier.

    Arrival order is id order. The running maximum is taken per block of ids,
    plus a prefix maximum over one summary row per block, instead of one window
    over the whole log.
    """
    rows = time_tracking.select("id", "peer", "date").distinct()
    with_max = previous_max(rows, "id", "date", "latest_before", block_size)
    return (with_max.where(F.col("date") < F.col("latest_before"))
            .select("id", "peer", "date",
                    F.datediff("latest_before", "date").cast("int").alias("days_late")))


def _secs_sql(c: str) -> str:
    return (f"(CAST(substr({c}, 1, 2) AS INTEGER) * 3600 + CAST(substr({c}, 4, 2) AS INTEGER) * 60"
            f" + CAST(substr({c}, 7, 2) AS INTEGER))")


DOOR_PASSES_SQL = """SELECT DISTINCT * FROM time_tracking WHERE state IN (1, 2) AND "time" IS NOT NULL"""

CAMPUS_EXITS_SQL = f"""
WITH o AS (
  SELECT *, lead("time") OVER (PARTITION BY peer, "date" ORDER BY "time", id) AS returned_at
  FROM ({DOOR_PASSES_SQL}))
SELECT id AS exit_id, peer, "date", "time" AS left_at, returned_at,
       CAST({_secs_sql('returned_at')} - {_secs_sql('"time"')} AS INTEGER) AS away_seconds
FROM o WHERE state = 2 AND returned_at IS NOT NULL
"""

STAYED_ALL_DAY_SQL = f"""
SELECT DISTINCT peer FROM time_tracking WHERE "date" = DATE '2024-01-15' AND state = 1
EXCEPT
SELECT peer FROM ({CAMPUS_EXITS_SQL}) e WHERE "date" = DATE '2024-01-15'
"""

STAYED_ALL_DAY_AS_CODED_SQL = """
SELECT peer FROM time_tracking WHERE "date" = DATE '2024-01-15' GROUP BY peer
HAVING count(*) FILTER (WHERE state = 1) > 0 AND count(*) FILTER (WHERE state = 2) = 0
"""

EARLY_ARRIVERS_SQL = """
SELECT peer FROM (SELECT DISTINCT * FROM time_tracking
                  WHERE state = 1 AND "time" IS NOT NULL AND "time" < '09:00:00')
GROUP BY peer HAVING count(*) >= 3
"""

EARLY_ARRIVERS_AS_CODED_SQL = """
SELECT peer FROM time_tracking WHERE "time" IS NOT NULL AND "time" < '09:00:00'
GROUP BY peer HAVING count(*) >= 3
"""

FREQUENT_LEAVERS_SQL = f"""
SELECT peer FROM ({CAMPUS_EXITS_SQL}) e
WHERE DATE '2024-12-28' - "date" >= 0 AND DATE '2024-12-28' - "date" < 30
GROUP BY peer HAVING count(*) > 2
"""

FREQUENT_LEAVERS_AS_CODED_SQL = """
SELECT peer FROM (
  SELECT DISTINCT peer, count(*) AS n FROM time_tracking
  WHERE state = 2 AND DATE '2024-12-28' - "date" < 30
  GROUP BY peer, "date" HAVING count(*) >= 2)
"""

EARLY_ENTRY_SHARE_SQL = """
WITH e AS (SELECT DISTINCT * FROM time_tracking WHERE state = 1 AND "time" IS NOT NULL),
g AS (SELECT strftime(p.birthday, '%B') AS month, count(*) AS n,
             count(*) FILTER (WHERE e."time" < '12:00:00') AS k
      FROM e JOIN peers p ON p.nickname = e.peer
      WHERE p.birthday IS NOT NULL GROUP BY 1)
SELECT month, CAST((200 * k + n) // (2 * n) AS INTEGER) AS early_entries FROM g
"""

EARLY_ENTRY_SHARE_AS_CODED_SQL = """
WITH g AS (
  SELECT strftime(t."date", '%Y-%m') AS month, count(*) AS n,
         count(*) FILTER (WHERE t."time" < '12:00:00') AS k
  FROM time_tracking t JOIN peers p ON p.nickname = t.peer
  WHERE t."time" IS NOT NULL AND p.birthday IS NOT NULL
    AND month(t."date") = month(p.birthday)
  GROUP BY 1)
SELECT month, CAST((200 * k + n) // (2 * n) AS INTEGER) AS early_entries FROM g
"""

_VISITS_SQL = f"""
SELECT *,
  lead(state) OVER (PARTITION BY peer, "date" ORDER BY "time", id) AS next_state,
  lead("time") OVER (PARTITION BY peer, "date" ORDER BY "time", id) AS next_time
FROM ({DOOR_PASSES_SQL})
"""

DAILY_CAMPUS_TIME_SQL = f"""
WITH v AS (SELECT *, coalesce(state = 1 AND next_state = 2, false) AS visit FROM ({_VISITS_SQL}))
SELECT peer, "date",
       CAST(count(*) FILTER (WHERE visit) AS INTEGER) AS visits,
       CAST(coalesce(sum(CASE WHEN visit THEN {_secs_sql('next_time')} - {_secs_sql('"time"')} END), 0)
            AS BIGINT) AS seconds_inside,
       CAST(count(*) - 2 * count(*) FILTER (WHERE visit) AS INTEGER) AS unmatched
FROM v GROUP BY peer, "date"
"""

CAMPUS_OCCUPANCY_HOURLY_SQL = f"""
WITH v AS (SELECT peer, "date", {_secs_sql('"time"')} AS t_in, {_secs_sql('next_time')} AS t_out
           FROM ({_VISITS_SQL}) WHERE state = 1 AND next_state = 2),
h AS (SELECT range AS hour FROM range(0, 24))
SELECT v."date" AS day, CAST(h.hour AS INTEGER) AS hour, count(DISTINCT v.peer) AS peers_present
FROM v JOIN h ON v.t_in < (h.hour + 1) * 3600 AND v.t_out > h.hour * 3600
GROUP BY 1, 2
"""

LATE_DOOR_ROWS_SQL = """
WITH r AS (SELECT DISTINCT id, peer, "date" FROM time_tracking),
m AS (SELECT *, max("date") OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM r)
SELECT id, peer, "date", CAST("latest" - "date" AS INTEGER) AS days_late FROM m WHERE "date" < latest
"""
