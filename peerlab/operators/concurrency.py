"""Reviews that one reviewer held at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlab.schemas import REVIEW_STATES


def finished_reviews(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Dated checks with one Start and one later verdict by the same reviewer:
    ``(check_id, checking_peer, date, started, ended)``."""
    start = F.col("state") == "Start"
    events = (p2p.where(F.col("state").isin(*REVIEW_STATES)).distinct().groupBy("check_id")
              .agg(F.count_if(start).alias("starts"), F.count(F.lit(1)).alias("events"),
                   F.count("checking_peer").alias("named"), F.min("checking_peer").alias("checking_peer"),
                   F.max("checking_peer").alias("other"), F.min(F.when(start, F.col("time"))).alias("started"),
                   F.min(F.when(~start, F.col("time"))).alias("ended"))
              .where("starts = 1 AND events = 2 AND named = 2 AND checking_peer = other AND started < ended"))
    dated = checks.where(F.col("date").isNotNull()).select(F.col("id").alias("check_id"), "date").distinct()
    return events.join(dated, "check_id").select("check_id", "checking_peer", "date", "started", "ended")


def overlapping_reviews(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Reviews that overlap others of the same reviewer and day, and how many.

    No pairs are formed. A review overlaps those that started before its end, less those
    that had ended by its start, less itself. Both numbers are running counts over the distinct
    times of a reviewer's day, so a window holds at most one row per second of the day.
    """
    reviews = finished_reviews(p2p, checks)
    day = ["checking_peer", "date"]
    moments = (reviews.select(*day, F.expr("stack(2, started, 1, 0, ended, 0, 1) AS (time, starts, ends)"))
               .groupBy(*day, "time").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))
    sofar = Window.partitionBy(*day).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = moments.select(*day, "time", (F.sum("starts").over(sofar) - F.col("starts")).alias("begun"),
                            F.sum("ends").over(sofar).alias("over"))
    at_start = counts.select(*day, F.col("time").alias("started"), "over")
    at_end = counts.select(*day, F.col("time").alias("ended"), "begun")
    return (reviews.join(at_start, [*day, "started"]).join(at_end, [*day, "ended"])
            .select("check_id", *day, (F.col("begun") - F.col("over") - 1).alias("overlaps")).where("overlaps > 0"))


OVERLAPPING_REVIEWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM p2p WHERE state IN ('Start', 'Success', 'Failure')),
r AS (SELECT s.check_id, s.checking_peer, c."date", s."time" AS a, v."time" AS b
      FROM e s JOIN e v ON v.check_id = s.check_id AND v.checking_peer = s.checking_peer AND v.state <> 'Start' AND s."time" < v."time"
      JOIN (SELECT DISTINCT id, "date" FROM checks WHERE "date" IS NOT NULL) c ON c.id = s.check_id
      WHERE s.state = 'Start' AND s.check_id IN (SELECT check_id FROM e GROUP BY 1 HAVING count(*) = 2))
SELECT x.check_id, x.checking_peer, x."date", count(*) AS overlaps
FROM r x JOIN r y ON x.checking_peer = y.checking_peer AND x."date" = y."date" AND x.check_id <> y.check_id AND x.a < y.b AND y.a < x.b
GROUP BY 1, 2, 3
"""
