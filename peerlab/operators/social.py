"""Friendship and recommendation graphs.

Friendship is mutual but stored one way; recommendations say "get reviewed by
this peer". Both are edge tables, so the operators are joins and aggregations
on edge endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.functions.components import connected_components


def friend_edges(friends: DataFrame) -> DataFrame:
    """Both directions of every friendship, deduplicated: ``(peer, friend)``."""
    fwd = friends.select(F.col("peer_1").alias("peer"), F.col("peer_2").alias("friend"))
    back = friends.select(F.col("peer_2").alias("peer"), F.col("peer_1").alias("friend"))
    return fwd.unionByName(back).distinct()


def _candidates(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """(peer, friend, candidate): a friend of the peer recommends the candidate."""
    recs = (recommendations
            .select(F.col("peer").alias("friend"), "recommended_peer").distinct())
    return (friend_edges(friends).join(recs, "friend")
            .where(F.col("recommended_peer") != F.col("peer")))


def recommended_reviewer(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per peer, the candidate recommended by the most distinct friends.

    Ties go to the smallest name. The pick is an aggregate, ``min`` over
    ``(-votes, name)``, so it combines map-side and needs no window.
    """
    votes = (_candidates(friends, recommendations)
             .groupBy("peer", "recommended_peer").agg(F.count(F.lit(1)).alias("votes")))
    best = F.min(F.struct(F.negative("votes").alias("neg_votes"), F.col("recommended_peer").alias("name")))
    return (votes.groupBy("peer").agg(best.alias("best"))
            .select("peer", F.col("best.name").alias("recommended_peer")))


def recommended_reviewer_as_coded(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Every candidate recommended by some friend of the peer, unranked."""
    return _candidates(friends, recommendations).select("peer", "recommended_peer").distinct()


def recommendation_popularity(recommendations: DataFrame, friends: DataFrame) -> DataFrame:
    """Per recommended peer: distinct recommenders, and how many are friends."""
    recs = (recommendations.where(F.col("peer") != F.col("recommended_peer"))
            .select(F.col("recommended_peer").alias("target"), F.col("peer").alias("recommender"))
            .distinct())
    known = (friend_edges(friends)
             .select(F.col("peer").alias("target"), F.col("friend").alias("recommender"),
                     F.lit(True).alias("is_friend")))
    return (recs.join(known, ["target", "recommender"], "left")
            .groupBy(F.col("target").alias("peer"))
            .agg(F.count(F.lit(1)).alias("recommenders"),
                 F.count_if(F.coalesce(F.col("is_friend"), F.lit(False))).alias("friend_recommenders")))


def friend_circles(friends: DataFrame) -> DataFrame:
    """Connected components of the friendship graph, named by their smallest member.

    Peers whose only friend is themselves form a circle of one.
    """
    linked = connected_components(friends, "peer_1", "peer_2")
    names = friend_edges(friends).select("peer").distinct()
    circles = (names.join(linked.withColumnRenamed("node", "peer"), "peer", "left")
               .select("peer", F.coalesce("component", "peer").alias("circle")))
    sizes = circles.groupBy("circle").agg(F.count(F.lit(1)).alias("circle_size"))
    return circles.join(sizes, "circle").select("peer", "circle", "circle_size")


FRIEND_EDGES_SQL = """
SELECT peer_1 AS peer, peer_2 AS friend FROM friends
UNION SELECT peer_2, peer_1 FROM friends
"""

_CANDIDATES_SQL = f"""
SELECT e.peer, e.friend, r.recommended_peer
FROM ({FRIEND_EDGES_SQL}) e
JOIN (SELECT DISTINCT peer, recommended_peer FROM recommendations) r ON r.peer = e.friend
WHERE r.recommended_peer <> e.peer
"""

RECOMMENDED_REVIEWER_SQL = f"""
WITH v AS (SELECT peer, recommended_peer, count(DISTINCT friend) AS votes FROM ({_CANDIDATES_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY peer ORDER BY votes DESC, recommended_peer) AS rn FROM v)
SELECT peer, recommended_peer FROM r WHERE rn = 1
"""

RECOMMENDED_REVIEWER_AS_CODED_SQL = f"""
SELECT DISTINCT peer, recommended_peer FROM ({_CANDIDATES_SQL})
"""

RECOMMENDATION_POPULARITY_SQL = f"""
WITH r AS (SELECT DISTINCT recommended_peer AS peer, peer AS recommender FROM recommendations
           WHERE peer <> recommended_peer)
SELECT r.peer, count(*) AS recommenders,
       count(*) FILTER (WHERE e.peer IS NOT NULL) AS friend_recommenders
FROM r LEFT JOIN ({FRIEND_EDGES_SQL}) e ON e.peer = r.peer AND e.friend = r.recommender
GROUP BY r.peer
"""

FRIEND_CIRCLES_SQL = f"""
WITH RECURSIVE e AS ({FRIEND_EDGES_SQL}),
reach(peer, member) AS (
  SELECT peer, peer FROM e
  UNION
  SELECT reach.peer, e.friend FROM reach JOIN e ON e.peer = reach.member),
c AS (SELECT peer, min(member) AS circle FROM reach GROUP BY peer)
SELECT peer, circle, count(*) OVER (PARTITION BY circle) AS circle_size FROM c
"""
