"""Peer-point ledger operators.

Each review moves one point from the reviewed peer to the reviewer. The stored
ledger ``transferred_points`` keeps one row per (reviewer, reviewed) pair, though
real data splits some pairs over two rows and holds self pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlab.schemas import VERDICTS


def net_transfers(transferred_points: DataFrame) -> DataFrame:
    """Per ledger row, its points minus those of each reverse-pair row.

    A row with no reverse row keeps its amount; repeats are kept, and a self row
    pairs with every self row of its peer.
    """
    a = transferred_points.select(F.col("checking_peer").alias("peer1"),
                                  F.col("checked_peer").alias("peer2"),
                                  F.col("points_amount").alias("a_points"))
    b = transferred_points.select(F.col("checked_peer").alias("peer1"),
                                  F.col("checking_peer").alias("peer2"),
                                  F.col("points_amount").alias("b_points"))
    return (a.join(b, ["peer1", "peer2"], "left")
            .select("peer1", "peer2",
                    (F.col("a_points").cast("long") - F.coalesce(F.col("b_points"), F.lit(0)).cast("long"))
                    .alias("points_amount")))


def _credits_and_debits(pairs: DataFrame, giver: str, taker: str, amount: str) -> DataFrame:
    """Each row as a credit to ``taker`` and a debit to ``giver``, via one ``stack``."""
    return pairs.select(F.expr(
        f"stack(2, `{taker}`, CAST(`{amount}` AS BIGINT), `{giver}`, -CAST(`{amount}` AS BIGINT))"
        " AS (peer, delta)"))


def points_change(transferred_points: DataFrame) -> DataFrame:
    """Points earned minus points paid per peer named in the ledger, most gained first."""
    moves = _credits_and_debits(transferred_points, "checked_peer", "checking_peer", "points_amount")
    return (moves.groupBy("peer").agg(F.sum("delta").alias("points_change"))
            .orderBy(F.desc("points_change"), "peer"))


def points_change_from_net(transferred_points: DataFrame, transfers: DataFrame | None = None) -> DataFrame:
    """Points change computed from the non-negative net transfers between two peers.

    ``transfers`` may hold the ledger's net transfers if they are known already.
    """
    net = ((transfers or net_transfers(transferred_points))
           .where((F.col("points_amount") >= 0) & (F.col("peer1") != F.col("peer2"))))
    moves = _credits_and_debits(net, "peer2", "peer1", "points_amount")
    return (moves.groupBy("peer").agg(F.sum("delta").alias("points_change"))
            .orderBy(F.desc("points_change"), "peer"))


def review_events(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Distinct review events of known checks, with the reviewed peer.

    Returns ``(id, check_id, checking_peer, checked_peer, state, time)``.
    """
    reviewed = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).distinct()
    return p2p.distinct().join(reviewed, "check_id")


def pair_counts(events: DataFrame, name: str) -> DataFrame:
    return events.groupBy("checking_peer", "checked_peer").agg(F.count(F.lit(1)).alias(name))


def rebuild_ledger(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """The ledger recomputed as the number of finished reviews per pair."""
    finished = review_events(p2p, checks).where(F.col("state").isin(*VERDICTS))
    return pair_counts(finished, "points_amount")


def as_stored(ledger: DataFrame) -> DataFrame:
    """A ledger in the stored table's form: ids that are unique within it, and its number type."""
    return ledger.select((F.monotonically_increasing_id() + 1).alias("id"), "checking_peer", "checked_peer",
                         F.col("points_amount").cast("int").alias("points_amount"))


def started_ledger(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """The ledger as the number of started reviews per pair."""
    started = review_events(p2p, checks).where(F.col("state") == "Start")
    return pair_counts(started, "points_amount")


def ledger_reconciliation(transferred_points: DataFrame, p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Pairs where the stored ledger, started reviews and finished reviews disagree.

    The three per-pair counts come from one pass over the review events and one
    over the ledger, then a single full outer join on the pair.
    """
    keys = ["checking_peer", "checked_peer"]
    stored = transferred_points.groupBy(*keys).agg(F.sum("points_amount").cast("long").alias("stored"))
    counted = (review_events(p2p, checks).groupBy(*keys)
               .agg(F.count_if(F.col("state") == "Start").alias("started"),
                    F.count_if(F.col("state").isin(*VERDICTS)).alias("finished")))
    both = stored.join(counted, keys, "full")
    s, st, fi = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("stored", "started", "finished"))
    return (both.select(*keys, s.alias("stored"), st.alias("started"), fi.alias("finished"))
            .where((F.col("stored") != F.col("started")) | (F.col("started") != F.col("finished"))))


def mutual_review_pairs(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Unordered pairs of peers who each started a review of the other.

    Reviews are counted per ordered pair first; the pair is then keyed by its two
    names in code-point order, so one aggregation finds both directions.
    """
    started = (review_events(p2p, checks)
               .where((F.col("state") == "Start") & (F.col("checking_peer") != F.col("checked_peer"))))
    directed = pair_counts(started, "n")
    a = F.least("checking_peer", "checked_peer")
    b = F.greatest("checking_peer", "checked_peer")
    return (directed.groupBy(a.alias("peer_a"), b.alias("peer_b"))
            .agg(F.sum(F.when(F.col("checking_peer") == a, F.col("n"))).alias("a_reviewed_b"),
                 F.sum(F.when(F.col("checking_peer") == b, F.col("n"))).alias("b_reviewed_a"))
            .where(F.col("a_reviewed_b").isNotNull() & F.col("b_reviewed_a").isNotNull())
            .select("peer_a", "peer_b", F.col("a_reviewed_b").cast("long"), F.col("b_reviewed_a").cast("long")))


def reviewer_balance(p2p: DataFrame, checks: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Reviews started by each peer minus those started of the peer's own checks, both days included."""
    dated = (checks.where(F.col("date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
             .select(F.col("id").alias("check_id"), F.col("peer").alias("received_by")).distinct())
    pairs = (p2p.where(F.col("state") == "Start").distinct().join(dated, "check_id")
             .groupBy("checking_peer", "received_by").agg(F.count(F.lit(1)).alias("n")))
    sides = F.array(F.struct(F.col("checking_peer").alias("peer"), F.col("n").alias("given"), F.lit(0).cast("long").alias("received")),
                    F.struct(F.col("received_by").alias("peer"), F.lit(0).cast("long").alias("given"), F.col("n").alias("received")))
    return (pairs.select(F.inline(sides)).where(F.col("peer").isNotNull())
            .groupBy("peer").agg(F.sum("given").alias("given"), F.sum("received").alias("received"))
            .withColumn("balance", F.col("given") - F.col("received")))


NET_TRANSFERS_SQL = """
SELECT a.checking_peer AS peer1, a.checked_peer AS peer2,
       CAST(a.points_amount - coalesce(b.points_amount, 0) AS BIGINT) AS points_amount
FROM transferred_points a LEFT JOIN transferred_points b
  ON b.checking_peer = a.checked_peer AND b.checked_peer = a.checking_peer
"""

POINTS_CHANGE_SQL = """
SELECT peer, CAST(sum(delta) AS BIGINT) AS points_change FROM (
  SELECT checking_peer AS peer, points_amount AS delta FROM transferred_points
  UNION ALL SELECT checked_peer, -points_amount FROM transferred_points)
GROUP BY peer
"""

POINTS_CHANGE_FROM_NET_SQL = f"""
SELECT peer, CAST(sum(delta) AS BIGINT) AS points_change FROM (
  SELECT peer1 AS peer, points_amount AS delta FROM ({NET_TRANSFERS_SQL}) n
  WHERE points_amount >= 0 AND peer1 <> peer2
  UNION ALL
  SELECT peer2, -points_amount FROM ({NET_TRANSFERS_SQL}) n
  WHERE points_amount >= 0 AND peer1 <> peer2)
GROUP BY peer
"""

_REVIEW_EVENTS_SQL = """
SELECT e.*, c.peer AS checked_peer FROM (SELECT DISTINCT * FROM p2p) e
JOIN (SELECT DISTINCT id, peer FROM checks) c ON c.id = e.check_id
"""

REBUILD_LEDGER_SQL = f"""
SELECT checking_peer, checked_peer, count(*) AS points_amount FROM ({_REVIEW_EVENTS_SQL})
WHERE state IN ('Success', 'Failure') GROUP BY 1, 2
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH s AS (SELECT checking_peer, checked_peer, CAST(sum(points_amount) AS BIGINT) AS stored
           FROM transferred_points GROUP BY 1, 2),
c AS (SELECT checking_peer, checked_peer,
             count(*) FILTER (WHERE state = 'Start') AS started,
             count(*) FILTER (WHERE state IN ('Success', 'Failure')) AS finished
      FROM ({_REVIEW_EVENTS_SQL}) GROUP BY 1, 2),
j AS (SELECT coalesce(s.checking_peer, c.checking_peer) AS checking_peer,
             coalesce(s.checked_peer, c.checked_peer) AS checked_peer,
             CAST(coalesce(stored, 0) AS BIGINT) AS stored,
             CAST(coalesce(started, 0) AS BIGINT) AS started,
             CAST(coalesce(finished, 0) AS BIGINT) AS finished
      FROM s FULL JOIN c ON s.checking_peer = c.checking_peer AND s.checked_peer = c.checked_peer)
SELECT * FROM j WHERE NOT (stored = started AND started = finished)
"""

MUTUAL_REVIEW_PAIRS_SQL = f"""
WITH d AS (SELECT checking_peer, checked_peer, count(*) AS n FROM ({_REVIEW_EVENTS_SQL})
           WHERE state = 'Start' AND checking_peer <> checked_peer GROUP BY 1, 2)
SELECT x.checking_peer AS peer_a, x.checked_peer AS peer_b,
       x.n AS a_reviewed_b, y.n AS b_reviewed_a
FROM d x JOIN d y ON y.checking_peer = x.checked_peer AND y.checked_peer = x.checking_peer
WHERE x.checking_peer < x.checked_peer
"""
