"""Taking in a batch of attempts, review events and XP awards as a whole.

Rows are judged parents first: a row that names a refused row is refused too. Each
table's decisions are written once, because the ledger, the later tables and the
report all build on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlab.functions.columns import as_text
from peerlab.functions.iteration import cut_lineage
from peerlab.operators.ledger import as_stored, points_change
from peerlab.operators.outcomes import check_outcomes
from peerlab.operators.writes import apply_point_transfers, raise_on_rejects
from peerlab.schemas import REVIEW_STATES, SCHEMAS, key_column
from peerlab.sources.store import VersionedStore

Tables = dict[str, DataFrame]
#: Tables that a batch brings rows for, parents first.
TAKEN_IN = ("checks", "p2p", "verter", "xp")


@dataclass
class Intake:
    """``accepted`` rows per table, the updated ``ledger``, refused rows with reasons, and a row per peer."""

    accepted: Tables
    ledger: DataFrame
    rejects: DataFrame
    standing: DataFrame


def _decide(rows: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """The table's columns and ``reason``, the first of the rules that refuses the row, written once."""
    columns = SCHEMAS[table].fieldNames()
    reason = F.when(reduce(or_, (F.col(c).isNull() for c in columns)), "null_value")
    for name, broken in rules.items():
        reason = reason.when(broken, name)
    return cut_lineage(rows.select(*columns, reason.alias("reason")))


def _names(parents: DataFrame, column: str, name: str) -> DataFrame:
    return parents.select(F.col(column).alias(name), F.lit(True).alias(f"known_{name}")).distinct()


def take_in(stored: Tables, batch: Tables) -> Intake:
    """Judge a batch against the tables stored before it.

    ``stored`` has all tables but the door log and friends; ``batch`` those of ``TAKEN_IN``.
    Exact repeated rows count once. Reasons, the first that applies: null_value, unknown_peer,
    unknown_task, unknown_check, bad_state, over_max, not_successful.
    """
    peers, tasks = stored["peers"], stored["tasks"]
    decided, accepted = {}, {}

    def settle(table: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        """Keep the decisions and return the stored and the accepted rows together."""
        decided[table] = _decide(rows, table, rules)
        accepted[table] = decided[table].where("reason IS NULL").drop("reason")
        return stored[table].select(*accepted[table].columns).unionByName(accepted[table])

    checks = settle("checks", batch["checks"].distinct().join(_names(peers, "nickname", "peer"), "peer", "left")
                    .join(_names(tasks, "title", "task"), "task", "left"),
                    {"unknown_peer": F.col("known_peer").isNull(), "unknown_task": F.col("known_task").isNull()})
    ids = _names(checks, "id", "check_id")
    no_check = {"unknown_check": F.col("known_check_id").isNull()}
    bad_state = {"bad_state": ~F.col("state").isin(*REVIEW_STATES)}
    reviewers = _names(peers, "nickname", "checking_peer")
    p2p = settle("p2p", batch["p2p"].distinct().join(ids, "check_id", "left").join(reviewers, "checking_peer", "left"),
                 {"unknown_peer": F.col("known_checking_peer").isNull()} | no_check | bad_state)
    verter = settle("verter", batch["verter"].distinct().join(ids, "check_id", "left"), no_check | bad_state)

    awards = batch["xp"].distinct()
    awarded = checks.join(awards.select(F.col("check_id").alias("id")), "id", "left_semi")
    caps = tasks.select(F.col("title").alias("task"), "max_xp").distinct()
    settle("xp", awards.join(check_outcomes(awarded, p2p, verter), "check_id", "left").join(caps, "task", "left"),
           {"unknown_check": F.col("outcome").isNull(), "over_max": F.col("xp_amount") > F.col("max_xp"),
            "not_successful": F.col("outcome") != "Success"})

    owners = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer")).distinct()
    started = accepted["p2p"].where(F.col("state") == "Start").join(owners, "check_id").select("checking_peer", "checked_peer")
    ledger = cut_lineage(as_stored(apply_point_transfers(stored["transferred_points"], started)))
    rejects = reduce(DataFrame.unionByName, (
        rows.where("reason IS NOT NULL").select(F.lit(table).alias("table_name"), as_text(key_column(table)).alias("row_key"), "reason")
        for table, rows in decided.items()))
    return Intake(accepted, ledger, rejects, _standing(peers, owners, stored["xp"], accepted, ledger))


def _standing(peers: DataFrame, owners: DataFrame, stored_xp: DataFrame, accepted: Tables, ledger: DataFrame) -> DataFrame:
    """Per row of ``peers``: checks and XP added, XP in total and points change. XP is summed per check before the join."""
    xp = (stored_xp.distinct().select("check_id", "xp_amount", F.lit(0).alias("new"))
          .unionByName(accepted["xp"].select("check_id", "xp_amount", F.col("xp_amount").alias("new")))
          .groupBy("check_id").agg(F.sum("xp_amount").alias("xp_total"), F.sum("new").alias("xp_added")).join(owners, "check_id"))
    parts = [accepted["checks"].groupBy("peer").agg(F.count(F.lit(1)).alias("checks_added")),
             xp.groupBy(F.col("checked_peer").alias("peer")).agg(F.sum("xp_added").alias("xp_added"), F.sum("xp_total").alias("xp_total")),
             points_change(ledger)]
    rows = peers.select(F.col("nickname").alias("peer"))
    for part in parts:
        rows = rows.join(part, "peer", "left")
    return rows.select("peer", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("checks_added", "xp_added", "xp_total", "points_change")))


def commit_intake(store: VersionedStore, batch_id: int, result: Intake, strict: bool = False) -> None:
    """Publish the accepted rows, the updated ledger and the refused rows of a batch together.

    A replay of the batch, judged against the same stored tables, takes the place of its
    earlier version. With ``strict``, a refused row raises ``RejectedCommands`` and nothing is stored.
    """
    if strict:
        raise_on_rejects(result.rejects.withColumn("accepted", F.lit(False)), "rows")
    store.write_all(result.accepted | {"transferred_points": result.ledger, "intake_rejects": result.rejects}, batch_id)
