"""A made-up batch with one row for each rule of the intake."""

import datetime as dt

import pytest

from peerlab import schemas as S
from peerlab.operators import intake
from peerlab.operators.writes import RejectedCommands
from peerlab.sources.store import VersionedStore
from tests.conftest import rows

DAY = dt.date(2024, 1, 1)


def test_refused_rows_take_their_dependants_along(spark, scratch):
    def table(name, data=()):
        return spark.createDataFrame(list(data), S.SCHEMAS[name])

    stored = {"peers": table("peers", [("ann", DAY), ("bob", DAY), ("cat", DAY)]), "tasks": table("tasks", [("C1_a", None, 100)]),
              "checks": table("checks", [(1, "ann", "C1_a", DAY)]), "p2p": table("p2p"), "verter": table("verter"),
              "xp": table("xp", [(1, 1, 50), (2, 1, None)]), "transferred_points": table("transferred_points", [(1, "bob", "ann", 2)])}
    batch = {
        "checks": table("checks", [(2, "ann", "C1_a", DAY), (2, "ann", "C1_a", DAY), (3, "bob", "C1_a", DAY), (4, "eve", "C1_a", DAY),
                                   (5, "ann", "C9_z", DAY), (6, "ann", "C1_a", None)]),
        "p2p": table("p2p", [(1, 2, "bob", "Start", "10:00:00"), (2, 2, "bob", "Success", "10:30:00"), (3, 3, "ann", "Start", "10:00:00"),
                             (4, 4, "bob", "Start", "10:00:00"), (5, 3, "eve", "Success", "10:00:00"), (6, 3, "ann", "success", "11:00:00")]),
        "verter": table("verter", [(1, 2, "Success", None)]),
        "xp": table("xp", [(3, 2, 90), (4, 2, 101), (5, 3, 10), (6, 4, 10)])}
    result = intake.take_in(stored, batch)
    assert rows(result.standing) == [("ann", 1, 90, 140, -2), ("bob", 1, 0, 0, 2), ("cat", 0, 0, 0, 0)]
    refused = [("checks", "4", "unknown_peer"), ("checks", "5", "unknown_task"), ("checks", "6", "null_value"),
               ("p2p", "4", "unknown_check"), ("p2p", "5", "unknown_peer"), ("p2p", "6", "bad_state"), ("verter", "1", "null_value"),
               ("xp", "4", "over_max"), ("xp", "5", "not_successful"), ("xp", "6", "unknown_check")]
    assert rows(result.rejects) == refused
    store = VersionedStore(spark, scratch)
    with pytest.raises(RejectedCommands):
        intake.commit_intake(store, 1, result, strict=True)
    assert not store.exists("checks")
    for _ in range(2):
        intake.commit_intake(store, 1, result)
        assert rows(store.log("checks")) == [(2, "ann", "C1_a", DAY), (3, "bob", "C1_a", DAY)]
        assert {r[1:] for r in rows(store.latest("transferred_points", S.TRANSFERRED_POINTS))} == {("bob", "ann", 3), ("ann", "bob", 1)}
