"""Fixed schemas of the ten school tables and the rules tying them together."""

from __future__ import annotations

from pyspark.sql import types as T

PEERS = T.StructType([
    T.StructField("nickname", T.StringType()),
    T.StructField("birthday", T.DateType()),
])
TASKS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("parent_task", T.StringType()),
    T.StructField("max_xp", T.IntegerType()),
])
CHECKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("peer", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("date", T.DateType()),
])
P2P = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("checking_peer", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("time", T.StringType()),
])
VERTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("time", T.StringType()),
])
TRANSFERRED_POINTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("checking_peer", T.StringType()),
    T.StructField("checked_peer", T.StringType()),
    T.StructField("points_amount", T.IntegerType()),
])
FRIENDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("peer_1", T.StringType()),
    T.StructField("peer_2", T.StringType()),
])
RECOMMENDATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("peer", T.StringType()),
    T.StructField("recommended_peer", T.StringType()),
])
XP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("check_id", T.LongType()),
    T.StructField("xp_amount", T.IntegerType()),
])
TIME_TRACKING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("peer", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("state", T.IntegerType()),
])

# Parents come before children, so loading in this order never meets a child
# whose parent table is still missing.
SCHEMAS: dict[str, T.StructType] = {
    "peers": PEERS,
    "tasks": TASKS,
    "checks": CHECKS,
    "p2p": P2P,
    "verter": VERTER,
    "transferred_points": TRANSFERRED_POINTS,
    "friends": FRIENDS,
    "recommendations": RECOMMENDATIONS,
    "xp": XP,
    "time_tracking": TIME_TRACKING,
}
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The only column that may be null.
NULLABLE = {("tasks", "parent_task")}

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("tasks", "parent_task", "tasks", "title"),
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer", "peers", "nickname"),
    ("verter", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer", "peers", "nickname"),
    ("transferred_points", "checked_peer", "peers", "nickname"),
    ("friends", "peer_1", "peers", "nickname"),
    ("friends", "peer_2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("time_tracking", "peer", "peers", "nickname"),
)

# Review and autotest states, compared exactly.
REVIEW_STATES = ("Start", "Success", "Failure")
VERDICTS = ("Success", "Failure")
# Door log states: 1 came in, 2 went out.
ENTRY, EXIT = 1, 2


def key_column(table: str) -> str:
    """The first column, which is the table's key."""
    return SCHEMAS[table].fieldNames()[0]


def required_columns(table: str) -> list[str]:
    return [c for c in SCHEMAS[table].fieldNames() if (table, c) not in NULLABLE]
