"""Merkle manifest of a data set: a digest per row, folded in runs of ``FANOUT`` up to one root.

Each level brings the nodes of a run together in one row, which holds all siblings and
gives the run's parent. Keys are single runs, so a group that holds most rows is spread
like any other. On the way back down, a path is moved once per run, not once per node. Rows get
their positions from a range sort and one small row per group and sorted part, without
a window over the data.

A row's proof is the list of its siblings from its own level to the root. Whoever
holds the root can check a row with its proof alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlab.functions.iteration import cut_lineage, release

FANOUT = 8
_PATH = "array<struct<left: binary, right: binary>>"


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row: ``-`` for null, else the value's UTF-8 length, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)).cast("binary"), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``; another leaf leads to another root."""
    return F.aggregate(path, leaf, lambda own, s: F.sha2(F.concat(_hex(s["left"]), own, _hex(s["right"])).cast("binary"), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path as hex text, level by level, left to right."""
    joined = F.aggregate(path, F.lit(b""), lambda all_, s: F.concat(all_, s["left"], s["right"]))
    return F.sha2(_hex(joined).cast("binary"), 256)


def _positions(rows: DataFrame) -> DataFrame:
    """Replace the stored row number ``row`` by ``idx``, the place in the tree, and add ``n``, the tree's size."""
    part = F.shiftright("row", 33)
    parts = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n"))
    return (rows.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("idx", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """One row per run of nodes ``(tree, idx, n, digest)``: its ``members`` in order, and the ``digest`` that stands for them.

    The only node of a tree stands for itself. ``carried`` columns stay with the members.
    """
    hexes = F.array_join(F.transform("members.digest", _hex), "")
    return (nodes.groupBy("tree", "n", F.floor(F.col("idx") / FANOUT).alias("run")).agg(F.collect_list(F.struct("idx", "digest", *carried)).alias("members"))
            .withColumn("members", F.array_sort("members", lambda a, b: (a["idx"] - b["idx"]).cast("int")))
            .withColumn("digest", F.when(F.col("n") > 1, F.unhex(F.sha2(hexes.cast("binary"), 256))).otherwise(F.col("members")[0]["digest"])))


def _levels(nodes: DataFrame, *carried: str) -> list[DataFrame]:
    """Stored runs of all trees from the leaves up; the last level has one run per tree."""
    levels = [cut_lineage(_runs(nodes, *carried))]
    while not levels[-1].where(F.col("n") > FANOUT).isEmpty():
        levels.append(cut_lineage(_runs(levels[-1].select(
            "tree", F.col("run").alias("idx"), F.ceil(F.col("n") / FANOUT).alias("n"), "digest"))))
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf as ``node``, with its ``path`` and the other columns of its tree's row in ``tops``, which has the path of the top.

    Paths are exchanged once per run and only get longer at its members.
    """
    others = [c for c in tops.columns if c not in ("tree", "path")]
    found = tops.withColumn("run", F.lit(0).cast("long"))

    def side(start: Column, length: Column) -> Column:
        return F.aggregate(F.slice("members.digest", start, length), F.lit(b""), lambda all_, digest: F.concat(all_, digest))

    own = F.array(F.struct(side(F.lit(1), F.col("at")).alias("left"), side(F.col("at") + 2, F.lit(FANOUT)).alias("right"))).cast(_PATH)
    for level in reversed(levels):
        found = (level.join(found.select("tree", "run", "path", *others), ["tree", "run"])
                 .select("tree", "n", "path", *others, "members", F.posexplode("members").alias("at", "node"))
                 .select("tree", F.col("node.idx").alias("run"), "node", *others,
                         F.when(F.col("n") > 1, F.concat(own, "path")).otherwise(F.col("path")).alias("path")))
    return found


def manifest(documents: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group_col: str = "lang",
             id_col: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """Merkle tree over all rows: one tree per value of ``group_col``, and one over their roots.

    Leaves are the ``row_digest`` of ``fields``, ascending by id within a group. While a group has
    several nodes, each ``FANOUT`` consecutive ones (the last run may be shorter) become the digest
    of their hex digests. What remains is the group's ``subroot``. Subroots, ordered by group
    in code points with null first, are folded the same way. Returns ``(<id_col>, leaf, subroot, root, path)``
    and the columns of ``keep``, which are computed from the input row.

    Rows without an id come first in their group. Rows that repeat an id are ordered by their digest
    and equal rows are leaves of their own. An empty table gives no rows. All names of input columns are allowed.
    """
    keep = keep or {}
    group = F.col(group_col).cast("string")
    tree = F.when(group.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), group))  # null is a group like any other
    kept = F.struct(F.lit(0).alias("none"), *(c.alias(f"c{i}") for i, c in enumerate(keep.values())))
    rows = documents.select(tree.alias("tree"), F.col(id_col).alias("id"), F.unhex(row_digest([F.col(f) for f in fields])).alias("digest"),
                            kept.alias("kept"))
    rows = cut_lineage(rows.repartitionByRange("tree", F.col("id").asc_nulls_first()).sortWithinPartitions(
        "tree", F.col("id").asc_nulls_first(), "digest").withColumn("row", F.monotonically_increasing_id()))
    levels = _levels(_positions(rows), "id", "kept")
    release(rows)
    # One row per group, so a single window can number them.
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest",
                               (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("idx"),
                               F.count(F.lit(1)).over(Window.partitionBy()).alias("n"))
    upper = _levels(groups, "name")
    top = upper[-1].select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    subroots = _paths(upper, top).select(F.col("node.name").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root")
    return _paths(levels, subroots).select(
        F.col("node.id").alias(id_col), _hex(F.col("node.digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"), "path", *(F.col(f"node.kept.c{i}").alias(name) for i, name in enumerate(keep)))
