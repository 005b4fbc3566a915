"""Merkle trees against a plain fold of the same rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from peerlab.llm import manifest as mf

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, idx int, tree string, digest int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def fold(nodes):
    """Root of a list of digests, and the siblings of each leaf up to it."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at // 8 * 8
            proofs[leaf] += [d for k, d in enumerate(nodes[run:run + 8], run) if k != at]
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [at // 8 for at in places]
    return nodes[0], proofs


def plain(rows):
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r[:5]))
        trees.setdefault(r[2], []).append((r[0], leaf))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    folded = {n: fold([d for _, d in trees[n]]) for n in names}
    root, upper = fold([folded[n][0] for n in names])
    return {i: (leaf, folded[n][0], root, sha(*folded[n][1][k], *upper[at]))
            for at, n in enumerate(names) for k, (i, leaf) in enumerate(trees[n])}


@pytest.mark.parametrize("langs, count", [(["en", None, "", "é", "zz"], 700), (["en"], 1), (["en"], 9), ([f"l{i}" for i in range(70)], 300)])
def test_matches_a_plain_fold(spark, langs, count):
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", None]), langs[0] if rnd.random() < 0.5 else rnd.choice(langs), rnd.choice([None, 5]),
             rnd.choice([None, "", "Ünï code", "x" * 100]), 1, "t", 2) for i in rnd.sample(range(-50, 9000), count)]
    found = mf.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), keep={"text": F.col("text"), "claimed": F.sha2("text", 256)})
    got = found.withColumn("proof", mf.path_digest(F.col("path"))).withColumn("folded", mf.folded_root(F.col("leaf"), F.col("path"))) \
               .withColumn("forged", mf.folded_root(F.sha2(F.lit("other"), 256), F.col("path"))).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == plain(rows)
    assert all(r.folded == r.root != r.forged for r in got)
    assert {r.doc_id: r.text for r in got} == {r[0]: r[4] for r in rows}


def test_empty_table_and_repeated_rows(spark):
    assert mf.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None, 0, "", 0)] * 3 + [(1, "a", "en", 1, "b", 0, "", 0)] * 10 + [(1, "a", "en", 1, "c", 0, "", 0)]
    got = mf.manifest(spark.createDataFrame(rows, SCHEMA)).withColumn("folded", mf.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 14 and len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)


def test_nodes_are_stored_and_matched_by_the_run(spark):
    nodes = spark.range(70).select(F.lit("t").alias("tree"), F.col("id").alias("idx"), F.lit(70).cast("long").alias("n"),
                                   F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    levels = mf._levels(nodes)
    assert [[len(r.members) for r in level.orderBy("run").collect()] for level in levels] == [[8] * 8 + [6], [8, 1], [2]]
