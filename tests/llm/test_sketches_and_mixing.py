"""Sketch estimates and mixing plans against plain Python."""

import random

from pyspark.sql import functions as F

from peerlab.llm import mixing, sketches


def shingles(words, n=5):
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_sketches_estimate_sets(spark):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(5000)}" for _ in range(3000)]
    texts = [("whole", base), ("half", base[:1500]), ("few", base[:40]), ("one", ["a"]), ("none", [])]
    df = spark.createDataFrame([(n, " ".join(w)) for n, w in texts] + [("null", None)], "name string, text string")
    df = df.withColumn("s", sketches.sketch(sketches.words(F.col("text"))))
    pairs = df.alias("a").join(df.alias("b"), F.lit(True)).select(
        F.col("a.name"), F.col("b.name"), sketches.resemblance(F.col("a.s"), F.col("b.s")),
        sketches.containment(F.col("a.s"), F.col("b.s")), sketches.distinct_shingles(F.col("a.s"))).collect()
    sets = {n: shingles(w) for n, w in texts} | {"null": set()}
    for a, b, alike, inside, n in pairs:
        x, y = sets[a], sets[b]
        assert abs(alike - (len(x & y) / len(x | y) if x | y else 1)) < 0.1
        assert abs(inside - (len(x & y) / len(x) if x else 1)) < 0.15
        assert abs(n - len(x)) <= 0.2 * len(x)


def test_merged_rows_equal_merged_columns(spark):
    df = spark.createDataFrame([("k", " ".join(f"a{i}" for i in range(400))), ("k", "b c d e f g"), ("e", "")], "k string, text string")
    df = df.withColumn("s", sketches.sketch(sketches.words(F.col("text"))))
    a, b = (r.s for r in df.where("k = 'k'").collect())
    got = {r.k: r.s for r in sketches.merge_rows(df, ["k"], "s").collect()}
    assert got == {"k": sorted({*a, *b})[:sketches.SIZE], "e": []}


def filled(sizes, weights, total, cap):
    target, free = {}, set(sizes)
    while free:
        left, share = total - sum(target.values()), sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / share > cap * sizes[s]]
        if not over:
            return target | {s: left * weights[s] / share for s in free}
        target |= {s: cap * sizes[s] for s in over}
        free -= set(over)
    return target


def test_mix_meets_targets(spark):
    rnd = random.Random(5)
    docs = [(i, "w " * rnd.randrange(1, 300), rnd.choice(["a", "b", "b", "b", "b", "c", "é", None]), "x") for i in range(3000)]
    df = spark.createDataFrame(docs + [(5000, None, "a", "x"), (5001, "", None, "x")], "doc_id long, text string, source string, size string")
    got = mixing.mix(df).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix(df.repartition(7)).collect()), key=repr)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert r.taken <= 2 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    assert len(got) == 3002 and all(r.source_size == sizes[r.source] for r in got)
    for s in sizes:
        assert abs(targets[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - want[s]) <= 150


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_water_level_with_many_free_sources(spark):
    rnd = random.Random(6)
    for total in (0.2, 1.1, 1.9, 2.0, 3.0):
        sizes = {f"s{i:02d}": rnd.randrange(1, 1000) for i in range(20)}
        weights = {s: rnd.randrange(1, 5) for s in sizes}
        df = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, size long, weight long")
        words = total * sum(sizes.values())
        got = {r.source: r.target for r in mixing.targets(df, F.lit(words)).collect()}
        want = filled(sizes, weights, words, 2) if total <= 2 else {s: 2 * n for s, n in sizes.items()}
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in sizes)
