"""Vector codes against a plain search through all entries."""

import math
import random

import numpy as np
import pytest

from peerlab.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, id int, vector int"


def plain(rows, rounds):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[p * width:(p + 1) * width] for _, v in kept] for p in range(4)]
    books = [own[:256] for own in parts]

    def assign(p):
        out = []
        for x in parts[p]:
            far = [sum((a - b) ** 2 for a, b in zip(x, e)) for e in books[p]]
            out.append((far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        for p in range(4):
            members = {}
            for x, (e, _) in zip(parts[p], assign(p)):
                members.setdefault(e, []).append(x)
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else old for e, old in enumerate(books[p])]
    found = [assign(p) for p in range(4)]
    return {i: ("".join(f"{f[k][0]:02x}" for f in found), sum(f[k][1] for f in found)) for k, (i, _) in enumerate(kept)}, books


@pytest.mark.parametrize("count, width", [(420, 8), (30, 12)])
def test_matches_a_plain_search(spark, count, width):
    rnd = random.Random(2)
    centres = [[rnd.gauss(0, 1) for _ in range(width)] for _ in range(9)]
    rows = [(i, [float(np.float32(c + rnd.choice([0, 0.001, 0.3]) * rnd.gauss(0, 1))) for c in rnd.choice(centres)]) for i in rnd.sample(range(9999), count)]
    rows += [(10_000, None), (10_001, [None] * width), (10_002, [math.nan] * width), (10_003, [math.inf] * width), (10_004, rows[0][1])]
    expected, books = plain(rows, 4)
    df = spark.createDataFrame([(i, v, None, 0, 0) for i, v in rows], SCHEMA).repartition(3)
    got, codebooks = vc.quantize(df)
    assert {r.id: (r.code, r.error) for r in got.collect()} == expected
    assert codebooks.tolist() == books


def test_odd_tables(spark):
    got, books = vc.quantize(spark.createDataFrame([], SCHEMA))
    assert got.count() == 0 and books.size == 0
    rows = [(1, [0.5] * 5, 1, 0, 0), (None, [0.5] * 5, None, 0, 0), (1, [-0.25] * 5, 1, 0, 0), (4, [1.0], 1, 0, 0), (5, [], 1, 0, 0)]
    got, books = vc.quantize(spark.createDataFrame(rows, SCHEMA), rounds=1)
    assert sorted((r.id or 0, r.code, r.error) for r in got.collect()) == [(0, "01010100", 0), (1, "00000000", 0), (1, "01010100", 0)]
    assert books.shape == (4, 3, 2)
