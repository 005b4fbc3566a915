"""Removed byte strings against a plain dictionary of strings."""

import random

import numpy as np
import pytest

from peerlab.llm import byte_repeats as br

SCHEMA = "doc_id long, text string, id string, shard string"


def plain(docs, n):
    texts = [(d, (t or "").encode()) for d, t in docs]
    first = {}
    for d, t in texts:
        for i in range(len(t) - n + 1):
            first[t[i:i + n]] = min(first.get(t[i:i + n], d), d)
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - n + 1):
            if first[t[i:i + n]] < d:
                gone[i:i + n] = b"\1" * n
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((d, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("window, shard, index, common", [(50, 4 << 20, 2 << 20, 100_000), (50, 4000, 3000, 100_000), (50, 4000, 3000, 3),
                                                          (5, 1000, 500, 20), (120, 9000, 4000, 100_000)])
def test_matches_plain_strings(spark, monkeypatch, window, shard, index, common):
    monkeypatch.setattr(br, "SHARD_BYTES", shard)
    monkeypatch.setattr(br, "INDEX_BYTES", index)
    monkeypatch.setattr(br, "COMMON", common)
    rnd = random.Random(4)
    passages = ["".join(rnd.choices("abcdé \0", k=rnd.choice([window - 1, window, window + 1, 3 * window]))) for _ in range(6)]
    docs = []
    for i in range(90):
        parts = [rnd.choice(passages)[rnd.choice([0, 0, 1, 9]):] if rnd.random() < 0.6 else "".join(rnd.choices("abcdef ", k=40))
                 for _ in range(rnd.choice([0, 1, 3, 6]))]
        docs.append((i, "".join(parts)))
    docs += [(500, None), (501, ""), (502, "a " * 3000), (503, "a " * 60), (504, docs[7][1]), (505, "x" * (window - 1))]
    df = spark.createDataFrame([(d, t, "x", "y") for d, t in docs], SCHEMA)
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in br.remove_repeated_bytes(df, window).collect())
    assert got == plain(docs, window)


def test_index_finds_the_earliest_owner_of_every_window():
    rnd = random.Random(1)
    stretches = list({bytes(rnd.choices(b"ab\0\xff", k=rnd.randrange(9, 40))) for _ in range(300)})
    owners = np.array(rnd.sample(range(1000), len(stretches)))
    found = br.RunIndex(stretches, owners, 9).earliest_owners()
    expected = {}
    for s, o in zip(stretches, owners):
        for i in range(len(s) - 8):
            expected[s[i:i + 9]] = min(expected.get(s[i:i + 9], o), o)
    got = {(int(s), int(i)): int(o) for s, i, o in zip(*found)}
    assert got == {(k, i): expected[s[i:i + 9]] for k, s in enumerate(stretches) for i in range(len(s) - 8)}


def test_empty_table_and_rows_without_id(spark):
    assert br.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "".join(map(str, range(60)))
    df = spark.createDataFrame([(None, text, "", ""), (None, text, "", ""), (3, text, "", ""), (3, text, "", "")], SCHEMA)
    got = br.remove_repeated_bytes(df).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in got), key=str) == [(3, 0), (3, 0), (None, 110), (None, 110)]
