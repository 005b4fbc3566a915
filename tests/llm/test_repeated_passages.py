"""Removed passages against a plain dictionary of windows."""

import random

import pytest

from peerlab.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, shard string"


def plain(docs, n):
    words = [(d, (t or "").replace("\t", " ").split()) for d, t in docs]
    first = {}
    for d, w in words:
        for i in range(len(w) - n + 1):
            key = tuple(w[i:i + n])
            first[key] = min(first.get(key, d), d)
    out = []
    for d, w in words:
        gone = set()
        for i in range(len(w) - n + 1):
            if first[tuple(w[i:i + n])] < d:
                gone.update(range(i, i + n))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window, shard, part", [(50, 8 << 20, 24 << 20), (50, 3000, 9000), (7, 2000, 2000)])
def test_matches_plain_windows(spark, monkeypatch, window, shard, part):
    monkeypatch.setattr(rp, "SHARD_BYTES", shard)
    monkeypatch.setattr(rp, "PART_BYTES", part)
    rnd = random.Random(9)
    passages = [[f"p{i}_{k}é" for k in range(rnd.choice([49, 50, 51, 75, 130]))] for i in range(6)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rnd.choice([0, 1, 3, 6])):
            part_ = rnd.choice(passages)
            text += part_[rnd.choice([0, 0, 1, 20]):] if rnd.random() < 0.6 else [f"w{rnd.randrange(9)}" for _ in range(30)]
        docs.append((i, rnd.choice([" ", "\t"]).join(text)))
    docs += [(500, None), (501, ""), (502, "a " * 400), (503, "a " * 60), (504, docs[7][1])]
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], SCHEMA)
    got = rp.remove_repeated_passages(df, window).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == plain(docs, window)
    assert all(sum(s.length for s in r.removed) == r.n_removed for r in got)


def test_empty_table_and_rows_without_id(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(None, text, ""), (None, text, ""), (3, text, ""), (3, text, "")], SCHEMA)
    got = rp.remove_repeated_passages(df).collect()
    assert sorted(((r.doc_id, r.n_removed) for r in got), key=str) == [(3, 0), (3, 0), (None, 60), (None, 60)]
