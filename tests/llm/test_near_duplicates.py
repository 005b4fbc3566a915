"""Near-duplicate groups against all pairs compared one by one."""

import random

import pytest

from peerlab.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, id string, task int"


def brute(docs, shingle, percent):
    def cut(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in "\t\n\v\f\r":
            words = words.replace(c, " ")
        words = [w for w in words.split(" ") if w]
        if len(words) < shingle:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + shingle]) for i in range(len(words) - shingle + 1)}

    sets = {d: cut(t) for d, t in docs}
    top = {d: d for d in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(top[a], top[b]), min(top[a], top[b])
                top = {k: new if v == old else v for k, v in top.items()}
    return {(d, len(sets[d]), top[d], top[d] == d) for d in sets}


def made_up_documents(seed=1):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choices("abcdeé", k=4)) for _ in range(400)]
    docs = []
    for _ in range(25):
        base = rnd.choices(vocabulary, k=rnd.choice([2, 5, 40, 150, 400]))
        for _ in range(rnd.choice([1, 3, 12])):
            words = [w if rnd.random() > rnd.choice([0, 0.01, 0.03, 0.06]) else rnd.choice(vocabulary) for w in base]
            docs.append(rnd.choice([" ", "\n", "\t "]).join(words).upper() if rnd.random() < 0.2 else " ".join(words))
    docs += ["", None, " \n ", "one", "ONE", "one two", "a b c d", "x " * 30_000]
    return list(enumerate(docs))


@pytest.mark.parametrize("shingle, percent, weight", [(3, 85, 400_000), (5, 80, 400_000), (3, 85, 700)])
def test_matches_all_pairs(spark, monkeypatch, shingle, percent, weight):
    monkeypatch.setattr(nd, "TASK_WEIGHT", weight)
    docs = made_up_documents()
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], SCHEMA)
    got = {tuple(r) for r in nd.near_duplicates(df, shingle=shingle, percent=percent).collect()}
    assert got == brute(docs, shingle, percent)


@pytest.mark.parametrize("batch", [50, 1000])
def test_crowded_keys_keep_their_links(spark, batch):
    """Under one key, alike signatures of two batches end up in one group, however crowded the key is in one of them."""
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(5)
    signed = rng.integers(0, 1 << 16, (400, 40)).astype("<u2")
    signed[:, :5] = 7  # one chunk is the same in all
    signed[-1] = signed[150]  # the last batch's member is alike to one that is not its batch's first
    table = pa.table({"group": np.arange(400), "signature": [row.tobytes() for row in signed]})
    keys = pa.Table.from_batches(list(nd._keys(40, slice(0, 1))(table.slice(0, 390).to_batches()))
                                 + list(nd._keys(40, slice(0, 1))(table.slice(390).to_batches()))).sort_by("key")
    links = pa.Table.from_batches(list(nd._loose_links(4)(keys.to_batches(batch)))).to_pylist()
    label = list(range(400))
    for link in links:
        old, new = label[link["a"]], label[link["b"]]
        label = [new if x == old else x for x in label]
    assert label[399] == label[150]


def test_tasks_hold_few_copies_of_a_text(spark, monkeypatch):
    """All but three documents of a large group are linked; each goes to few tasks, and unlinked ones meet all others."""
    monkeypatch.setattr(nd, "TASK_WEIGHT", 2000)
    members = spark.range(1000).selectExpr("id", "0L AS group", "200L AS weight")
    first = nd._tasks(members).collect()
    assert len(first) == 999 + 100
    confirmed = spark.range(997).selectExpr("id AS node", "0L AS component")
    rest = nd._remaining_tasks(members, confirmed).collect()
    met = {}
    for r in rest:
        met.setdefault(r.task, set()).add(r.id)
    assert all(any({a, b} <= ids for ids in met.values()) for a in (997, 998, 999) for b in range(1000))
    assert len(rest) <= 997 + 3 * 101
    assert nd._remaining_tasks(members, spark.range(1000).selectExpr("id AS node", "0L AS component")).isEmpty()


def test_empty_table_and_missing_or_repeated_ids(spark):
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", "", 0), (4, "a b c d e f", "", 0), (4, "a b c d e f", "", 0), (9, "a b c d e f", "", 0)]
    got = sorted((tuple(r) for r in nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr)
    assert got == [(4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (None, 2, None, True)]
