"""The attention model: gradients, finding one bad passage, and odd rows."""

import random

import numpy as np

from peerlab.llm import quality

SCHEMA = "doc_id long, text string, score string"


def test_gradients_match_finite_differences():
    rnd = np.random.default_rng(0)
    x, begin, label = rnd.random((7, quality.BUCKETS)) / 20, np.array([0, 1, 4, 7]), np.array([0.0, 1.0, 1.0])
    model = quality.AttentionModel.new(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    cost = np.array([1.0, 2.0, 1.0])

    def loss():
        p, _ = model.forward(x, begin)
        return -(cost * (label * np.log(p) + (1 - label) * np.log(1 - p))).sum() / cost.sum()

    for name, d in model.gradients(x, begin, label, cost).items():
        own = model.weights[name]
        at = tuple(s // 2 for s in own.shape)
        kept, ends = float(own[at]), []
        for move in (1e-5, -1e-5):
            model.weights[name] = np.array(own)
            model.weights[name][at] = kept + move
            ends.append(loss())
        model.weights[name] = own
        assert abs((ends[0] - ends[1]) / 2e-5 - d[at]) < 1e-6, name


def made_up_texts(n, seed):
    """Prose of invented words; bad texts have one passage in capitals, somewhere."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(rnd.choice([150, 600, 1200]))]
        good = rnd.random() < 0.7
        if not good:
            at = rnd.randrange(len(words) - 100)
            words[at: at + 100] = [w.upper() + "!!" for w in words[at: at + 100]]
        out.append((i, " ".join(words), int(good)))
    return out


def test_finds_one_bad_passage_in_unseen_texts(spark):
    rows = made_up_texts(700, 12)
    df = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9000, None, ""), (9001, "", ""), (9002, " \n", "")], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(None, 1), (3, None), (8888, 0)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality.score(df, quality.train(df, labels)).collect()}
    right = [(found[i] >= 0.5) == (q == 1) for i, _, q in rows if i >= 400]
    assert sum(right) >= 0.97 * len(right)
    assert len({found[i] for i in (9000, 9001, 9002)}) == 1 and 0 <= found[9000] <= 1


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(df, quality.train(df, labels)).collect()] == [0.5]
    assert quality.score(df.limit(0), quality.AttentionModel.new(1)).count() == 0


def test_long_texts_take_no_others_place(spark):
    rows = [(i, "word " * 20, "x") for i in range(60)] + [(i, "long " * 3000, "x") for i in range(60, 89)]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 20 > 0)) for i, *_ in rows], "doc_id long, quality int")
    model = quality.train(df, labels, sample_bytes=10_000)
    assert model and abs(model.good - 57 / 60) < 1e-6  # learnt from all short texts
