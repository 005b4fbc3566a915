"""Encoding against a public tokenizer library; unigram counts against all segmentations."""

import itertools
import math
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from peerlab.llm import byte_pairs as bp
from peerlab.llm.token_counts import Unigram, count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["'", "'s", "'re", "'v", "e", "l", "'ll", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "a", "É", "ß", "中", "1", "²",
        "٣", "!", "-", "_", "🙂", "‍", "́", "<|endoftext|>", "the", " of", "S", "'S", "\x00"]


@pytest.fixture(scope="module")
def ranks():
    return bp.read_ranks(os.environ["TOKENIZER_DIR"])


def random_texts(n):
    rnd = random.Random(10)
    return ["".join(rnd.choices(BITS, k=rnd.choice([0, 1, 3, 20, 300]))) for _ in range(n)]


def test_encodes_like_the_library_and_decodes(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bp.parse_ranks(ranks), special_tokens={})
    texts = [*random_texts(1500), None, "x" * 5000, " " * 3000 + "a", "it's they'll we'd o'clock ''s 's's"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = bp.encode(df, ranks)
    got = bp.decode(encoded, ranks).withColumn("ids", bp.token_ids(F.col("tokens"))).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode_ordinary(texts[r.doc_id] or "")
        assert r.ids == want and r.n_tokens == len(want), repr(texts[r.doc_id])
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert bp.decode(bp.encode(df.limit(0), ranks), ranks).count() == 0
    assert {tuple(r) for r in bp.encode_and_decode(df, ranks).collect()} == {tuple(r) for r in bp.decode(encoded, ranks).collect()}


def test_unigram_counts_match_all_segmentations():
    rnd = random.Random(11)
    letters = b"abc"
    vocabulary = [bytes([c]) for c in letters] + [bytes(rnd.choices(letters, k=rnd.randrange(2, 5))) for _ in range(25)]
    model = Unigram({t: i for i, t in enumerate(dict.fromkeys(vocabulary))})
    words = {bytes(rnd.choices(letters, k=rnd.randrange(1, 10))) for _ in range(300)}
    for word, count in model.count(words).items():
        best = (-math.inf, 0)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            at = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(at, at[1:])]
            if all(p in model.scores for p in parts):
                best = max(best, (round(sum(model.scores[p] for p in parts), 9), -len(parts)))
        assert count == -best[1]


def test_counts_per_text(spark, ranks):
    texts = ["", None, "the of the", " the", "zq" * 2000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_pre_tokens, r.n_tokens) for r in count_tokens(df, ranks).collect()}
    assert got[0] == got[1] == (0, 0) and got[2] == (3, 3) and got[3] == (1, 1) and got[4][1] > 1000
