"""Connected components and friend circles on small graphs built here."""

import random

from peerlab.functions.components import connected_components
from peerlab.operators.social import friend_circles


def brute(edges):
    parent = {x: x for e in edges for x in e}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        lo, hi = sorted((top(a), top(b)))
        parent[hi] = lo
    return {x: top(x) for x in parent}


def test_long_alphabetical_chain_is_one_circle(spark):
    names = [f"p{i:04d}" for i in range(301)]
    friends = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(names, names[1:]))],
                                    "id long, peer_1 string, peer_2 string")
    got = friend_circles(friends).collect()
    assert {(r.circle, r.circle_size) for r in got} == {("p0000", 301)} and len(got) == 301


def test_random_graph_matches_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(170)]
    df = spark.createDataFrame(edges + [(None, 5), (7, None)], "a long, b long")
    want = {k: v for k, v in brute([e for e in edges if e[0] != e[1]]).items()}
    assert {r.node: r.component for r in connected_components(df, "a", "b").collect()} == want


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_self_friend_is_a_circle_of_one(spark):
    friends = spark.createDataFrame([(1, "a", "a"), (2, "b", "c")], "id long, peer_1 string, peer_2 string")
    assert {tuple(r) for r in friend_circles(friends).collect()} == {("a", "a", 1), ("b", "b", 2), ("c", "b", 2)}
