"""Operators against brute force on random inputs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.operators.graph import chain_roots
from martkit.operators.ranking import position_in_group


def brute_roots(links):
    out = {}
    for start in links:
        seen, node, depth = {start}, start, 0
        while True:
            nxt = links[node]
            if nxt is None or nxt not in links:
                out[start] = (node, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            node, depth = nxt, depth + 1
    return out


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=100_000))
def test_chain_roots_equal_walking_each_chain(spark, seed):
    rnd = random.Random(seed)
    n = 60
    links = {}
    for i in range(n):
        r = rnd.random()
        links[i] = None if r < 0.1 else (i + 100 if r < 0.15 else (i - 1 if r < 0.8 and i > 0 else rnd.randrange(n)))
    links[n] = n  # a self link
    df = spark.createDataFrame(list(links.items()), "node long, link long")
    got = {r.node: (r.root, r.depth, r.in_cycle) for r in chain_roots(df).collect()}
    assert got == brute_roots(links)


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=100_000), st.integers(min_value=1, max_value=9))
def test_position_in_group_equals_sorted_numbering(spark, seed, partitions):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["big"] * 8 + ["x", "y"]), rnd.choice("abcde"), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, name string, id long")
    got = {r.id: r.rn for r in position_in_group(df, "g", ["name", "id"], partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for rank, row in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])), start=1):
            want[row[2]] = rank
    assert got == want
