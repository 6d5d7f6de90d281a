"""The conversation trie against all openings counted in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from martkit.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"  # the last two only clash with inner names


def plain_trie(conversations):
    """Rows of the trie of id -> list of (role, text)."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        todo = [node]
        while todo:
            todo += children[at := todo.pop()]
            yield at

    for node, ids in members.items():
        below = list(subtree(node))
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        yield (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        )


def made_conversations(seed):
    """Made-up conversations of few different turns, with ids in several shards, many copies and a long one."""
    pick = random.Random(seed)
    ids = pick.sample(range(-9_000, 40_000), 300)
    turns = [("user", "hi"), ("bot", "hello é😀"), ("user", ""), ("", "hi"), ("user", "bye")]
    found = {i: [pick.choice(turns[: 2 + depth]) for depth in range(pick.randint(0, 4))] for i in ids}
    found |= {i: [turns[0], turns[1]] for i in range(50_000, 50_200)}
    return found | {7: [turns[k % 5] for k in range(400)], 8: [turns[k % 5] for k in range(390)]}


def as_rows(spark, conversations):
    rows = [(i, n if n else None, *t, "x", "y") for i, turns in conversations.items() for n, t in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA), ids


@pytest.mark.parametrize("seed", [1, 2])
def test_trie(spark, seed):
    conversations = made_conversations(seed)
    got = prefix_trie(*as_rows(spark, conversations)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(plain_trie(conversations), key=str)
    assert list(got[0].asDict()) == COLUMNS


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, "", ""), (1, 2, "", "", "", ""), (2, 5, "", "", "", ""), (2, 5, "", None, "", ""), (None, 1, "a", "b", "", "")]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(plain_trie({1: [("", "")] * 2, 2: [("", "")] * 2}), key=str)
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
