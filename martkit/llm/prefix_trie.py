"""Trie of the openings that conversations share, from vertical bitmaps.

Conversations are dealt into shards of neighbouring ids. A shard keeps, for
each position and turn, a bitset of the conversations that have this turn
there. Depth first from the root, a node's bitset is intersected with the
turns that its members have next; each result is a child, its bits are the
child's members, and members without a next turn end there.

Shards find the same nodes independently. A node is known by a hash of its
turns, so its counts are summed over the shards, and the lists of
conversations that end there are joined in the order of the shards. Sums over
subtrees are taken in each shard's own tree, where every node counts only in
the first shard that has it, and then added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import stored

SHARD = 4_096  # successive ids that share a shard
LOCAL = "shard long, at int, up int, key binary, parent binary, depth int, n long, first long, chars long, ends string"
MERGED = "key binary, parent binary, depth int, owner long, n_convs long, conv_id long, chars long, ends_sha256 string"
SUMMED = "key binary, parent_conv_id long, n_leaves long, saved_tokens long"


def shard_trie(conversations: dict[int, list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of a shard in depth-first order.

    ``conversations`` holds each one's turns as (hash, characters), in
    ascending order of ids. A node is (number, number of its parent, key,
    parent's key, depth, members, smallest member, characters, ids ending here).
    """
    ids, turns = list(conversations), list(conversations.values())
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, conversation in enumerate(turns):
        ending[len(conversation)] = ending.get(len(conversation), 0) | 1 << i
        for place in enumerate(turn for turn, _ in conversation):
            postings[place] = postings.get(place, 0) | 1 << i

    def lowest(members: int) -> int:
        return (members & -members).bit_length() - 1

    number, todo = 0, [((1 << len(ids)) - 1, 0, -1, b"", b"", 0)]
    while todo:
        members, depth, up, key, parent, chars = todo.pop()
        done = members & ending.get(depth, 0)
        ends, rest = [], done
        while rest:
            ends.append(str(ids[lowest(rest)]))
            rest &= rest - 1
        yield number, up, key, parent, depth, members.bit_count(), ids[lowest(members)], chars, ",".join(ends)
        rest = members ^ done
        while rest:
            turn, size = turns[lowest(rest)][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, number, blake2b(key + turn, digest_size=16).digest(), key, size))
        number += 1


def _in_groups(df: DataFrame, columns: list[str], work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass each task's rows, in their order, through ``work``; both sides are plain tuples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in columns), strict=True))
        waiting = []
        for row in work(rows):
            waiting.append(row)
            if len(waiting) == 8_192:
                yield packed(waiting)
                waiting = []
        yield packed(waiting)

    names, types = zip(*(field.split() for field in schema.split(", ")), strict=True)
    arrow = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(v, arrow[t]) for v, t in zip(values, types, strict=True)], list(names))

    return df.select(*columns).mapInArrow(run, schema)


def _local_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Nodes of each shard, from turns in the order of shard, conversation and turn."""
    here, conversations = None, {}
    for shard, conv_id, one, other, chars in rows:
        if shard != here:
            if conversations:
                yield from ((here, *node) for node in shard_trie(conversations))
            here, conversations = shard, {}
        turns = conversations.setdefault(conv_id, [])
        if one is not None:
            turns.append((one.to_bytes(8, "little", signed=True) + other.to_bytes(8, "little", signed=True), chars))
    if conversations:
        yield from ((here, *node) for node in shard_trie(conversations))


def _merged_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per node, from its rows in the order of the shards."""
    here = None
    for key, parent, depth, shard, n, first, chars, ends in rows:
        if key != here:
            if here is not None:
                yield (*node, total, *rest, digest.hexdigest())
            here, node, rest, total = key, (key, parent, depth, shard), (first, chars), 0
            digest, any_ends = sha256(), False
        total += n
        if ends:
            digest.update(("," + ends if any_ends else ends).encode())
            any_ends = True
    if here is not None:
        yield (*node, total, *rest, digest.hexdigest())


def _subtree_sums(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each local node with its parent's name and the sums over its subtree; a shard's rows come in depth-first order."""
    here, nodes = None, []

    def summed() -> Iterator[tuple]:
        leaves, saved = [n[3] for n in nodes], [n[4] for n in nodes]
        for at in range(len(nodes) - 1, 0, -1):
            up = nodes[at][0]
            leaves[up] += leaves[at]
            saved[up] += saved[at]
        for (up, key, _, _, _), n_leaves, tokens in zip(nodes, leaves, saved, strict=True):
            yield key, None if up < 0 else nodes[up][2], n_leaves, tokens

    for shard, *node in rows:
        if shard != here:
            yield from summed()
            here, nodes = shard, []
        nodes.append(node)
    yield from summed()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    - conv_id, depth: the node's smallest member and its number of turns. Together they name the node.
    - parent_conv_id: the parent's smallest member; null for the root, which has no turns.
    - n_convs, n_children, n_leaves: members, children, and childless nodes in the subtree.
    - saved_tokens: characters that needn't be repeated when each opening in the subtree is stored once.
    - ends_sha256: SHA-256 of the ids of conversations that end here, in ascending order with commas between.

    A null role or text is an empty one. Turns are ordered by ``turn``, null
    first, and equal ones by a hash of their content; repeated rows are turns
    of their own. Rows without conv_id are left out. ``conversations``
    (conv_id) may name conversations without any turn, which belong to the
    root. Without conversations there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("other"),
        F.char_length(text).cast("long").alias("chars"),
    )
    if conversations is not None:
        none = F.lit(None).cast("long")
        rows = rows.unionByName(conversations.select("conv_id", none.alias("turn"), none.alias("one"), none.alias("other"), none.alias("chars")))
    rows = rows.filter("conv_id is not null").withColumn("shard", F.floor(F.col("conv_id") / SHARD))
    rows = rows.repartition("shard").sortWithinPartitions("shard", "conv_id", F.asc_nulls_first("turn"), "one", "other")
    local = stored(_in_groups(rows, ["shard", "conv_id", "one", "other", "chars"], _local_nodes, LOCAL))

    by_key = local.repartition("key").sortWithinPartitions("key", "shard")
    merged = _in_groups(by_key, ["key", "parent", "depth", "shard", "n", "first", "chars", "ends"], _merged_nodes, MERGED)
    merged = stored(merged)
    children = merged.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(merged.drop("parent").join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))

    owned = F.col("shard") == F.col("owner")
    placed = local.select("shard", "at", "up", "key").join(nodes.select("key", "owner", "conv_id", "n_convs", "chars", "n_children"), "key").select(
        "shard", "at", "up", "key", "conv_id",
        F.when(owned & (F.col("n_children") == 0), 1).otherwise(0).alias("leaf"),
        F.when(owned, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0).alias("saved"),
    )
    placed = placed.repartition("shard").sortWithinPartitions("shard", "at")
    sums = _in_groups(placed, ["shard", "up", "key", "conv_id", "leaf", "saved"], _subtree_sums, SUMMED).groupBy("key").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    return nodes.join(sums, "key").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
