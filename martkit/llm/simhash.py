"""Near-duplicate documents by SimHash fingerprints, searched with sharded BK-trees.

Fingerprints within ``distance`` bits agree wholly in some of their bit
blocks: with ``blocks`` blocks, in at least ``blocks - distance``. Every
choice of that many blocks is a shard key, so linked fingerprints always meet
in a shard, and fingerprints that can't be linked rarely do. Each shard is
indexed as a BK-tree, whose children are keyed by their Hamming distance to
the parent; a search only follows edges within the radius. A crowded shard is
split into parts, and each part's tree is sent to the fingerprints of every
other part. Only distinct fingerprints are compared, and a tree reports one
link per group that a fingerprint joins, not every pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_documents, stored, text_function
from martkit.llm.components import components

SEED = 42
SLICE = 1 << 16  # shingles whose bits are counted at once


def simhash(text: str, shingle: int) -> int:
    """64-bit fingerprint of the text's word shingles, as a signed number; 0 without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    of fewer words than ``shingle`` is one shingle. A bit is set if it is set
    in over half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    ends = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE):
        spans = zip(starts[at : at + SLICE], ends[at : at + SLICE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column = "text", shingle: int = 4) -> Column:
    """The SimHash of a text column as a signed 64-bit number; null texts have no words."""
    return text_function(lambda: lambda texts: [simhash(t, shingle) for t in texts], "long")(text)


class BKTree:
    """Fingerprints by Hamming distance: each node is [value, {distance to it: child}]."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, todo = [], [self.root] if self.root else []
        while todo:
            other, children = todo.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            todo += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        return found


def shard_links(tree_of: list[int], others: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values within ``radius`` of each other.

    Looks at pairs in ``tree_of`` when ``others`` is empty, else at pairs
    between both lists. Values already connected aren't linked again.
    """
    mask = (1 << 64) - 1
    tree, group, links = BKTree(), {}, []

    def head(value: int) -> int:
        while group.setdefault(value, value) != value:
            group[value] = value = group[group[value]]
        return value

    def connect(value: int) -> None:
        for near in tree.within(value, radius):
            if head(near) != head(value):
                group[head(near)] = head(value)
                links.append((value, near))

    for value in tree_of:
        if not others:
            connect(value & mask)
        tree.add(value & mask)
    for value in others:
        connect(value & mask)
    return [(a - (a >> 63 << 64), b - (b >> 63 << 64)) for a, b in links]


def near_links(prints: DataFrame, distance: int, blocks: int | None = None, part_size: int = 4_096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``fingerprint``) differing in up to ``distance`` bits.

    ``blocks`` (default: distance + 2) only affects speed: more blocks give
    more, smaller shards, which pays from some billions of fingerprints on.
    """
    blocks = blocks or distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (mask >> 63 << 64))
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    sharded = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    crowded = stored(sharded.groupBy("choice", "bits").count().filter(F.col("count") > part_size))
    parts = F.coalesce(F.ceil(F.col("count") / part_size), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (
        sharded.join(crowded, ["choice", "bits"], "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("choice", "bits", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
        .agg(
            F.collect_list(F.when(F.col("own") == F.least("own", "other"), F.col("fingerprint"))).alias("tree"),
            F.collect_list(F.when(F.col("own") > F.col("other"), F.col("fingerprint"))).alias("others"),
        )
        .filter(F.when(F.col("x") == F.col("y"), F.size("tree") > 1).otherwise((F.size("tree") > 0) & (F.size("others") > 0)))
    )

    def link(trees: pa.Array, others: pa.Array) -> pa.Array:
        found = [
            [{"a": a, "b": b} for a, b in shard_links(t, o, distance)]
            for t, o in zip(trees.to_pylist(), others.to_pylist(), strict=True)
        ]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    link.__annotations__ = {"trees": pa.Array, "others": pa.Array, "return": pa.Array}
    linked = F.arrow_udf(link, returnType="array<struct<a:long,b:long>>")("tree", "others")
    return cells.select(F.explode(linked).alias("link")).select("link.*")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) per row: the smallest id reachable over near-duplicate links, its own included.

    Texts without words share fingerprint 0 and are linked like any others.
    Repeated rows give repeated results. A row without id belongs to its
    component but never names it; component_id is null where no row has an id.
    """
    prints = stored(docs.select(F.col(id_column), fingerprint(F.col(text), shingle).alias("fingerprint")))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first")))
    roots = components(near_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        id_column, "fingerprint", "component_id"
    )


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near-duplicates.

    Of rows that share that id one stays. Rows without id stay, once per text.
    """
    kept = near_duplicates(docs, id_column, text, shingle, distance).select(F.col("component_id").alias("_kept")).distinct()
    found = docs.join(stored(kept), docs[id_column] == F.col("_kept"), "left")
    apart = F.when(docs[id_column].isNull(), F.sha2(F.coalesce(docs[text], F.lit("")).cast("binary"), 256))
    return (
        found.filter(docs[id_column].isNull() | F.col("_kept").isNotNull())
        .withColumn("_kept", apart)
        .dropDuplicates([id_column, "_kept"])
        .select(*docs.columns)
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate component."""
    found = near_duplicates(read_documents(spark, root))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
