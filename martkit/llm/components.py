"""Connected components of very large sparse graphs, by alternating star contractions.

Each round links every node to the smallest node it knows, first through its
larger neighbours, then through its smaller ones, until every component is a
star around its smallest node. A round is two grouped minima and two joins by
node, so a node with very many neighbours is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace links (a, b) by links to the smallest neighbour of a."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(smallest, "a")
    if larger_only:
        found = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        found = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.*")
    return found.filter(F.col("a") != F.col("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each linked node that isn't its component's smallest one.

    ``links`` has two columns of node numbers; direction, repeats and links of
    a node to itself don't matter, rows with a null are ignored. Loops until
    nothing changes.
    """
    first, second = links.columns
    links = stored(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .filter(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_star(stored(_star(both, True)), False))
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
