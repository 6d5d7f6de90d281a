"""Roots of a functional graph (each node has at most one outgoing link).

Pointer jumping: every round each unfinished node follows its pointer's
pointer, so the distance covered doubles and a chain of length L is resolved
in about log2(L) rounds, each a join keyed by node. Lineage is cut every
round with a reliable checkpoint, so a lost executor recomputes at most one
round. Nodes still unfinished when a round resolves nothing lead into a
cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir


def chain_roots(edges: DataFrame, node: str = "node", link: str = "link") -> DataFrame:
    """(node, root, depth, in_cycle) for every node of ``edges`` (node unique, link nullable).

    A chain ends at the first node whose link is null or names no node.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col(node).alias("n"), F.col(link).alias("l"))
    known = nodes.select(F.col("n").alias("l"))
    # A link to an unknown node ends the chain there.
    state = (
        nodes.join(known.withColumn("_ok", F.lit(True)), "l", "left")
        .select(
            "n",
            F.when(F.col("_ok"), F.col("l")).alias("ptr"),
            F.when(F.col("_ok"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        )
        .withColumn("root", F.when(F.col("ptr").isNull(), F.col("n")))
        .checkpoint()
    )
    resolved = state.filter(F.col("root").isNotNull()).count()
    while True:
        todo = state.filter(F.col("root").isNull())
        target = state.select(
            F.col("n").alias("ptr"), F.col("ptr").alias("t_ptr"), F.col("dist").alias("t_dist"), F.col("root").alias("t_root")
        )
        advanced = todo.join(target, "ptr").select(
            "n",
            F.when(F.col("t_root").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("t_ptr")).alias("ptr"),
            (F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_root").alias("root"),
        )
        state = state.filter(F.col("root").isNotNull()).unionByName(advanced).checkpoint()
        now_resolved = state.filter(F.col("root").isNotNull()).count()
        if now_resolved == resolved:
            break
        resolved = now_resolved
    return state.select(
        F.col("n").alias(node),
        F.col("root"),
        F.when(F.col("root").isNotNull(), F.col("dist")).cast("int").alias("depth"),
        F.col("root").isNull().alias("in_cycle"),
    )
