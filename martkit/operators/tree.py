"""Org tree stored as a path of sibling numbers per node.

The root has the empty path; a node's parent is the node whose path is its
own path without the last element. Finding parents is an equi-join on the
path, never a walk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parent_path(path: Column) -> Column:
    """Path of the parent node; null for the root."""
    return F.when(F.size(path) > 0, F.slice(path, 1, F.size(path) - 1))


def parent_links(nodes: DataFrame, id_col: str = "business_entity_id", path_col: str = "org_node") -> DataFrame:
    """(child_id, parent_id) for every node whose parent node exists."""
    children = nodes.select(F.col(id_col).alias("child_id"), parent_path(F.col(path_col)).alias("_parent_path"))
    parents = nodes.select(F.col(id_col).alias("parent_id"), F.col(path_col).alias("_parent_path"))
    return children.join(parents, "_parent_path").select("child_id", "parent_id")
