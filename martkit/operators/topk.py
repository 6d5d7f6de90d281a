"""Top-k with deterministic tie breaking.

``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each partition
keeps its own best n rows and only those reach the final merge, so there is
no full sort and no single-task bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    return df.orderBy(*order).limit(n)
