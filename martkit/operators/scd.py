"""Slowly changing dimension loads.

A stage is first reduced to one row per key (latest extract wins; keys with
conflicting rows at that time are set aside). Each key is then classified
once against the dimension's current rows (new, changed, unchanged, absent)
with one shuffle on the key, and every dimension type is a projection and
union of that classification. Expired history rows take no part in a load.

Comparisons are exact and null-safe: a null against a value is a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def judge_stage(stage: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Each key's latest stage rows with a ``verdict``: accepted, null_key or conflicting_key.

    Exact repeats count once, and per key the rows at the latest ``order``
    value win; several different rows at that time conflict. All rows with a
    null key are kept, to be set aside, and rows with a null ``order`` are not.

    The stage is read once and shuffled once. Each task passes on only the
    latest rows it has of a key, so a key with very many extracts is no burden.
    """
    part = [key, "_spread"]  # rows without key aren't one group
    cols = [key, *columns, order]
    rows = stage.select(*cols, F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*cols), F.lit(1024))).alias("_spread"))
    rows = rows.filter(F.col(key).isNull() | F.col(order).isNotNull())
    newest_first = Window.partitionBy(*part).orderBy(F.desc(F.when(F.col(key).isNotNull(), F.col(order))))
    latest = rows.withColumn("_rank", F.rank().over(newest_first)).filter("_rank = 1").drop("_rank").distinct()
    alone = F.count("*").over(Window.partitionBy(*part)) == 1
    verdict = F.when(F.col(key).isNull(), "null_key").when(alone, "accepted").otherwise("conflicting_key")
    return latest.withColumn("verdict", verdict).drop("_spread")


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs; nulls compare as values."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def classify(current: DataFrame, stage: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Full join of current dimension rows and stage rows on ``key``.

    Current columns are prefixed ``d_``, stage columns ``s_``; ``status`` is
    new, changed, unchanged or absent (key missing from the stage).
    """
    d = current.select(key, *[F.col(c).alias(f"d_{c}") for c in current.columns if c != key], F.lit(True).alias("_in_dim"))
    s = stage.select(key, *[F.col(c).alias(f"s_{c}") for c in stage.columns if c != key], F.lit(True).alias("_in_stage"))
    joined = d.join(s, key, "full")
    changed = differs([F.col(f"d_{c}") for c in tracked], [F.col(f"s_{c}") for c in tracked])
    status = (
        F.when(F.col("_in_dim").isNull(), "new")
        .when(F.col("_in_stage").isNull(), "absent")
        .when(changed, "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("status", status).drop("_in_dim", "_in_stage")


def scd0(current: DataFrame, stage: DataFrame, key: str) -> DataFrame:
    """Keep every dimension row; add stage keys the dimension lacks."""
    new = stage.join(current.select(key), key, "left_anti")
    return current.unionByName(new.select(*current.columns))


def scd1(current: DataFrame, stage: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Overwrite all tracked columns of changed keys; insert new keys."""
    c = classify(current, stage, key, tracked)
    take_stage = F.col("status").isin("new", "changed")
    return c.select(key, *[F.when(take_stage, F.col(f"s_{t}")).otherwise(F.col(f"d_{t}")).alias(t) for t in tracked])


def scd2(
    current: DataFrame, stage: DataFrame, key: str, tracked: Sequence[str], as_of: Column,
    carry: tuple[str, str] | None = None,
) -> DataFrame:
    """Versioned load: expire changed current rows at ``as_of`` and add new current versions.

    ``current`` holds the dimension's current rows with effective_date,
    expiry_date and is_current. The result has the rows that are current now
    and those that have just expired; older history isn't needed. With
    ``carry=(col, previous_col)`` each new version stores the expired row's
    ``col`` in ``previous_col`` (type 6); new keys get null there.
    """
    c = classify(current, stage, key, tracked)
    dim_cols = [x for x in current.columns if x != key]

    def version(values: dict[str, Column]) -> Column:
        return F.struct(*[values[x].cast(current.schema[x].dataType).alias(x) for x in dim_cols])

    stored = {x: F.col(f"d_{x}") for x in dim_cols}
    expired = version({**stored, "expiry_date": as_of, "is_current": F.lit(False)})
    fresh_values = {t: F.col(f"s_{t}") for t in tracked}
    fresh_values.update(effective_date=as_of, expiry_date=F.lit(None).cast("timestamp_ntz"), is_current=F.lit(True))
    if carry:
        fresh_values[carry[1]] = F.col(f"d_{carry[0]}")
    fresh = version({x: fresh_values.get(x, F.lit(None)) for x in dim_cols})
    # One joined row gives one or two versions, so the join runs once.
    versions = (
        F.when(F.col("status") == "changed", F.array(expired, fresh))
        .when(F.col("status") == "new", F.array(fresh))
        .otherwise(F.array(version(stored)))
    )
    return c.select(key, F.inline(versions))


def scd3(current: DataFrame, stage: DataFrame, key: str, col: str, previous_col: str, insert_cols: Sequence[str]) -> DataFrame:
    """On a change of ``col`` keep the old value in ``previous_col``; insert new keys with ``insert_cols`` only."""
    c = classify(current, stage, key, [col])
    out = []
    for x in [x for x in current.columns if x != key]:
        if x == col:
            expr = F.when(F.col("status").isin("new", "changed"), F.col(f"s_{x}")).otherwise(F.col(f"d_{x}"))
        elif x == previous_col:
            expr = (
                F.when(F.col("status") == "changed", F.col(f"d_{col}"))
                .when(F.col("status") == "new", F.lit(None))
                .otherwise(F.col(f"d_{x}"))
            )
        elif x in insert_cols:
            expr = F.when(F.col("status") == "new", F.col(f"s_{x}")).otherwise(F.col(f"d_{x}"))
        else:
            expr = F.when(F.col("status") == "new", F.lit(None)).otherwise(F.col(f"d_{x}"))
        out.append(expr.cast(current.schema[x].dataType).alias(x))
    return c.select(key, *out)


def scd4(current: DataFrame, stage: DataFrame, key: str, tracked: Sequence[str], as_of: Column) -> tuple[DataFrame, DataFrame]:
    """(dimension, history rows): matched and new keys take stage values; old values of changed keys go to history."""
    c = classify(current, stage, key, tracked)
    take_stage = F.col("status").isin("new", "changed", "unchanged")
    dim = c.select(key, *[F.when(take_stage, F.col(f"s_{t}")).otherwise(F.col(f"d_{t}")).alias(t) for t in tracked])
    history = c.filter(F.col("status") == "changed").select(
        key, *[F.col(f"d_{t}").alias(t) for t in tracked], as_of.alias("snapshot_date")
    )
    return dim, history
