"""Row numbers within large groups without sending a group to one task.

A window partitioned by a low-cardinality column (a person type, a
category) puts each whole group into a single task. Here rows are instead
range-partitioned by (group, order keys), numbered inside each partition, and
shifted by the counts of the same group in the partitions before it. Only a
(partition x group) count table is combined by a window, and its size is
bounded by the partition count times the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir


def position_in_group(df: DataFrame, group: str, order: list[str], out: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... within each ``group`` following ``order``.

    ``order`` must be a total order (end it with a unique key) so that a
    recomputed partition numbers its rows the same way.
    """
    checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (
        df.repartitionByRange(n, group, *order)
        .sortWithinPartitions(group, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        # Range bounds come from a sample. Written once, so that counts and rows see the same partitions.
        .checkpoint()
    )
    counts = keyed.groupBy("_pid", group).agg(F.min("_mid").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        keyed.join(offsets, ["_pid", group])
        .withColumn(out, (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("int"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
