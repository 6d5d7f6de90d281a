"""Snapshot writers.

A change never overwrites the table it reads: each job writes a new snapshot
folder and returns the DataFrame read back from it, so downstream work starts
from the written files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing what was there) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace only the partitions present in ``df`` under ``path``.

    Uses dynamic partition overwrite, so a rerun for some days rewrites those
    days and leaves the others as they are.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet folder at ``path``, or None if nothing has been written there yet. Every other read error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def spread_for_partitioned_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle rows by ``partition_col`` with the ``rebalance`` hint before a partitioned write.

    Repartitioning by the partition column alone would make one task write a
    whole day or month, however large. With ``rebalance``, adaptive
    execution splits an oversized partition into several tasks and merges
    small ones, using the sizes it measures at run time, so no extra pass
    over the data is needed.
    """
    return df.hint("rebalance", partition_col)
