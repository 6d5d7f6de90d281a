"""Batch-keyed log and delta folders shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.sinks import read_if_written

LOG_BUCKETS = 64


def bucket_of(key: Column, buckets: int = LOG_BUCKETS) -> Column:
    """Stable hash bucket of a key; the log is partitioned by it so a batch reads only its buckets."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the folder of one micro-batch, replacing it if the batch is replayed."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str, buckets: list[int], upto: int) -> DataFrame:
    """Logged rows of the given buckets from batches up to ``upto``; partition filters prune the rest."""
    logged = read_if_written(spark, path, schema + ", _bucket int, batch_id bigint")
    if logged is None:
        return spark.createDataFrame([], schema + ", _bucket int, batch_id bigint")
    return logged.filter(F.col("_bucket").isin(buckets) & (F.col("batch_id") <= upto))


def latest_per_key(deltas: DataFrame, key: str) -> DataFrame:
    """Rows of each key from the latest batch that wrote that key."""
    latest = deltas.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return deltas.join(latest, [key, "batch_id"], "left_semi").drop("batch_id")
