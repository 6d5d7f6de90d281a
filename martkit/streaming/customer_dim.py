"""Type 2 customer dimension kept up to date from a stream of customer extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.history import KEY, SCD2_COLUMNS, customer_dim_from_extracts
from martkit.session import checkpoint_dir, fresh_path, output_dir
from martkit.sources.schemas import SCHEMAS
from martkit.sources.sinks import read_if_written, write_snapshot
from martkit.sources.tables import Tables, read_stream
from martkit.streaming.deltas import bucket_of, latest_per_key, read_log, write_batch


def merge_extracts(spark: SparkSession, dim: DataFrame, target: str):
    """foreachBatch function: log a batch of extracts and rewrite the versions of the keys it touches."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col(KEY).isNotNull()).withColumn("_bucket", bucket_of(F.col(KEY)))
        write_batch(rows, f"{target}/log", batch_id, ["_bucket"])
        buckets = [r._bucket for r in rows.select("_bucket").distinct().collect()]
        if not buckets:
            return
        keys = rows.select(KEY).distinct()
        history = read_log(spark, f"{target}/log", SCHEMAS["customer_stage"], buckets, batch_id).join(keys, KEY, "left_semi")
        versions = customer_dim_from_extracts(dim.join(keys, KEY, "left_semi"), history)
        write_batch(versions, f"{target}/deltas", batch_id)

    return merge


def read_dimension(spark: SparkSession, dim: DataFrame, target: str) -> DataFrame:
    """The dimension as of the last finished batch: base rows of untouched keys plus each touched key's latest versions."""
    deltas = read_if_written(spark, f"{target}/deltas")
    if deltas is None:
        return dim.select(*SCD2_COLUMNS)
    latest = latest_per_key(deltas, KEY).select(*SCD2_COLUMNS)
    return dim.select(*SCD2_COLUMNS).join(latest.select(KEY).distinct(), KEY, "left_anti").unionByName(latest)


def compact_dimension(spark: SparkSession, dim: DataFrame, target: str, path: str) -> DataFrame:
    """Write the merged dimension (base plus latest versions of touched keys) as one snapshot at ``path``."""
    return write_snapshot(read_dimension(spark, dim, target), path)


def keep_dimension_current(
    spark: SparkSession, stage_stream: DataFrame, dim: DataFrame, target: str, checkpoint: str, available_now: bool = True
):
    """Start the merging stream; with ``available_now`` it processes what is there and stops."""
    writer = stage_stream.writeStream.foreachBatch(merge_extracts(spark, dim, target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_customer_dim_stream_scd2(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = fresh_path(output_dir(spark), "customer_dim_stream")
    checkpoint = fresh_path(checkpoint_dir(spark), "customer_dim_stream")
    query = keep_dimension_current(spark, read_stream(spark, root, "customer_stage"), t.customer_dim, target, checkpoint)
    query.awaitTermination()
    return compact_dimension(spark, t.customer_dim, target, target + "/dimension")
