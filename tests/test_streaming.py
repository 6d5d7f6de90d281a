"""Streaming jobs: final results equal the batch rule, with late rows and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from martkit.plans.history import CUSTOMER_DIM_STREAM_SCD2_SQL, customer_dim_from_extracts
from martkit.sources.schemas import SCHEMAS
from martkit.sources.tables import Tables
from martkit.streaming import customer_dim as cds
from tests.oracle import assert_same_frames, assert_same_rows, duck


def test_stream_scd2_matches_sql(spark, odd_root):
    assert_same_rows(cds.run_customer_dim_stream_scd2(spark, odd_root), duck(odd_root), CUSTOMER_DIM_STREAM_SCD2_SQL)


def test_batch_extracts_match_sql(spark, root):
    t = Tables(spark, root)
    assert_same_rows(customer_dim_from_extracts(t.customer_dim, t.customer_stage), duck(root), CUSTOMER_DIM_STREAM_SCD2_SQL)


def _split_files(df, order_col, folder, parts, late_fraction=0.05):
    """Write ``df`` as ``parts`` files in ``order_col`` order, moving a few rows into later files (late arrivals)."""
    ranked = df.withColumn("_late", F.rand(7) < late_fraction).withColumn("_r", F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    files = []
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        part = ranked.filter(
            (~F.col("_late") & (F.col("_r") >= lo) & ((F.col("_r") < hi) | F.lit(i == parts - 1)))
            | (F.col("_late") & F.lit(i == parts - 1))
        ).drop("_late", "_r")
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        files.append(path)
    return files


def _move(src_dir, dst_dir, name):
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src_dir, f), os.path.join(dst_dir, f"{name}-{f}"))


def test_stream_scd2_late_rows_and_restart(spark, root, scratch):
    t = Tables(spark, root)
    staging = os.path.join(scratch, "stage_parts")
    parts = _split_files(t.customer_stage, "extracted_at", staging, 3)
    incoming = os.path.join(scratch, "stage_in")
    target, checkpoint = os.path.join(scratch, "dim_stream"), os.path.join(scratch, "dim_stream_ck")
    stream = lambda: spark.readStream.schema(SCHEMAS["customer_stage"]).option("maxFilesPerTrigger", 1).parquet(incoming)
    for i, p in enumerate(parts[:2]):
        _move(p, incoming, f"p{i}")
    cds.keep_dimension_current(spark, stream(), t.customer_dim, target, checkpoint).awaitTermination()
    _move(parts[2], incoming, "p2")
    cds.keep_dimension_current(spark, stream(), t.customer_dim, target, checkpoint).awaitTermination()
    got = cds.read_dimension(spark, t.customer_dim, target)
    assert_same_frames(got, customer_dim_from_extracts(t.customer_dim, t.customer_stage))
