"""Sales star build against its DuckDB statement."""

from __future__ import annotations

from datetime import timedelta

import pytest

from martkit.plans import star
from martkit.sources.tables import Tables
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_sales_star_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(star.run_sales_star_build(spark, folder), duck(folder), star.SALES_STAR_BUILD_SQL)


def test_fact_months_replace_on_rerun(spark, root, scratch):
    t = Tables(spark, root)
    fact = star.sales_fact(t.order_lines, t.order_headers, t.customer_dim, t.addresses)
    target = f"{scratch}/star_rerun"
    star.write_sales_star(fact, t.order_headers, target)
    star.write_sales_star(fact, t.order_headers, target)
    assert spark.read.parquet(f"{target}/sales_fact").count() == fact.count()


def test_spread_gives_large_values_several_files(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from martkit.sources.sinks import spread_for_partitioned_write

    df = spark.range(0, 20000, 1, 8).select(
        F.when(F.col("id") < 18000, "big").otherwise("small").alias("day"), F.col("id").alias("k"), F.rand(1).alias("v")
    )
    out = os.path.join(scratch, "spread")
    # A tiny target size makes adaptive execution split the large value as it would split a large day.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    try:
        spread_for_partitioned_write(df, "day").write.mode("overwrite").partitionBy("day").parquet(out)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {day: len([f for f in os.listdir(f"{out}/day={day}") if f.endswith(".parquet")]) for day in ("big", "small")}
    assert files["big"] > 1 and files["small"] == 1
    assert spark.read.parquet(out).count() == 20000


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_late_arriving_orders_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(star.run_late_arriving_orders(spark, folder), duck(folder), star.LATE_ARRIVING_ORDERS_SQL)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_sales_star_refresh_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(star.run_sales_star_refresh(spark, folder), duck(folder), star.SALES_STAR_REFRESH_SQL)


def test_refresh_catches_up_after_a_long_pause(spark, root, scratch):
    from pyspark.sql import functions as F

    t = Tables(spark, root)
    newest = t.order_headers.select(F.max("loaded_at")).first()[0]
    early = t.order_headers.filter(F.col("loaded_at") < F.lit(str(newest - timedelta(days=200))).cast("timestamp_ntz"))
    target = f"{scratch}/star_pause"
    for orders in (early, t.order_headers):
        star.refresh_sales_star(t.order_lines, orders, t.customer_dim, t.addresses, target)
        fact = star.sales_fact(t.order_lines, orders, t.customer_dim, t.addresses)
        assert spark.read.parquet(f"{target}/sales_fact").count() == fact.count()
    assert star.loaded_until(spark, target) == newest


def test_written_months_are_read_without_shuffling_the_fact(spark, root, scratch, capsys):
    t = Tables(spark, root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the order months looked large
    try:
        star.refresh_sales_star(t.order_lines, t.order_headers, t.customer_dim, t.addresses, f"{scratch}/star_months").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in capsys.readouterr().out
