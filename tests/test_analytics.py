"""Retention, cube, references, published views, exact decimals and white space."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martkit.functions.decimals import ratio_half_up
from martkit.functions.text import norm_endswith, norm_equals, norm_startswith
from martkit.plans import analytics, history, quality, reports, views
from martkit.streaming.deltas import read_if_written
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize(
    ("run", "sql"),
    [
        (analytics.run_customer_retention, analytics.CUSTOMER_RETENTION_SQL),
        (analytics.run_sales_cube, analytics.SALES_CUBE_SQL),
        (quality.run_broken_references, quality.BROKEN_REFERENCES_SQL),
        (views.run_publish_sales_views, views.PUBLISH_SALES_VIEWS_SQL),
        (reports.run_revenue_by_employee, reports.REVENUE_BY_EMPLOYEE_SQL),
    ],
)
def test_same_as_sql(spark, root, run, sql):
    assert assert_same_rows(run(spark, root), duck(root), sql) > 0


def test_retention_by_hand(spark):
    rows = [(1, "2024-01-31 10:00:00", "10"), (1, "2024-03-01 00:00:00", "5"), (1, "2024-03-09 00:00:00", "1"), (2, "2024-01-01 00:00:00", "2"), (3, "2024-03-02 00:00:00", "4")]
    orders = spark.createDataFrame(rows, "customer_id long, d string, t string").select(
        "customer_id", F.col("d").cast("timestamp_ntz").alias("order_date"), F.col("t").cast("decimal(19,4)").alias("total_due")
    )
    got = [(str(r.cohort_month), r.months_since, r.cohort_size, r.active_customers, r.retention, int(r.revenue)) for r in analytics.customer_retention(orders).collect()]
    assert sorted(got) == [("2024-01-01", 0, 2, 2, 1.0, 12), ("2024-01-01", 2, 2, 1, 0.5, 6), ("2024-03-01", 0, 1, 1, 1.0, 4)]


def test_ratios_round_once(spark):
    rows = [("124999.9996", "1000000"), ("0.125", "1"), ("-0.125", "1"), ("1", "0"), ("12.499999", "100"), ("1", "3"), (None, "1")]
    table = spark.createDataFrame(rows, "a string, b string").select(F.col("a").cast("decimal(30,6)"), F.col("b").cast("decimal(30,6)"))
    assert [r[0] for r in table.select(ratio_half_up(F.col("a"), F.col("b"))).collect()] == [0.12, 0.13, -0.13, None, 0.12, 0.33, None]


def test_all_surrounding_white_space_is_ignored(spark):
    table = spark.createDataFrame([("\tBike Store\r\n",), (" bike store ",), ("bike\tstore",)], "name string")
    assert table.filter(norm_equals("name", "Bike Store")).count() == 2
    assert table.filter(norm_startswith("name", "bike") & norm_endswith("name", "store")).count() == 3


def test_published_views_can_be_queried_by_name(spark, root):
    views.run_publish_sales_views(spark, root)
    names = spark.sql("SELECT product_name, company_name FROM active_product_catalog LIMIT 1").columns
    assert names == ["product_name", "company_name"]
    assert spark.sql("SELECT * FROM customer_orders_yesterday LIMIT 0").columns == views.CUSTOMER_ORDER_COLUMNS


def test_repeated_history_load_changes_nothing(spark, root):
    from martkit.session import output_dir

    counts = []
    for _ in range(2):
        history.run_customer_dim_scd4(spark, root)
        counts.append(spark.read.parquet(output_dir(spark) + "/customer_history").count())
    assert counts[0] == counts[1] > 0


def test_only_a_missing_folder_counts_as_not_written(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "part-0.parquet").write_text("not a parquet file, made up for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_written(spark, str(tmp_path)).collect()


def test_one_day_view_filters_lines_before_shuffling_them(spark, root):
    plan = views.run_customer_orders_yesterday(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Repartition", 1)[1]
    assert "LeftSemi" in below and "line_id" in below
