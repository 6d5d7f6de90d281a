"""Repeated order lines are looked for in all shuffle partitions, so that no task holds a large share of the lines."""

import math

import pytest

from martkit.operators import rows
from martkit.operators.rows import unique_lines_by_order
from martkit.plans import analytics, patterns, reports, views
from martkit.sources.tables import Tables


def test_few_lines_keep_their_partitions(spark, root):
    assert unique_lines_by_order(Tables(spark, root).order_lines).rdd.getNumPartitions() == 8


@pytest.mark.parametrize("run", [
    analytics.run_sales_cube,
    patterns.run_product_cost_revenue_ratio,
    reports.run_products_by_employee,
    reports.run_top_products_in_germany,
    views.run_customer_orders,
    views.run_customer_orders_daily_extract,
    reports.run_top_products_in_country,
    reports.run_top_product_by_revenue_in_country,
    views.run_publish_sales_views,
])
def test_reports_keep_partitions_of_lines(spark, root, capsys, run):
    run(spark, root).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_many_lines_get_more_partitions(spark):
    lines = spark.range(20 * rows.LINES_PER_PARTITION).selectExpr("id div 5 AS order_id", "id AS line_id")
    assert unique_lines_by_order(lines).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("run", [
    patterns.run_product_cost_revenue_ratio,
    reports.run_products_by_employee,
    reports.run_top_products_in_germany,
    views.run_customer_orders,
    views.run_customer_orders_daily_extract,
    reports.run_top_products_in_country,
    reports.run_top_product_by_revenue_in_country,
    views.run_publish_sales_views,
])
def test_partitions_of_reports_grow_with_the_lines(spark, root, capsys, monkeypatch, run):
    monkeypatch.setattr(rows, "LINES_PER_PARTITION", 1_000)
    partitions = math.ceil(Tables(spark, root).order_lines.count() / 1_000)
    run(spark, root).explain()
    assert f", {partitions}), REPARTITION_BY_NUM" in capsys.readouterr().out
