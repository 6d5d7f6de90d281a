"""Jobs on tables without rows, and new orders on their way into the star."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martkit.plans import history, patterns, star
from martkit.sources.schemas import SCHEMAS, struct
from martkit.sources.tables import Tables


@pytest.fixture(scope="module")
def without_orders(spark, root, scratch):
    """The test tables with no orders, order lines or requests."""
    folder = os.path.join(scratch, "without-orders")
    for name in SCHEMAS:
        table = Tables(spark, root).__getattr__(name)
        (table.limit(0) if name.startswith("order_") else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_type_4_load_that_changes_nobody(spark, root, scratch):
    """The stage holds only what the dimension already has."""
    t = Tables(spark, root)
    folder, before = os.path.join(scratch, "unchanged"), spark.conf.get("spark.martkit.output.dir")
    current = t.customer_dim.filter("is_current")
    stage = current.select("customer_id", "name", "address", "phone_number", F.col("effective_date").alias("extracted_at"))
    t.customer_dim.write.parquet(f"{folder}/customer_dim.parquet")
    stage.write.parquet(f"{folder}/customer_stage.parquet")
    spark.conf.set("spark.martkit.output.dir", folder + "/out")
    try:
        rows = history.run_customer_dim_scd4(spark, folder)
        assert rows.groupBy("target").count().collect() == [("dim", current.count())]
    finally:
        spark.conf.set("spark.martkit.output.dir", before)


def test_departments_without_pay_have_no_share(spark):
    staff = spark.sql(
        "SELECT * FROM VALUES ('A', 'United States', 30BD), ('B', 'France', NULL), ('C', 'United States', 10BD), ('C', 'Spain', 5BD)"
        " AS staff(department, work_country, pay_rate)"
    )
    got = {r.department: (r.domestic_pct, r.international_pct) for r in patterns.pay_share_by_department(staff).collect()}
    assert got == {"A": (75, 0), "B": (0, 0), "C": (25, 100)}
