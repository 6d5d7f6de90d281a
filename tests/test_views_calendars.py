"""Customer order views and calendars against their DuckDB statements, plus fixed examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans import calendars as cal
from martkit.plans import views as vw
from tests.oracle import assert_same_rows, duck

CASES = [
    ("customer_orders", vw.run_customer_orders, vw.CUSTOMER_ORDERS_SQL),
    ("customer_orders_yesterday", vw.run_customer_orders_yesterday, vw.CUSTOMER_ORDERS_YESTERDAY_SQL),
    ("customer_orders_daily_extract", vw.run_customer_orders_daily_extract, vw.CUSTOMER_ORDERS_DAILY_EXTRACT_SQL),
    ("active_product_catalog", vw.run_active_product_catalog, vw.ACTIVE_PRODUCT_CATALOG_SQL),
    ("us_date_format", vw.run_us_date_format, vw.US_DATE_FORMAT_SQL),
    ("compact_date_format", vw.run_compact_date_format, vw.COMPACT_DATE_FORMAT_SQL),
    ("date_dimension", cal.run_date_dimension, cal.DATE_DIMENSION_SQL),
    ("working_hours", cal.run_working_hours, cal.WORKING_HOURS_SQL),
]


@pytest.mark.parametrize("which", ["root", "odd_root"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, which, name, run, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(run(spark, folder), duck(folder), sql)


def test_daily_extract_rerun_replaces_days(spark, root):
    first = {r.order_day: r for r in vw.run_customer_orders_daily_extract(spark, root).collect()}
    again = {r.order_day: r for r in vw.run_customer_orders_daily_extract(spark, root).collect()}
    assert first == again


def test_date_dimension_example_and_weeks(spark):
    days = spark.createDataFrame(
        [(dt.date(2020, 7, 14),), (dt.date(2020, 1, 5),), (dt.date(2021, 1, 1),), (dt.date(2000, 12, 31),)], "date date"
    )
    rows = {r.date: r for r in cal.date_attributes(days).collect()}
    d = rows[dt.date(2020, 7, 14)]
    assert (d.sk_date, d.calendar_quarter, d.day_name_long, d.day_name_short) == (20200714, 3, "Tuesday", "Tue")
    assert (d.day_number_of_week, d.day_number_of_year, d.day_suffix, d.fiscal_week, d.fiscal_year_period) == (3, 196, "14th", 29, "202007")
    assert rows[dt.date(2020, 1, 5)].fiscal_week == 2
    assert rows[dt.date(2021, 1, 1)].fiscal_week == 1
    assert rows[dt.date(2000, 12, 31)].fiscal_week == 54


def test_date_dimension_each_year_once(spark, root):
    dim = cal.run_date_dimension(spark, root)
    again = cal.run_date_dimension(spark, root)
    assert dim.count() == again.count() == again.select("sk_date").distinct().count()


def test_day_suffixes(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d),) for d in (1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 31)], "date date")
    got = [r.day_suffix for r in cal.date_attributes(days).orderBy("date").collect()]
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd", "31st"]


def test_working_hours_examples(spark):
    spans = spark.createDataFrame(
        [
            (1, dt.date(2023, 7, 1), dt.date(2023, 7, 17)),
            (2, dt.date(2023, 7, 12), dt.date(2023, 7, 13)),
            (3, dt.date(2023, 7, 2), dt.date(2023, 7, 2)),
            (4, dt.date(2023, 7, 5), dt.date(2023, 7, 1)),
            (5, dt.date(2023, 7, 5), None),
        ],
        "id int, s date, e date",
    )
    got = dict(spans.select("id", cal.working_hours_between(F.col("s"), F.col("e")).alias("h")).collect())
    assert got == {1: 312, 2: 48, 3: 24, 4: 0, 5: 0}
