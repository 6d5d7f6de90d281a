"""Calendars: the date dimension and working hours between two days.

Both are pure column expressions: a year becomes its days with
``explode(sequence(...))``, and a day range is counted with a higher-order
``filter`` over its days, all inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import day_suffix, fiscal_week, yyyymmdd
from martkit.session import output_dir
from martkit.sources.sinks import write_partitions
from martkit.sources.tables import Tables

DATE_DIMENSION_COLUMNS = [
    "sk_date", "key_date", "date", "calendar_day", "calendar_month", "calendar_quarter", "calendar_year",
    "day_name_long", "day_name_short", "day_number_of_week", "day_number_of_year", "day_suffix",
    "fiscal_week", "fiscal_period", "fiscal_quarter", "fiscal_year", "fiscal_year_period",
]


def dates_of_years(years: DataFrame, year: str = "year") -> DataFrame:
    """One row per day of each distinct year in ``years``."""
    return years.select(F.col(year).cast("int").alias("_y")).distinct().select(
        F.explode(F.sequence(F.make_date("_y", F.lit(1), F.lit(1)), F.make_date("_y", F.lit(12), F.lit(31)))).alias("date")
    )


def date_attributes(days: DataFrame, day: str = "date") -> DataFrame:
    """The 17 calendar and fiscal attributes of each day."""
    d = F.col(day)
    return days.select(
        yyyymmdd(d).alias("sk_date"),
        d.alias("key_date"),
        d.alias("date"),
        F.dayofmonth(d).alias("calendar_day"),
        F.month(d).alias("calendar_month"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "EEEE").alias("day_name_long"),
        F.left(F.date_format(d, "EEEE"), F.lit(3)).alias("day_name_short"),
        F.dayofweek(d).alias("day_number_of_week"),
        F.dayofyear(d).alias("day_number_of_year"),
        day_suffix(d).alias("day_suffix"),
        fiscal_week(d).alias("fiscal_week"),
        F.month(d).alias("fiscal_period"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
        F.date_format(d, "yyyyMM").alias("fiscal_year_period"),
    )


def date_dimension(orders: DataFrame) -> DataFrame:
    """Date dimension for every calendar year with at least one order."""
    years = orders.select(F.year("order_date").alias("year")).filter(F.col("year").isNotNull())
    return date_attributes(dates_of_years(years))


DATE_DIMENSION_SQL = """
WITH y AS (SELECT DISTINCT year(order_date) AS y FROM order_headers WHERE order_date IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d FROM y)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS sk_date, d AS key_date, d AS date,
       day(d) AS calendar_day, month(d) AS calendar_month, quarter(d) AS calendar_quarter, year(d) AS calendar_year,
       dayname(d) AS day_name_long, left(dayname(d), 3) AS day_name_short,
       dayofweek(d) + 1 AS day_number_of_week, dayofyear(d) AS day_number_of_year,
       CAST(day(d) AS VARCHAR) || CASE WHEN day(d) IN (11, 12, 13) THEN 'th' WHEN day(d) % 10 = 1 THEN 'st'
            WHEN day(d) % 10 = 2 THEN 'nd' WHEN day(d) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       CAST((dayofyear(d) + dayofweek(make_date(year(d), 1, 1)) + 1 - 2) // 7 + 1 AS INTEGER) AS fiscal_week,
       month(d) AS fiscal_period, quarter(d) AS fiscal_quarter, year(d) AS fiscal_year,
       strftime(d, '%Y%m') AS fiscal_year_period
FROM d
"""


def write_date_dimension(dim: DataFrame, path: str) -> DataFrame:
    """Write the dimension partitioned by year; a rerun replaces the years it covers.

    Returns the dimension itself, which stays valid when a later run
    rewrites the same year folders.
    """
    write_partitions(dim, path, ["calendar_year"])
    return dim.select(*DATE_DIMENSION_COLUMNS)


def counts_as_working_day(d: Column) -> Column:
    """Every day except Sundays and each month's first two Saturdays (day of month 1-14)."""
    weekday = F.dayofweek(d)
    return ~((weekday == 1) | ((weekday == 7) & (F.dayofmonth(d) <= 14)))


def working_hours_between(start: Column, end: Column) -> Column:
    """24 x the counted days in [start, end]; both ends always count; 0 when end is null or before start."""
    days = F.sequence(start, end)
    counted = F.size(F.filter(days, lambda d: counts_as_working_day(d) | (d == start) | (d == end)))
    return F.when(end.isNull() | start.isNull() | (end < start), F.lit(0)).otherwise(counted * 24).cast("int")


def working_hours(orders: DataFrame) -> DataFrame:
    spans = orders.select(
        "order_id", F.to_date("order_date").alias("start_date"), F.to_date("ship_date").alias("end_date")
    )
    return spans.withColumn("no_of_hours", working_hours_between(F.col("start_date"), F.col("end_date")))


WORKING_HOURS_SQL = """
WITH s AS (SELECT order_id, CAST(order_date AS DATE) AS start_date, CAST(ship_date AS DATE) AS end_date FROM order_headers)
SELECT order_id, start_date, end_date,
  CASE WHEN end_date IS NULL OR start_date IS NULL OR end_date < start_date THEN 0 ELSE
    CAST(24 * (SELECT count(*) FROM (SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d)
               WHERE d = start_date OR d = end_date OR NOT (dayofweek(d) = 0 OR (dayofweek(d) = 6 AND day(d) <= 14))) AS INTEGER)
  END AS no_of_hours
FROM s
"""


def run_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    dim = date_dimension(Tables(spark, root).order_headers)
    return write_date_dimension(dim, output_dir(spark) + "/date_dimension")


def run_working_hours(spark: SparkSession, root: str) -> DataFrame:
    return working_hours(Tables(spark, root).order_headers)
