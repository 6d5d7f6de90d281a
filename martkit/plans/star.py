"""Sales star schema: the order-line fact keyed to the date dimension, the
customer version valid at order time, the product and the ship country.

The customer version is an as-of lookup. It is resolved once per order, not
per line: orders are equi-joined to the list of the customer's versions (a
handful) and the latest version whose validity interval holds the order
time is kept. Lines then meet their order on order_id, the one shuffle of
the largest table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.dates import yyyymmdd
from martkit.operators.rows import unique_lines_by_order
from martkit.plans.calendars import date_dimension, write_date_dimension
from martkit.session import output_dir
from martkit.sources.sinks import read_if_written, spread_for_partitioned_write, write_partitions
from martkit.sources.tables import Tables

FACT_COLUMNS = [
    "line_id", "order_id", "sk_date", "customer_id", "customer_version", "product_id", "order_qty", "line_total", "ship_country",
]


def with_customer_version(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``customer_version``: effective_date of the customer's version valid at order_date, the latest if several, else null.

    A customer's versions travel as one list, so every order stays one row.
    """
    version = F.struct("effective_date", "expiry_date")
    versions = dim.groupBy("customer_id").agg(F.collect_set(version).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["effective_date"] <= F.col("order_date")) & (
        v["expiry_date"].isNull() | (F.col("order_date") < v["expiry_date"])))
    return orders.join(versions, "customer_id", "left").withColumn("customer_version", F.array_max(valid)["effective_date"]).drop("_versions")


def sales_fact(lines: DataFrame, orders: DataFrame, dim: DataFrame, addresses: DataFrame) -> DataFrame:
    countries = addresses.select(F.col("address_id").alias("ship_to_address_id"), F.col("country_name").alias("ship_country"))
    per_order = (
        with_customer_version(orders.select("order_id", "customer_id", "order_date", "ship_to_address_id"), dim)
        .join(countries, "ship_to_address_id", "left")
        .select("order_id", "customer_id", "order_date", "customer_version", "ship_country")
    )
    return (
        unique_lines_by_order(lines)
        .select("line_id", "order_id", "product_id", "order_qty", "line_total")
        .join(per_order, "order_id")
        .withColumn("sk_date", yyyymmdd(F.col("order_date")))
    )


SALES_STAR_BUILD_SQL = """
WITH v AS (
  SELECT o.order_id, max(d.effective_date) AS customer_version
  FROM order_headers o JOIN (SELECT DISTINCT customer_id, effective_date, expiry_date FROM customer_dim) d
    ON d.customer_id = o.customer_id AND d.effective_date <= o.order_date
   AND (d.expiry_date IS NULL OR o.order_date < d.expiry_date)
  GROUP BY o.order_id)
SELECT l.line_id, l.order_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS sk_date, o.customer_id,
       v.customer_version, l.product_id, l.order_qty, l.line_total, a.country_name AS ship_country
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id
LEFT JOIN v ON v.order_id = o.order_id
LEFT JOIN addresses a ON a.address_id = o.ship_to_address_id
"""


def order_months(orders: DataFrame) -> DataFrame:
    return orders.select(F.date_format("order_date", "yyyyMM").alias("order_month")).distinct()


def write_fact_months(fact: DataFrame, months: DataFrame, path: str) -> DataFrame:
    """Replace the fact's order months under ``path`` and return the rows of ``months`` as written."""
    by_month = fact.withColumn("order_month", F.date_format("order_date", "yyyyMM"))
    written = write_partitions(spread_for_partitioned_write(by_month, "order_month"), path, ["order_month"])
    these = months.select(F.col("order_month").alias("_month"))
    # Other months may be there from earlier runs. Months are few, and as a broadcast they spare shuffling the fact.
    return written.join(F.broadcast(these), F.col("order_month").cast("string").eqNullSafe(F.col("_month")), "left_semi").select(*FACT_COLUMNS)


def write_sales_star(fact: DataFrame, orders: DataFrame, target: str) -> DataFrame:
    """Write the date dimension and the fact partitioned by order month; reruns replace rewritten months."""
    write_date_dimension(date_dimension(orders), f"{target}/date_dimension")
    return write_fact_months(fact, order_months(orders), f"{target}/sales_fact")


def late_arriving_orders(orders: DataFrame, days: int = 10) -> DataFrame:
    """Per order month: orders, those loaded more than ``days`` days after their order date, and the largest lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("order_date"))
    return orders.groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count("*").alias("orders"),
        F.count(F.when(lag > days, 1)).alias("late_orders"),
        F.max(lag).alias("max_lag_days"),
    )


LATE_ARRIVING_ORDERS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS orders,
       count(*) FILTER (WHERE date_diff('day', CAST(order_date AS DATE), CAST(loaded_at AS DATE)) > 10) AS late_orders,
       max(date_diff('day', CAST(order_date AS DATE), CAST(loaded_at AS DATE))) AS max_lag_days
FROM order_headers GROUP BY 1
"""


def months_loaded_since(orders: DataFrame, since=None, window_days: int = 30) -> DataFrame:
    """Order months (yyyyMM) of orders loaded at or after ``since``.

    Without ``since`` the cut is ``window_days`` before the latest load.
    """
    cut = (
        F.lit(str(since)).cast("timestamp_ntz")
        if since is not None
        else orders.select(F.max("loaded_at")).scalar() - F.expr(f"INTERVAL {int(window_days)} DAYS")
    )
    return order_months(orders.filter(F.col("loaded_at") >= cut))


def sales_star_refresh(lines: DataFrame, orders: DataFrame, dim: DataFrame, addresses: DataFrame, since=None) -> DataFrame:
    """Fact rows of the order months that rows loaded since ``since`` touch, ready to replace those months.

    Late orders change old months; rebuilding only the touched months and
    overwriting just their partitions keeps a refresh proportional to what
    arrived, not to the whole history.
    """
    months = months_loaded_since(orders, since)
    touched = orders.join(months, F.date_format(orders["order_date"], "yyyyMM") == months["order_month"], "left_semi")
    return sales_fact(lines, touched, dim, addresses).withColumn("order_month", F.date_format("order_date", "yyyyMM"))


SALES_STAR_REFRESH_SQL = """
WITH m AS (SELECT DISTINCT strftime(order_date, '%Y%m') AS order_month FROM order_headers
           WHERE loaded_at >= (SELECT max(loaded_at) FROM order_headers) - INTERVAL 30 DAY),
o AS (SELECT * FROM order_headers WHERE strftime(order_date, '%Y%m') IN (SELECT order_month FROM m)),
v AS (
  SELECT o.order_id, max(d.effective_date) AS customer_version
  FROM o JOIN (SELECT DISTINCT customer_id, effective_date, expiry_date FROM customer_dim) d
    ON d.customer_id = o.customer_id AND d.effective_date <= o.order_date
   AND (d.expiry_date IS NULL OR o.order_date < d.expiry_date)
  GROUP BY o.order_id)
SELECT l.line_id, l.order_id, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS sk_date, o.customer_id,
       v.customer_version, l.product_id, l.order_qty, l.line_total, a.country_name AS ship_country
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN o ON o.order_id = l.order_id
LEFT JOIN v ON v.order_id = o.order_id
LEFT JOIN addresses a ON a.address_id = o.ship_to_address_id
"""


def run_late_arriving_orders(spark: SparkSession, root: str) -> DataFrame:
    return late_arriving_orders(Tables(spark, root).order_headers)


def loaded_until(spark: SparkSession, target: str):
    """Largest loaded_at that the last finished build or refresh of the star under ``target`` covered; None before the first."""
    loads = read_if_written(spark, f"{target}/loads", "loaded_until timestamp_ntz, finished_at timestamp")
    return None if loads is None else loads.select(F.max_by("loaded_until", "finished_at")).first()[0]


def record_load(spark: SparkSession, target: str, until) -> None:
    """Note with the star that all orders loaded up to ``until`` are in it."""
    load = spark.createDataFrame([(until,)], "loaded_until timestamp_ntz").withColumn("finished_at", F.current_timestamp())
    load.coalesce(1).write.mode("append").parquet(f"{target}/loads")


def refresh_sales_star(
    lines: DataFrame, orders: DataFrame, dim: DataFrame, addresses: DataFrame, target: str, window_days: int = 30
) -> DataFrame:
    """Bring the star's fact under ``target`` up to date and return the rows of the months that recent loads touch.

    Rewrites every month with orders loaded since the last finished build or
    refresh, and at least those of the last ``window_days`` of loads. Without
    an earlier one all months are written. The returned rows are those of the
    last ``window_days``, however much had to be caught up.
    """
    spark = orders.sparkSession
    newest = orders.select(F.max("loaded_at")).first()[0]
    before = loaded_until(spark, target)
    recent = months_loaded_since(orders, window_days=window_days)
    if before is None:
        fact = sales_fact(lines, orders, dim, addresses)
    else:
        since = min(before, newest - timedelta(days=window_days)) if newest else before
        fact = sales_star_refresh(lines, orders, dim, addresses, since)
    written = write_fact_months(fact, recent, f"{target}/sales_fact")
    record_load(spark, target, newest)
    return written


def run_sales_star_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return refresh_sales_star(t.order_lines, t.order_headers, t.customer_dim, t.addresses, output_dir(spark) + "/sales_star")


def run_sales_star_build(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    target = output_dir(spark) + "/sales_star"
    newest = t.order_headers.select(F.max("loaded_at")).first()[0]
    fact = sales_fact(t.order_lines, t.order_headers, t.customer_dim, t.addresses)
    written = write_sales_star(fact, t.order_headers, target)
    record_load(spark, target, newest)
    return written
