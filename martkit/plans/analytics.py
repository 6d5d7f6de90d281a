"""Customer retention and the sales cube: totals at several levels, with exact distinct counts.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.rows import unique_lines_by_order
from martkit.sources.tables import Tables


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month ordered again in each later month, and for how much.

    Orders are combined per customer and month first, so a customer with very
    many orders is a few rows in everything that follows.
    """
    month = F.trunc(F.to_date("order_date"), "month").alias("month")
    active = orders.groupBy("customer_id", month).agg(F.sum("total_due").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    by_month = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("spent").cast("decimal(29,4)").alias("revenue"))
    )
    # In its first month every customer of a cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return by_month.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


CUSTOMER_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM order_headers GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, CAST(o.order_date AS DATE)) AS INTEGER) AS months_since, s.cohort_size,
       count(DISTINCT o.customer_id) AS active_customers, count(DISTINCT o.customer_id) / s.cohort_size AS retention, sum(o.total_due) AS revenue
FROM order_headers o JOIN c ON c.customer_id = o.customer_id JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2, 3
"""

CUBE_KEYS = ["fiscal_year", "fiscal_quarter", "country", "category"]


def sales_cube(lines: DataFrame, orders: DataFrame, addresses: DataFrame, products: DataFrame) -> DataFrame:
    """Customers, orders, units and revenue by fiscal period, ship-to country and category, with all subtotals.

    A null key means all of its values. Lines are first combined per order
    and category, then per order; so each row is one order of its group, and
    after combining per customer each row is one customer. Distinct counts
    become plain counts that combine before every shuffle.
    """
    countries = addresses.select(F.col("address_id").alias("ship_to_address_id"), "country_name")
    placed = orders.select(
        "order_id", "customer_id", "ship_to_address_id", F.year("order_date").alias("fiscal_year"), F.quarter("order_date").alias("fiscal_quarter")
    ).join(countries, "ship_to_address_id", "left").withColumn("country", F.coalesce("country_name", F.lit("Unknown")))
    sold = (
        unique_lines_by_order(lines).select("order_id", "product_id", "order_qty", "line_total")
        .join(products.select("product_id", "category_name"), "product_id", "left")
        .withColumn("category", F.explode(F.array(F.coalesce("category_name", F.lit("Unknown")), F.lit(None))))
        .groupBy("order_id", "category")
        .agg(F.sum("order_qty").alias("units"), F.sum("line_total").cast("decimal(38,6)").alias("revenue"))
    )
    year, quarter, none = F.col("fiscal_year"), F.col("fiscal_quarter"), F.lit(None).cast("int")
    period = lambda y, q: F.struct(y.alias("fiscal_year"), q.alias("fiscal_quarter"))
    grouped = (
        placed.join(sold, "order_id")
        .withColumn("period", F.explode(F.array(period(year, quarter), period(year, none), period(none, none))))
        .withColumn("country", F.explode(F.array("country", F.lit(None))))
        .select("customer_id", "period.*", "country", "category", "units", "revenue")
    )
    per_customer = grouped.groupBy(*CUBE_KEYS, "customer_id").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,6)").alias("revenue")
    )
    return per_customer.groupBy(*CUBE_KEYS).agg(
        F.count("customer_id").alias("customer_count"),
        F.sum("orders").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )


SALES_CUBE_SQL = """
WITH l AS (
  SELECT year(o.order_date) AS y, quarter(o.order_date) AS q, coalesce(a.country_name, 'Unknown') AS country,
         coalesce(p.category_name, 'Unknown') AS category, o.customer_id, o.order_id, l.order_qty, l.line_total
  FROM (SELECT DISTINCT line_id, order_id, product_id, order_qty, line_total FROM order_lines) l
  JOIN order_headers o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id
  LEFT JOIN addresses a ON a.address_id = o.ship_to_address_id)
SELECT y AS fiscal_year, q AS fiscal_quarter, country, category, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count, sum(order_qty) AS units, sum(line_total) AS revenue
FROM l GROUP BY GROUPING SETS ((y, q, country, category), (y, country, category), (country, category), (y, q, category), (y, category), (category),
                               (y, q, country), (y, country), (country), (y, q), (y), ())
HAVING count(*) > 0
"""


def run_customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(Tables(spark, root).order_headers)


def run_sales_cube(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_cube(t.order_lines, t.order_headers, t.addresses, t.products)
