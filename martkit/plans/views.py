"""Customer order views, the product catalogue and date formatting.

The customer order view joins four large tables; it is planned so the
largest one (order lines) is shuffled once: customer names are resolved per
customer, attached per order, and only then joined to the lines on order_id.
The hot reseller customer meets a per-customer name table with one row for
it, and adaptive execution splits its skewed partition. Names are resolved
only for customers that appear in the given orders, so a one-day view does
not join every customer to every person.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import joined_name
from martkit.operators.rows import lines_of, unique_lines_by_order
from martkit.session import output_dir
from martkit.sources.sinks import spread_for_partitioned_write, write_partitions
from martkit.sources.tables import Tables

CUSTOMER_ORDER_COLUMNS = [
    "line_id", "company_name", "order_id", "order_date", "product_id", "product_name", "quantity", "unit_price", "total_price",
]


def customer_names(customers: DataFrame, companies: DataFrame, persons: DataFrame) -> DataFrame:
    """(customer_id, company_name): the store's name, else the person's name, else one space."""
    stores = companies.select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("_store_name"))
    people = persons.select(F.col("business_entity_id").alias("person_id"), "first_name", "last_name")
    return (
        customers.select("customer_id", "person_id", "store_id")
        .join(stores, "store_id", "left")
        .join(people, "person_id", "left")
        .select("customer_id", F.coalesce("_store_name", joined_name("first_name", "last_name")).alias("company_name"))
    )


def customer_orders(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, companies: DataFrame, persons: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per unique order line whose order, customer and product exist; total without discount."""
    ordering = customers.join(orders.select("customer_id").distinct(), "customer_id", "left_semi")
    named_orders = orders.select("order_id", "customer_id", "order_date").join(
        customer_names(ordering, companies, persons), "customer_id"
    )
    return (
        unique_lines_by_order(lines)
        .select("line_id", "order_id", "product_id", F.col("order_qty").alias("quantity"), "unit_price")
        .join(named_orders, "order_id")
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .withColumn("total_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(30,4)"))
        .select(*CUSTOMER_ORDER_COLUMNS)
    )


CUSTOMER_ORDERS_SQL = """
SELECT l.line_id, coalesce(s.name, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '')) AS company_name,
       o.order_id, o.order_date, l.product_id, pr.name AS product_name, l.order_qty AS quantity, l.unit_price,
       l.order_qty * l.unit_price AS total_price
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id
JOIN customer_accounts c ON c.customer_id = o.customer_id
JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN companies s ON s.business_entity_id = c.store_id
LEFT JOIN persons p ON p.business_entity_id = c.person_id
"""


def customer_orders_yesterday(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, companies: DataFrame, persons: DataFrame,
    products: DataFrame, as_of: str | dt.datetime = "2025-06-15 10:00:00",
) -> DataFrame:
    """The customer order view for orders placed on the calendar day before ``as_of``.

    The day window is a half-open timestamp range on order_date, so it is
    pushed down to the order scan before any join.
    """
    day = F.to_date(F.lit(str(as_of)).cast("timestamp_ntz"))
    window = (F.col("order_date") >= F.date_sub(day, 1).cast("timestamp_ntz")) & (
        F.col("order_date") < day.cast("timestamp_ntz")
    )
    placed = orders.filter(window)
    return customer_orders(lines_of(lines, placed), placed, customers, companies, persons, products)


CUSTOMER_ORDERS_YESTERDAY_SQL = CUSTOMER_ORDERS_SQL + """
WHERE o.order_date >= TIMESTAMP '2025-06-14 00:00:00' AND o.order_date < TIMESTAMP '2025-06-15 00:00:00'
"""


def daily_extract_summary(extract: DataFrame) -> DataFrame:
    """Per order day: lines, distinct orders and summed total price."""
    return extract.groupBy("order_day").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("total_price").cast("decimal(38,4)").alias("total_price"),
    )


def write_customer_orders_daily(view: DataFrame, path: str) -> DataFrame:
    """Write the view as one folder per order day and summarise what was written.

    Dynamic partition overwrite replaces only the days present in ``view``;
    the summary is computed from the files read back, restricted to those
    days, so it describes exactly what each rewritten folder holds.
    """
    extract = view.withColumn("order_day", F.to_date("order_date"))
    written = write_partitions(spread_for_partitioned_write(extract, "order_day"), path, ["order_day"])
    days = extract.select("order_day").distinct()
    return daily_extract_summary(written.join(days, "order_day", "left_semi"))


CUSTOMER_ORDERS_DAILY_EXTRACT_SQL = """
WITH v AS (""" + CUSTOMER_ORDERS_SQL + """)
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(total_price) AS total_price
FROM v GROUP BY 1
"""


def active_product_catalog(products: DataFrame, companies: DataFrame) -> DataFrame:
    vendors = companies.select(F.col("business_entity_id").alias("vendor_id"), F.col("name").alias("company_name"))
    active = products.filter(F.col("discontinued_date").isNull() & F.col("product_subcategory_id").isNotNull())
    return (
        active.select(
            "product_id", F.col("name").alias("product_name"), F.col("size").alias("quantity_per_unit"),
            F.col("list_price").alias("unit_price"), "category_name",
            F.explode(F.array_distinct("vendor_ids")).alias("vendor_id"),
        )
        .join(vendors, "vendor_id")
        .select("product_id", "vendor_id", "product_name", "quantity_per_unit", "unit_price", "company_name", "category_name")
    )


ACTIVE_PRODUCT_CATALOG_SQL = """
WITH pv AS (SELECT DISTINCT p.product_id, unnest(p.vendor_ids) AS vendor_id FROM products p
            WHERE p.discontinued_date IS NULL AND p.product_subcategory_id IS NOT NULL)
SELECT p.product_id, pv.vendor_id, p.name AS product_name, p.size AS quantity_per_unit, p.list_price AS unit_price,
       c.name AS company_name, p.category_name
FROM pv JOIN products p ON p.product_id = pv.product_id JOIN companies c ON c.business_entity_id = pv.vendor_id
"""


def with_us_date(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` as MM/dd/yyyy text; null stays null."""
    return df.withColumn(out, F.date_format(col, "MM/dd/yyyy"))


def with_compact_date(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: ``col`` as yyyyMMdd text; null stays null."""
    return df.withColumn(out, F.date_format(col, "yyyyMMdd"))


def us_date_format(orders: DataFrame) -> DataFrame:
    return with_us_date(orders.select("order_id", "ship_date"), "ship_date", "ship_date_us").select("order_id", "ship_date_us")


US_DATE_FORMAT_SQL = "SELECT order_id, strftime(ship_date, '%m/%d/%Y') AS ship_date_us FROM order_headers"


def compact_date_format(orders: DataFrame) -> DataFrame:
    return with_compact_date(orders.select("order_id", "order_date"), "order_date", "order_date_compact").select(
        "order_id", "order_date_compact"
    )


COMPACT_DATE_FORMAT_SQL = "SELECT order_id, strftime(order_date, '%Y%m%d') AS order_date_compact FROM order_headers"


def publish_views(views: dict[str, DataFrame]) -> DataFrame:
    """Make each DataFrame readable by its name in the session's SQL, and report (view_name, row_count).

    The views are queries, not copies: they show the tables' state when they are read.
    """
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    session = next(iter(views.values())).sparkSession
    sizes = [session.table(name).agg(F.lit(name).alias("view_name"), F.count("*").alias("row_count")) for name in views]
    return reduce(DataFrame.unionByName, sizes)


PUBLISH_SALES_VIEWS_SQL = f"""
SELECT 'customer_orders' AS view_name, count(*) AS row_count FROM ({CUSTOMER_ORDERS_SQL})
UNION ALL SELECT 'customer_orders_yesterday', count(*) FROM ({CUSTOMER_ORDERS_YESTERDAY_SQL})
UNION ALL SELECT 'active_product_catalog', count(*) FROM ({ACTIVE_PRODUCT_CATALOG_SQL})
"""


def _view(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_orders(t.order_lines, t.order_headers, t.customer_accounts, t.companies, t.persons, t.products)


def run_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return _view(spark, root)


def run_customer_orders_yesterday(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customer_orders_yesterday(t.order_lines, t.order_headers, t.customer_accounts, t.companies, t.persons, t.products)


def run_publish_sales_views(spark: SparkSession, root: str) -> DataFrame:
    return publish_views({
        "customer_orders": run_customer_orders(spark, root),
        "customer_orders_yesterday": run_customer_orders_yesterday(spark, root),
        "active_product_catalog": run_active_product_catalog(spark, root),
    })


def run_customer_orders_daily_extract(spark: SparkSession, root: str) -> DataFrame:
    return write_customer_orders_daily(_view(spark, root), output_dir(spark) + "/customer_orders_daily")


def run_active_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return active_product_catalog(t.products, t.companies)


def run_us_date_format(spark: SparkSession, root: str) -> DataFrame:
    return us_date_format(Tables(spark, root).order_headers)


def run_compact_date_format(spark: SparkSession, root: str) -> DataFrame:
    return compact_date_format(Tables(spark, root).order_headers)
