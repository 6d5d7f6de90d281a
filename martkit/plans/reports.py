"""Sales, customer and staff reports.

Each report is a function over the tables it reads plus its arguments, and
each ``run_*`` function reads those tables from a root folder. Large facts
(order lines, order headers) are aggregated to one row per key before they
are joined to names, so a hot customer or product is combined map-side
instead of being shuffled row by row. Catalogue tables (products, staff,
companies) have a fixed size, so Spark broadcasts them under its size
threshold; everything else joins by shuffle.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import norm, norm_endswith, norm_equals, norm_in, norm_startswith
from martkit.operators.links import customer_addresses, customers_with_person, person_names
from martkit.operators.rows import lines_of, unique_lines, unique_lines_by_order
from martkit.operators.topk import top_n
from martkit.operators.tree import parent_links
from martkit.sources.tables import Tables


def _ts(day: str | dt.date | dt.datetime) -> F.Column:
    """Midnight of a day (or an exact time) as a timestamp without time zone."""
    return F.lit(str(day)).cast("timestamp_ntz")


# --- customers and products -------------------------------------------------


def all_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "person_id", "store_id", "territory_id", "account_number",
        "referred_by", "created_at", "modified_at",
    )


ALL_CUSTOMERS_SQL = """
SELECT customer_id, person_id, store_id, territory_id, account_number, referred_by, created_at, modified_at
FROM customer_accounts
"""


def customers_by_store_suffix(customers: DataFrame, companies: DataFrame, suffix: str = "N") -> DataFrame:
    stores = companies.filter(norm_endswith("name", suffix)).select(
        F.col("business_entity_id").alias("store_id"), F.col("name").alias("company_name")
    )
    return customers.select("customer_id", "store_id").join(stores, "store_id").drop("store_id")


CUSTOMERS_BY_STORE_SUFFIX_SQL = """
SELECT c.customer_id, s.name AS company_name
FROM customer_accounts c JOIN companies s ON s.business_entity_id = c.store_id
WHERE suffix(lower(trim(s.name)), 'n')
"""


def customers_in_cities(customers: DataFrame, addresses: DataFrame, cities: Sequence[str] = ("Berlin", "London")) -> DataFrame:
    matching = addresses.filter(norm_in("city", cities))
    return customer_addresses(customers, matching).select("customer_id", "address_id", "city")


_OWNERS_SQL = """
WITH owners AS (
  SELECT DISTINCT customer_id, owner_id FROM (
    SELECT customer_id, person_id AS owner_id FROM customer_accounts WHERE person_id IS NOT NULL
    UNION ALL
    SELECT customer_id, store_id FROM customer_accounts WHERE store_id IS NOT NULL)),
cust_addr AS (
  SELECT o.customer_id, a.* FROM owners o JOIN addresses a ON a.business_entity_id = o.owner_id)
"""

CUSTOMERS_IN_CITIES_SQL = _OWNERS_SQL + """
SELECT customer_id, address_id, city FROM cust_addr
WHERE lower(trim(city)) IN ('berlin', 'london')
"""


def customers_in_countries(
    customers: DataFrame, addresses: DataFrame, countries: Sequence[str] = ("United Kingdom", "United States")
) -> DataFrame:
    matching = addresses.filter(norm_in("country_name", countries))
    return (
        customer_addresses(customers, matching)
        .select("customer_id", F.col("country_name").alias("country"))
        .distinct()
    )


CUSTOMERS_IN_COUNTRIES_SQL = _OWNERS_SQL + """
SELECT DISTINCT customer_id, country_name AS country FROM cust_addr
WHERE lower(trim(country_name)) IN ('united kingdom', 'united states')
"""


def products_by_name(products: DataFrame) -> DataFrame:
    return products.select("product_id", "name").orderBy("name", "product_id")


PRODUCTS_BY_NAME_SQL = "SELECT product_id, name FROM products ORDER BY name, product_id"


def products_by_prefix(products: DataFrame, prefix: str = "A") -> DataFrame:
    return products.filter(norm_startswith("name", prefix)).select("product_id", "name")


PRODUCTS_BY_PREFIX_SQL = """
SELECT product_id, name FROM products WHERE starts_with(lower(trim(name)), 'a')
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return customers.select("customer_id").join(orders.select("customer_id").distinct(), "customer_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id FROM customer_accounts c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)
"""


def _buyers(orders: DataFrame, lines: DataFrame, products: DataFrame, product: str) -> DataFrame:
    """Distinct customer_id of orders with a line of a product with this exact name."""
    wanted = products.filter(norm_equals("name", product)).select("product_id")
    orders_with = lines.select("order_id", "product_id").join(wanted, "product_id", "left_semi").select("order_id")
    return orders.select("order_id", "customer_id").join(orders_with, "order_id", "left_semi").select("customer_id").distinct()


def city_buyers_of_product(
    customers: DataFrame, addresses: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
    city: str = "London", product: str = "Chai",
) -> DataFrame:
    residents = customer_addresses(customers, addresses.filter(norm_equals("city", city))).select("customer_id")
    return _buyers(orders, lines, products, product).join(residents, "customer_id", "left_semi")


CITY_BUYERS_OF_PRODUCT_SQL = _OWNERS_SQL + """
SELECT DISTINCT o.customer_id
FROM order_headers o JOIN order_lines l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
WHERE lower(trim(p.name)) = 'chai'
  AND o.customer_id IN (SELECT customer_id FROM cust_addr WHERE lower(trim(city)) = 'london')
"""


def buyers_of_product(orders: DataFrame, lines: DataFrame, products: DataFrame, product: str = "Tofu") -> DataFrame:
    return _buyers(orders, lines, products, product)


BUYERS_OF_PRODUCT_SQL = """
SELECT DISTINCT o.customer_id
FROM order_headers o JOIN order_lines l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
WHERE lower(trim(p.name)) = 'tofu'
"""


# --- orders -------------------------------------------------------------------


def first_order(orders: DataFrame) -> DataFrame:
    return top_n(orders.select("order_id", "customer_id", "order_date", "total_due"), 1, "order_date", "order_id")


FIRST_ORDER_SQL = """
SELECT order_id, customer_id, order_date, total_due FROM order_headers
ORDER BY order_date, order_id LIMIT 1
"""


def most_expensive_order(orders: DataFrame) -> DataFrame:
    return top_n(orders.select("order_id", "order_date", "total_due"), 1, F.desc("total_due"), "order_id")


MOST_EXPENSIVE_ORDER_SQL = """
SELECT order_id, order_date, total_due FROM order_headers ORDER BY total_due DESC, order_id LIMIT 1
"""


def order_avg_quantity(lines: DataFrame) -> DataFrame:
    """Mean line quantity per order, truncated toward zero as integer averages are."""
    return unique_lines_by_order(lines).groupBy("order_id").agg(
        (F.sum("order_qty") / F.count("*")).cast("int").alias("average_quantity")
    )


ORDER_AVG_QUANTITY_SQL = """
SELECT order_id, CAST(trunc(sum(order_qty) / count(*)) AS INTEGER) AS average_quantity
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
"""


def order_quantity_range(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.min("order_qty").alias("min_quantity"), F.max("order_qty").alias("max_quantity")
    )


ORDER_QUANTITY_RANGE_SQL = """
SELECT order_id, min(order_qty) AS min_quantity, max(order_qty) AS max_quantity
FROM order_lines GROUP BY order_id
"""


def large_quantity_orders(lines: DataFrame, threshold: int = 300) -> DataFrame:
    return (
        unique_lines_by_order(lines)
        .groupBy("order_id")
        .agg(F.sum("order_qty").alias("total_quantity"))
        .filter(F.col("total_quantity") > threshold)
    )


LARGE_QUANTITY_ORDERS_SQL = """
SELECT order_id, CAST(sum(order_qty) AS BIGINT) AS total_quantity
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id HAVING sum(order_qty) > 300
"""


def orders_since(orders: DataFrame, day: str | dt.date = "2024-12-31") -> DataFrame:
    return orders.filter(F.col("order_date") >= _ts(day)).select("order_id", "customer_id", "order_date", "total_due")


ORDERS_SINCE_SQL = """
SELECT order_id, customer_id, order_date, total_due FROM order_headers
WHERE order_date >= TIMESTAMP '2024-12-31 00:00:00'
"""


def _ship_addresses(addresses: DataFrame) -> DataFrame:
    return addresses.withColumnRenamed("address_id", "ship_to_address_id")


def orders_shipped_to(orders: DataFrame, addresses: DataFrame, country: str = "Canada") -> DataFrame:
    there = _ship_addresses(addresses).filter(norm_equals("country_name", country)).select(
        "ship_to_address_id", "address_line1", "state_name", "country_name"
    )
    return orders.select("order_id", "ship_to_address_id").join(there, "ship_to_address_id").drop("ship_to_address_id")


ORDERS_SHIPPED_TO_SQL = """
SELECT o.order_id, a.address_line1, a.state_name, a.country_name
FROM order_headers o JOIN addresses a ON a.address_id = o.ship_to_address_id
WHERE lower(trim(a.country_name)) = 'canada'
"""


def orders_above_total(orders: DataFrame, threshold: float = 200) -> DataFrame:
    return orders.filter(F.col("total_due") > F.lit(threshold)).select("order_id", "total_due")


ORDERS_ABOVE_TOTAL_SQL = "SELECT order_id, total_due FROM order_headers WHERE total_due > 200"


def sales_by_country(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    per_address = orders.groupBy("ship_to_address_id").agg(F.sum("total_due").alias("total_sales"))
    return (
        per_address.join(_ship_addresses(addresses).select("ship_to_address_id", "country_name"), "ship_to_address_id")
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.sum("total_sales").cast("decimal(29,4)").alias("total_sales"))
        .orderBy(F.desc("total_sales"), "country")
    )


SALES_BY_COUNTRY_SQL = """
SELECT a.country_name AS country, sum(o.total_due) AS total_sales
FROM order_headers o JOIN addresses a ON a.address_id = o.ship_to_address_id
GROUP BY a.country_name ORDER BY total_sales DESC, country
"""


def _orders_per_contact(orders: DataFrame, customers: DataFrame, persons: DataFrame) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(F.count("*").alias("n"))
    named = customers_with_person(customers, persons, "contact_name")
    return per_customer.join(named, "customer_id").groupBy("contact_name").agg(F.sum("n").alias("order_count"))


def contact_order_counts(orders: DataFrame, customers: DataFrame, persons: DataFrame) -> DataFrame:
    return _orders_per_contact(orders, customers, persons)


_CONTACT_SQL = """
SELECT p.first_name || ' ' || p.last_name AS contact_name, count(*) AS order_count
FROM order_headers o JOIN customer_accounts c ON c.customer_id = o.customer_id
JOIN persons p ON p.business_entity_id = c.person_id
GROUP BY 1
"""

CONTACT_ORDER_COUNTS_SQL = _CONTACT_SQL


def frequent_contacts(orders: DataFrame, customers: DataFrame, persons: DataFrame, threshold: int = 3) -> DataFrame:
    return _orders_per_contact(orders, customers, persons).filter(F.col("order_count") > threshold)


FREQUENT_CONTACTS_SQL = _CONTACT_SQL + " HAVING count(*) > 3"


def discontinued_products_ordered(
    products: DataFrame, lines: DataFrame, orders: DataFrame,
    start: str | dt.date = "2024-01-01", end: str | dt.date = "2025-01-01",
) -> DataFrame:
    discontinued = products.filter(F.col("discontinued_date").isNotNull()).select("product_id", "name", "discontinued_date")
    in_window = orders.filter(F.col("order_date").between(_ts(start), _ts(end))).select("order_id")
    ordered = (
        lines.select("order_id", "product_id")
        .join(discontinued.select("product_id"), "product_id", "left_semi")
        .join(in_window, "order_id", "left_semi")
        .select("product_id")
        .distinct()
    )
    return discontinued.join(ordered, "product_id", "left_semi").select("name", "discontinued_date").distinct()


DISCONTINUED_PRODUCTS_ORDERED_SQL = """
SELECT DISTINCT p.name, p.discontinued_date
FROM products p JOIN order_lines l ON l.product_id = p.product_id
JOIN order_headers o ON o.order_id = l.order_id
WHERE p.discontinued_date IS NOT NULL
  AND o.order_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2025-01-01'
"""


# --- staff and salespeople ------------------------------------------------------

_STAFF_TREE_SQL = """
WITH links AS (
  SELECT c.business_entity_id AS child_id, p.business_entity_id AS parent_id
  FROM staff c JOIN staff p ON len(c.org_node) > 0 AND p.org_node = c.org_node[1:len(c.org_node) - 1])
"""


def manager_report_counts(staff: DataFrame, persons: DataFrame) -> DataFrame:
    counts = parent_links(staff).groupBy(F.col("parent_id").alias("manager_id")).agg(F.count("*").alias("num_employees"))
    return counts.join(person_names(persons, "manager_id", "manager_name"), "manager_id", "left").select(
        "manager_id", "manager_name", "num_employees"
    )


MANAGER_REPORT_COUNTS_SQL = _STAFF_TREE_SQL + """
SELECT l.parent_id AS manager_id, p.first_name || ' ' || p.last_name AS manager_name, count(*) AS num_employees
FROM links l LEFT JOIN persons p ON p.business_entity_id = l.parent_id
GROUP BY l.parent_id, p.first_name, p.last_name
"""


def employee_supervisors(staff: DataFrame, persons: DataFrame) -> DataFrame:
    names = persons.select("business_entity_id", "first_name", "last_name")
    emp = names.select(
        F.col("business_entity_id").alias("employee_id"),
        F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"),
    )
    mgr = names.select(
        F.col("business_entity_id").alias("manager_id"),
        F.col("first_name").alias("manager_first_name"),
        F.col("last_name").alias("manager_last_name"),
    )
    links = parent_links(staff).select(F.col("child_id").alias("employee_id"), F.col("parent_id").alias("manager_id"))
    return links.join(emp, "employee_id", "left").join(mgr, "manager_id", "left").select(
        "employee_id", "employee_first_name", "employee_last_name", "manager_id", "manager_first_name", "manager_last_name"
    )


EMPLOYEE_SUPERVISORS_SQL = _STAFF_TREE_SQL + """
SELECT l.child_id AS employee_id, e.first_name AS employee_first_name, e.last_name AS employee_last_name,
       l.parent_id AS manager_id, m.first_name AS manager_first_name, m.last_name AS manager_last_name
FROM links l LEFT JOIN persons e ON e.business_entity_id = l.child_id
LEFT JOIN persons m ON m.business_entity_id = l.parent_id
"""


def sales_by_employee(orders: DataFrame, persons: DataFrame, value: str = "total_sales") -> DataFrame:
    per_seller = (
        orders.filter(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id")
        .agg(F.sum("total_due").alias("_v"))
    )
    return (
        per_seller.join(person_names(persons, "salesperson_id", "employee_name"), "salesperson_id")
        .groupBy("employee_name")
        .agg(F.sum("_v").cast("decimal(29,4)").alias(value))
        .orderBy(F.desc(value), "employee_name")
    )


SALES_BY_EMPLOYEE_SQL = """
SELECT p.first_name || ' ' || p.last_name AS employee_name, sum(o.total_due) AS total_sales
FROM order_headers o JOIN persons p ON p.business_entity_id = o.salesperson_id
GROUP BY 1 ORDER BY total_sales DESC, employee_name
"""


REVENUE_BY_EMPLOYEE_SQL = SALES_BY_EMPLOYEE_SQL.replace("total_sales", "total_revenue")


def monthly_revenue_by_employee(orders: DataFrame, persons: DataFrame) -> DataFrame:
    per_seller = (
        orders.filter(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", F.date_format("order_date", "yyyy-MM").alias("order_month"))
        .agg(F.sum("total_due").alias("_v"))
    )
    return (
        per_seller.join(person_names(persons, "salesperson_id", "employee_name"), "salesperson_id")
        .groupBy("employee_name", "order_month")
        .agg(F.sum("_v").cast("decimal(29,4)").alias("monthly_revenue"))
        .orderBy("employee_name", "order_month")
    )


MONTHLY_REVENUE_BY_EMPLOYEE_SQL = """
SELECT p.first_name || ' ' || p.last_name AS employee_name, strftime(o.order_date, '%Y-%m') AS order_month,
       sum(o.total_due) AS monthly_revenue
FROM order_headers o JOIN persons p ON p.business_entity_id = o.salesperson_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def _lines_per_seller_product(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Count of unique lines per (salesperson_id, product_id) for existing products."""
    sellers = orders.filter(F.col("salesperson_id").isNotNull()).select("order_id", "salesperson_id")
    return (
        unique_lines_by_order(lines).select("order_id", "product_id")
        .join(sellers, "order_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .groupBy("salesperson_id", "product_id")
        .agg(F.count("*").alias("_n"))
    )


def _products_by_seller(orders, lines, products, persons, value: str) -> DataFrame:
    counts = _lines_per_seller_product(orders, lines, products)
    return (
        counts.join(person_names(persons, "salesperson_id", "employee_name"), "salesperson_id")
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .groupBy("employee_name", "product_name")
        .agg(F.sum("_n").alias(value))
    )


def products_by_employee(orders: DataFrame, lines: DataFrame, products: DataFrame, persons: DataFrame) -> DataFrame:
    return _products_by_seller(orders, lines, products, persons, "total_sold").orderBy(
        "employee_name", F.desc("total_sold"), "product_name"
    )


_SELLER_PRODUCT_SQL = """
SELECT p.first_name || ' ' || p.last_name AS employee_name, pr.name AS product_name, count(*) AS {value}
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN order_headers o ON o.order_id = l.order_id
JOIN persons p ON p.business_entity_id = o.salesperson_id
JOIN products pr ON pr.product_id = l.product_id
{where}
GROUP BY 1, 2
"""

PRODUCTS_BY_EMPLOYEE_SQL = _SELLER_PRODUCT_SQL.format(value="total_sold", where="") + " ORDER BY 1, 3 DESC, 2"


def products_sold_by(
    orders: DataFrame, lines: DataFrame, products: DataFrame, persons: DataFrame, first_name: str = "David"
) -> DataFrame:
    sellers = persons.filter(norm_equals("first_name", first_name))
    sold = orders.join(sellers.select(F.col("business_entity_id").alias("salesperson_id")), "salesperson_id", "left_semi")
    return _products_by_seller(sold, lines_of(lines, sold), products, sellers, "quantity_sold")


PRODUCTS_SOLD_BY_SQL = _SELLER_PRODUCT_SQL.format(value="quantity_sold", where="WHERE lower(trim(p.first_name)) = 'david'")


def employees_without_sales(staff: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    idle = staff.select(F.col("business_entity_id").alias("employee_id")).join(
        orders.select(F.col("salesperson_id").alias("employee_id")).distinct(), "employee_id", "left_anti"
    )
    return idle.join(person_names(persons, "employee_id", "employee_name"), "employee_id", "left")


EMPLOYEES_WITHOUT_SALES_SQL = """
SELECT s.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS employee_name
FROM staff s LEFT JOIN persons p ON p.business_entity_id = s.business_entity_id
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.salesperson_id = s.business_entity_id)
"""


def same_city_pairs(customers: DataFrame, persons: DataFrame, staff: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customer and employee pairs sharing a city name.

    Each side is reduced to distinct (id, city) first; the equi-join on the
    normalised city is inherently quadratic per city, and staff is the
    bounded side.
    """
    cities = addresses.select("business_entity_id", norm("city").alias("city"))
    named = customers_with_person(customers, persons, "customer_name")
    cust_cities = (
        customer_addresses(customers.join(named.select("customer_id"), "customer_id", "left_semi"), cities)
        .select("customer_id", "city")
        .distinct()
        .join(named, "customer_id")
    )
    emp_cities = (
        staff.select(F.col("business_entity_id").alias("employee_id"))
        .join(cities.withColumnRenamed("business_entity_id", "employee_id"), "employee_id")
        .distinct()
        .join(person_names(persons, "employee_id", "employee_name"), "employee_id", "left")
    )
    return cust_cities.join(emp_cities, "city").select(
        "customer_id", "customer_name", "employee_id", "employee_name", "city"
    )


SAME_CITY_PAIRS_SQL = _OWNERS_SQL + """
, cust AS (
  SELECT DISTINCT ca.customer_id, p.first_name || ' ' || p.last_name AS customer_name, lower(trim(ca.city)) AS city
  FROM cust_addr ca JOIN customer_accounts c ON c.customer_id = ca.customer_id
  JOIN persons p ON p.business_entity_id = c.person_id),
emp AS (
  SELECT DISTINCT s.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS employee_name,
         lower(trim(a.city)) AS city
  FROM staff s JOIN addresses a ON a.business_entity_id = s.business_entity_id
  LEFT JOIN persons p ON p.business_entity_id = s.business_entity_id)
SELECT cust.customer_id, cust.customer_name, emp.employee_id, emp.employee_name, cust.city
FROM cust JOIN emp ON emp.city = cust.city
"""


# --- customers per country ---------------------------------------------------------


def customers_per_country(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    return (
        customer_addresses(customers, addresses.select("business_entity_id", "country_name"))
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.count_distinct("customer_id").alias("customer_count"))
        .orderBy(F.desc("customer_count"), "country")
    )


CUSTOMERS_PER_COUNTRY_SQL = _OWNERS_SQL + """
SELECT country_name AS country, count(DISTINCT customer_id) AS customer_count
FROM cust_addr GROUP BY 1 ORDER BY 2 DESC, 1
"""


def top_country_by_customers(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    return customers_per_country(customers, addresses).limit(1)


TOP_COUNTRY_BY_CUSTOMERS_SQL = CUSTOMERS_PER_COUNTRY_SQL + " LIMIT 1"


def approx_customers_per_country(customers: DataFrame, addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per country from HyperLogLog++ sketches.

    The sketch is merged map-side, so no customer list ever reaches one task;
    ``rsd`` is the relative standard deviation of each estimate.
    """
    return (
        customer_addresses(customers, addresses.select("business_entity_id", "country_name"))
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customer_count"))
    )


APPROX_CUSTOMERS_PER_COUNTRY_SQL = _OWNERS_SQL + """
SELECT country_name AS country, count(DISTINCT customer_id) AS customer_count FROM cust_addr GROUP BY 1
"""


def approx_order_value_quantiles(orders: DataFrame, addresses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of order totals per ship-to country.

    ``percentile_approx`` keeps a mergeable quantile summary per country, so
    skewed countries are summarised map-side; with ``accuracy`` 10000 the
    rank error is at most 0.01% of the country's orders.
    """
    located = orders.select("ship_to_address_id", "total_due").join(
        _ship_addresses(addresses).select("ship_to_address_id", "country_name"), "ship_to_address_id"
    )
    return located.groupBy(F.col("country_name").alias("country")).agg(
        F.count("*").alias("orders"),
        F.percentile_approx("total_due", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("_q"),
    ).select(
        "country", "orders",
        F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
    )


APPROX_ORDER_VALUE_QUANTILES_SQL = """
WITH located AS (
  SELECT a.country_name AS country, o.total_due,
         row_number() OVER (PARTITION BY a.country_name ORDER BY o.total_due) AS rn,
         count(*) OVER (PARTITION BY a.country_name) AS n
  FROM order_headers o JOIN addresses a ON a.address_id = o.ship_to_address_id)
SELECT country, max(n) AS orders,
       max(total_due) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(total_due) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM located GROUP BY country
"""


# --- top products, countries and customers ---------------------------------------------


def _product_totals(unique: DataFrame, products: DataFrame, value_expr, value: str) -> DataFrame:
    """Aggregate per product_id (map-side combined, so a hot product is cheap), then per product name."""
    per_product = unique.groupBy("product_id").agg(value_expr.alias("_v"))
    return (
        per_product.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .groupBy("product_name")
        .agg(F.sum("_v").alias(value))
    )


def top_product_by_revenue(lines: DataFrame, products: DataFrame) -> DataFrame:
    totals = _product_totals(unique_lines(lines), products, F.sum("line_total"), "revenue")
    return top_n(totals.select("product_name", F.col("revenue").cast("decimal(38,6)").alias("revenue")), 1, F.desc("revenue"), "product_name")


TOP_PRODUCT_BY_REVENUE_SQL = """
SELECT p.name AS product_name, sum(l.line_total) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def _lines_shipped_to(lines: DataFrame, orders: DataFrame, addresses: DataFrame, country: str) -> DataFrame:
    there = _ship_addresses(addresses).filter(norm_equals("country_name", country)).select("ship_to_address_id")
    shipped = orders.select("order_id", "ship_to_address_id").join(there, "ship_to_address_id", "left_semi").select("order_id")
    return unique_lines_by_order(lines).join(shipped, "order_id", "left_semi")


def top_product_by_revenue_in_country(
    lines: DataFrame, orders: DataFrame, addresses: DataFrame, products: DataFrame, country: str = "Canada"
) -> DataFrame:
    totals = _product_totals(_lines_shipped_to(lines, orders, addresses, country), products, F.sum("line_total"), "revenue")
    return top_n(totals.select("product_name", F.col("revenue").cast("decimal(38,6)").alias("revenue")), 1, F.desc("revenue"), "product_name")


_SHIPPED_LINES_SQL = """
WITH shipped AS (
  SELECT l.* FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN order_headers o ON o.order_id = l.order_id
  JOIN addresses a ON a.address_id = o.ship_to_address_id
  WHERE lower(trim(a.country_name)) = '{country}')
"""

TOP_PRODUCT_BY_REVENUE_IN_COUNTRY_SQL = _SHIPPED_LINES_SQL.format(country="canada") + """
SELECT p.name AS product_name, sum(l.line_total) AS revenue
FROM shipped l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_product_by_quantity(lines: DataFrame, products: DataFrame) -> DataFrame:
    totals = _product_totals(unique_lines(lines), products, F.sum("order_qty"), "total_quantity_sold")
    return top_n(totals, 1, F.desc("total_quantity_sold"), "product_name")


TOP_PRODUCT_BY_QUANTITY_SQL = """
SELECT p.name AS product_name, CAST(sum(l.order_qty) AS BIGINT) AS total_quantity_sold
FROM (SELECT DISTINCT * FROM order_lines) l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_products_in_country(
    lines: DataFrame, orders: DataFrame, addresses: DataFrame, products: DataFrame, country: str = "Canada", n: int = 5
) -> DataFrame:
    totals = _product_totals(_lines_shipped_to(lines, orders, addresses, country), products, F.sum("order_qty"), "total_sold")
    return top_n(totals, n, F.desc("total_sold"), "product_name")


_TOP_PRODUCTS_IN_SQL = """
SELECT p.name AS product_name, CAST(sum(l.order_qty) AS BIGINT) AS total_sold
FROM shipped l JOIN products p ON p.product_id = l.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""

TOP_PRODUCTS_IN_COUNTRY_SQL = _SHIPPED_LINES_SQL.format(country="canada") + _TOP_PRODUCTS_IN_SQL
TOP_PRODUCTS_IN_GERMANY_SQL = _SHIPPED_LINES_SQL.format(country="germany") + _TOP_PRODUCTS_IN_SQL


def top_country_by_quantity(lines: DataFrame, orders: DataFrame, addresses: DataFrame) -> DataFrame:
    per_order = unique_lines_by_order(lines).groupBy("order_id").agg(F.sum("order_qty").alias("_q"))
    per_address = per_order.join(orders.select("order_id", "ship_to_address_id"), "order_id").groupBy(
        "ship_to_address_id"
    ).agg(F.sum("_q").alias("_q"))
    totals = (
        per_address.join(_ship_addresses(addresses).select("ship_to_address_id", "country_name"), "ship_to_address_id")
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.sum("_q").alias("total_quantity_sold"))
    )
    return top_n(totals, 1, F.desc("total_quantity_sold"), "country")


TOP_COUNTRY_BY_QUANTITY_SQL = """
SELECT a.country_name AS country, CAST(sum(l.order_qty) AS BIGINT) AS total_quantity_sold
FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.order_id = l.order_id
JOIN addresses a ON a.address_id = o.ship_to_address_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def top_customers_by_spend(orders: DataFrame, customers: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    spent = orders.groupBy("customer_id").agg(F.sum("total_due").cast("decimal(29,4)").alias("total_spent"))
    ranked = spent.join(customers_with_person(customers, persons), "customer_id")
    return top_n(ranked.select("customer_id", "customer_name", "total_spent"), n, F.desc("total_spent"), "customer_id")


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT c.customer_id, p.first_name || ' ' || p.last_name AS customer_name, sum(o.total_due) AS total_spent
FROM order_headers o JOIN customer_accounts c ON c.customer_id = o.customer_id
JOIN persons p ON p.business_entity_id = c.person_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 5
"""


def top_customers_by_units(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, persons: DataFrame, n: int = 5
) -> DataFrame:
    per_order = unique_lines_by_order(lines).groupBy("order_id").agg(F.sum("order_qty").alias("_q"))
    per_customer = per_order.join(orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id").agg(
        F.sum("_q").alias("total_products")
    )
    ranked = per_customer.join(customers_with_person(customers, persons), "customer_id")
    return top_n(ranked.select("customer_id", "customer_name", "total_products"), n, F.desc("total_products"), "customer_id")


TOP_CUSTOMERS_BY_UNITS_SQL = """
SELECT c.customer_id, p.first_name || ' ' || p.last_name AS customer_name, CAST(sum(l.order_qty) AS BIGINT) AS total_products
FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.order_id = l.order_id
JOIN customer_accounts c ON c.customer_id = o.customer_id
JOIN persons p ON p.business_entity_id = c.person_id
GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 5
"""


def total_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(F.sum("total_due").cast("decimal(29,4)").alias("total_revenue"))


TOTAL_REVENUE_SQL = "SELECT sum(total_due) AS total_revenue FROM order_headers"


# --- runners: read the tables under a root folder --------------------------------------


def run_all_customers(spark: SparkSession, root: str) -> DataFrame:
    return all_customers(Tables(spark, root).customer_accounts)


def run_customers_by_store_suffix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_by_store_suffix(t.customer_accounts, t.companies)


def run_customers_in_cities(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_in_cities(t.customer_accounts, t.addresses)


def run_customers_in_countries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_in_countries(t.customer_accounts, t.addresses)


def run_products_by_name(spark: SparkSession, root: str) -> DataFrame:
    return products_by_name(Tables(spark, root).products)


def run_products_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    return products_by_prefix(Tables(spark, root).products)


def run_customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_without_orders(t.customer_accounts, t.order_headers)


def run_city_buyers_of_product(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return city_buyers_of_product(t.customer_accounts, t.addresses, t.order_headers, t.order_lines, t.products)


def run_buyers_of_product(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyers_of_product(t.order_headers, t.order_lines, t.products)


def run_first_order(spark: SparkSession, root: str) -> DataFrame:
    return first_order(Tables(spark, root).order_headers)


def run_most_expensive_order(spark: SparkSession, root: str) -> DataFrame:
    return most_expensive_order(Tables(spark, root).order_headers)


def run_order_avg_quantity(spark: SparkSession, root: str) -> DataFrame:
    return order_avg_quantity(Tables(spark, root).order_lines)


def run_order_quantity_range(spark: SparkSession, root: str) -> DataFrame:
    return order_quantity_range(Tables(spark, root).order_lines)


def run_manager_report_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manager_report_counts(t.staff, t.persons)


def run_large_quantity_orders(spark: SparkSession, root: str) -> DataFrame:
    return large_quantity_orders(Tables(spark, root).order_lines)


def run_orders_since(spark: SparkSession, root: str) -> DataFrame:
    return orders_since(Tables(spark, root).order_headers)


def run_orders_shipped_to(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_shipped_to(t.order_headers, t.addresses)


def run_orders_above_total(spark: SparkSession, root: str) -> DataFrame:
    return orders_above_total(Tables(spark, root).order_headers)


def run_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_by_country(t.order_headers, t.addresses)


def run_contact_order_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_order_counts(t.order_headers, t.customer_accounts, t.persons)


def run_frequent_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return frequent_contacts(t.order_headers, t.customer_accounts, t.persons)


def run_discontinued_products_ordered(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return discontinued_products_ordered(t.products, t.order_lines, t.order_headers)


def run_employee_supervisors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return employee_supervisors(t.staff, t.persons)


def run_revenue_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_by_employee(t.order_headers, t.persons, value="total_revenue")


def run_sales_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_by_employee(t.order_headers, t.persons)


def run_products_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return products_by_employee(t.order_headers, t.order_lines, t.products, t.persons)


def run_products_sold_by(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return products_sold_by(t.order_headers, t.order_lines, t.products, t.persons)


def run_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return customers_per_country(t.customer_accounts, t.addresses)


def run_top_country_by_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_country_by_customers(t.customer_accounts, t.addresses)


def run_monthly_revenue_by_employee(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return monthly_revenue_by_employee(t.order_headers, t.persons)


def run_employees_without_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return employees_without_sales(t.staff, t.persons, t.order_headers)


def run_same_city_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return same_city_pairs(t.customer_accounts, t.persons, t.staff, t.addresses)


def run_top_product_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_product_by_revenue(t.order_lines, t.products)


def run_top_product_by_revenue_in_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_product_by_revenue_in_country(t.order_lines, t.order_headers, t.addresses, t.products)


def run_top_product_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_product_by_quantity(t.order_lines, t.products)


def run_top_country_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_country_by_quantity(t.order_lines, t.order_headers, t.addresses)


def run_top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers_by_spend(t.order_headers, t.customer_accounts, t.persons)


def run_top_customers_by_units(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_customers_by_units(t.order_headers, t.order_lines, t.customer_accounts, t.persons)


def run_top_products_in_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_products_in_country(t.order_lines, t.order_headers, t.addresses, t.products, "Canada")


def run_top_products_in_germany(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_products_in_country(t.order_lines, t.order_headers, t.addresses, t.products, "Germany")


def run_total_revenue(spark: SparkSession, root: str) -> DataFrame:
    return total_revenue(Tables(spark, root).order_headers)


def run_approx_customers_per_country(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_customers_per_country(t.customer_accounts, t.addresses)


def run_approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_order_value_quantiles(t.order_headers, t.addresses)
