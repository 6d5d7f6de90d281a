"""Lookups and cleaning: people, pay, referrals, emails, stores and order lines.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.text import norm
from martkit.operators.links import customers_with_person, person_names
from martkit.operators.rows import unique_lines
from martkit.operators.tree import parent_links
from martkit.sources.tables import Tables


def people_with_addresses(persons: DataFrame, addresses: DataFrame) -> DataFrame:
    return persons.select("business_entity_id", "first_name", "last_name").join(
        addresses.select("business_entity_id", "address_id", "city", "state_name"), "business_entity_id", "left"
    )


PEOPLE_WITH_ADDRESSES_SQL = """
SELECT p.business_entity_id, p.first_name, p.last_name, a.address_id, a.city, a.state_name
FROM persons p LEFT JOIN addresses a ON a.business_entity_id = p.business_entity_id
"""


def second_highest_pay(staff: DataFrame) -> DataFrame:
    """The largest pay rate below the maximum; one row, null when there is none."""
    top = staff.select(F.max("pay_rate")).scalar()
    return staff.filter(F.col("pay_rate") < top).agg(F.max("pay_rate").alias("second_highest_pay"))


SECOND_HIGHEST_PAY_SQL = """
SELECT max(pay_rate) AS second_highest_pay FROM staff WHERE pay_rate < (SELECT max(pay_rate) FROM staff)
"""


def out_earns_manager(staff: DataFrame, persons: DataFrame) -> DataFrame:
    pay = staff.select("business_entity_id", "pay_rate")
    pairs = (
        parent_links(staff)
        .join(pay.toDF("child_id", "child_pay"), "child_id")
        .join(pay.toDF("parent_id", "parent_pay"), "parent_id")
        .filter(F.col("child_pay") > F.col("parent_pay"))
        .select(F.col("child_id").alias("employee_id"))
    )
    return pairs.join(person_names(persons, "employee_id", "employee_name"), "employee_id", "left")


OUT_EARNS_MANAGER_SQL = """
SELECT c.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS employee_name
FROM staff c JOIN staff m ON len(c.org_node) > 0 AND m.org_node = c.org_node[1:len(c.org_node) - 1]
LEFT JOIN persons p ON p.business_entity_id = c.business_entity_id
WHERE c.pay_rate > m.pay_rate
"""


def duplicate_emails(persons: DataFrame) -> DataFrame:
    return (
        persons.filter(F.col("email").isNotNull())
        .groupBy(norm("email").alias("email"))
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email, count(*) AS occurrences FROM persons
WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def never_ordered_names(customers: DataFrame, persons: DataFrame, orders: DataFrame) -> DataFrame:
    return customers_with_person(customers, persons, "name").join(
        orders.select("customer_id").distinct(), "customer_id", "left_anti"
    )


NEVER_ORDERED_NAMES_SQL = """
SELECT c.customer_id, p.first_name || ' ' || p.last_name AS name
FROM customer_accounts c JOIN persons p ON p.business_entity_id = c.person_id
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customer_id = c.customer_id)
"""


def dedupe_persons_by_email(persons: DataFrame) -> DataFrame:
    """Keep the lowest id per normalised email, and every person without one.

    The lowest id per email is an aggregate, combined map-side, so an email
    shared by a huge number of rows never lands in one task; the survivors
    are then picked by a semi join on the unique id.
    """
    keepers = (
        persons.filter(F.col("email").isNotNull())
        .groupBy(norm("email"))
        .agg(F.min("business_entity_id").alias("business_entity_id"))
        .select("business_entity_id")
    )
    with_email = persons.filter(F.col("email").isNotNull()).join(keepers, "business_entity_id", "left_semi")
    return with_email.unionByName(persons.filter(F.col("email").isNull())).select("business_entity_id", "email")


DEDUPE_PERSONS_BY_EMAIL_SQL = """
SELECT business_entity_id, email FROM persons p
WHERE email IS NULL
   OR business_entity_id = (SELECT min(q.business_entity_id) FROM persons q
                            WHERE lower(trim(q.email)) = lower(trim(p.email)))
"""


def first_order_date(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(F.to_date(F.min("order_date")).alias("first_order"))


FIRST_ORDER_DATE_SQL = """
SELECT customer_id, CAST(min(order_date) AS DATE) AS first_order FROM order_headers GROUP BY customer_id
"""


def not_referred_by(customers: DataFrame, referee: int = 200000000000) -> DataFrame:
    return customers.filter(~F.col("referred_by").eqNullSafe(F.lit(referee))).select("customer_id")


NOT_REFERRED_BY_SQL = """
SELECT customer_id FROM customer_accounts WHERE referred_by IS DISTINCT FROM 200000000000
"""


def large_stores(companies: DataFrame, min_sales: float = 3000000, min_employees: int = 90) -> DataFrame:
    return companies.filter(
        (F.col("kind") == "store")
        & ((F.col("annual_sales") >= F.lit(min_sales)) | (F.col("employee_count") >= F.lit(min_employees)))
    ).select("business_entity_id", "name", "annual_sales", "employee_count")


LARGE_STORES_SQL = """
SELECT business_entity_id, name, annual_sales, employee_count FROM companies
WHERE kind = 'store' AND (annual_sales >= 3000000 OR employee_count >= 90)
"""


def lines_with_product_names(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    return (
        unique_lines(lines.filter(F.col("product_id").isNotNull()))
        .select("line_id", "order_id", "product_id", F.col("unit_price").alias("price"))
        .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .join(orders.select("order_id", F.year("order_date").alias("year")), "order_id")
        .select("line_id", "product_name", "year", "price")
    )


LINES_WITH_PRODUCT_NAMES_SQL = """
SELECT l.line_id, p.name AS product_name, CAST(year(o.order_date) AS INTEGER) AS year, l.unit_price AS price
FROM (SELECT DISTINCT line_id, order_id, product_id, unit_price FROM order_lines) l
JOIN products p ON p.product_id = l.product_id
JOIN order_headers o ON o.order_id = l.order_id
"""


def run_people_with_addresses(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return people_with_addresses(t.persons, t.addresses)


def run_second_highest_pay(spark: SparkSession, root: str) -> DataFrame:
    return second_highest_pay(Tables(spark, root).staff)


def run_out_earns_manager(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return out_earns_manager(t.staff, t.persons)


def run_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_emails(Tables(spark, root).persons)


def run_never_ordered_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return never_ordered_names(t.customer_accounts, t.persons, t.order_headers)


def run_dedupe_persons_by_email(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_persons_by_email(Tables(spark, root).persons)


def run_first_order_date(spark: SparkSession, root: str) -> DataFrame:
    return first_order_date(Tables(spark, root).order_headers)


def run_not_referred_by(spark: SparkSession, root: str) -> DataFrame:
    return not_referred_by(Tables(spark, root).customer_accounts)


def run_large_stores(spark: SparkSession, root: str) -> DataFrame:
    return large_stores(Tables(spark, root).companies)


def run_lines_with_product_names(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lines_with_product_names(t.order_lines, t.order_headers, t.products)
