"""Analytical patterns: islands, mirrored pairs, roll-ups, daily leaders,
ranked pivots, tree classification and head counts, cost shares and ratios,
referral chains.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.operators.graph import chain_roots
from martkit.operators.islands import day_islands
from martkit.operators.links import customers_with_person, person_names
from martkit.functions.decimals import ratio_half_up
from martkit.operators.ranking import position_in_group
from martkit.operators.rows import unique_lines_by_order
from martkit.operators.topk import top_n
from martkit.operators.tree import parent_links
from martkit.sources.tables import Tables


def order_day_islands(orders: DataFrame) -> DataFrame:
    days = orders.select("customer_id", F.to_date("order_date").alias("day"))
    return day_islands(days, "customer_id", "day").orderBy("days", "start_date", "customer_id")


ORDER_DAY_ISLANDS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM order_headers),
r AS (SELECT customer_id, day, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT customer_id, min(day) AS start_date, CAST(max(day) + 1 AS DATE) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM r GROUP BY customer_id, grp ORDER BY days, start_date, customer_id
"""


def out_earned_by_mentor(staff: DataFrame, persons: DataFrame) -> DataFrame:
    emp = staff.filter(F.col("pay_rate").isNotNull()).select(
        F.col("business_entity_id").alias("employee_id"), "mentor_id", F.col("pay_rate").alias("_pay")
    )
    mentors = staff.filter(F.col("pay_rate").isNotNull()).select(
        F.col("business_entity_id").alias("mentor_id"), F.col("pay_rate").alias("mentor_pay")
    )
    return (
        emp.join(mentors, "mentor_id")
        .filter(F.col("mentor_pay") > F.col("_pay"))
        .join(person_names(persons, "employee_id", "employee_name"), "employee_id", "left")
        .select("employee_id", "employee_name", "mentor_id", "mentor_pay")
        .orderBy("mentor_pay", "employee_id")
    )


OUT_EARNED_BY_MENTOR_SQL = """
SELECT e.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS employee_name,
       e.mentor_id, m.pay_rate AS mentor_pay
FROM staff e JOIN staff m ON m.business_entity_id = e.mentor_id
LEFT JOIN persons p ON p.business_entity_id = e.business_entity_id
WHERE m.pay_rate > e.pay_rate ORDER BY mentor_pay, employee_id
"""


def mutual_referrals(customers: DataFrame) -> DataFrame:
    """Referral pairs whose mirror also exists, once per pair (x <= y)."""
    pairs = customers.filter(F.col("referred_by").isNotNull()).select("customer_id", "referred_by")
    mirror = pairs.select(F.col("referred_by").alias("customer_id"), F.col("customer_id").alias("referred_by"))
    return (
        pairs.filter(F.col("customer_id") <= F.col("referred_by"))
        .join(mirror, ["customer_id", "referred_by"], "left_semi")
        .orderBy("customer_id", "referred_by")
    )


MUTUAL_REFERRALS_SQL = """
SELECT a.customer_id, a.referred_by FROM customer_accounts a
JOIN customer_accounts b ON b.customer_id = a.referred_by AND b.referred_by = a.customer_id
WHERE a.customer_id <= a.referred_by ORDER BY 1, 2
"""


def salesperson_store_totals(
    companies: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame, persons: DataFrame
) -> DataFrame:
    """Order and line facts per customer, rolled up through stores to salespeople.

    Each fact is summed per customer on its own before any join, so no fact
    is multiplied by another and a hot customer is combined map-side.
    """
    per_order_lines = unique_lines_by_order(lines).groupBy("order_id").agg(
        F.count("*").alias("_lines"), F.sum("order_qty").alias("_units")
    )
    per_customer_orders = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"), F.count(F.when(F.col("status") == 5, 1)).alias("shipped_orders")
    )
    per_customer_lines = (
        orders.select("order_id", "customer_id").join(per_order_lines, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("_lines").alias("total_lines"), F.sum("_units").alias("total_units"))
    )
    facts = per_customer_orders.join(per_customer_lines, "customer_id", "full")
    stores = companies.filter((F.col("kind") == "store") & F.col("salesperson_id").isNotNull()).select(
        F.col("business_entity_id").alias("store_id"), "salesperson_id"
    )
    rolled = (
        customers.select("customer_id", "store_id")
        .join(stores, "store_id")
        .join(facts, "customer_id")
        .groupBy("salesperson_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_orders", "shipped_orders", "total_lines", "total_units")])
        .filter((F.col("total_orders") > 0) | (F.col("shipped_orders") > 0) | (F.col("total_lines") > 0) | (F.col("total_units") > 0))
    )
    return (
        rolled.join(person_names(persons, "salesperson_id", "salesperson_name"), "salesperson_id", "left")
        .select("salesperson_id", "salesperson_name", "total_orders", "shipped_orders", "total_lines", "total_units")
        .orderBy("salesperson_id")
    )


SALESPERSON_STORE_TOTALS_SQL = """
WITH ol AS (SELECT order_id, count(*) AS n, sum(order_qty) AS q FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
co AS (SELECT customer_id, count(*) AS total_orders, count(*) FILTER (WHERE status = 5) AS shipped_orders
       FROM order_headers GROUP BY customer_id),
cl AS (SELECT o.customer_id, sum(ol.n) AS total_lines, sum(ol.q) AS total_units
       FROM order_headers o JOIN ol ON ol.order_id = o.order_id GROUP BY o.customer_id),
agg AS (
  SELECT s.salesperson_id,
         CAST(coalesce(sum(co.total_orders), 0) AS BIGINT) AS total_orders,
         CAST(coalesce(sum(co.shipped_orders), 0) AS BIGINT) AS shipped_orders,
         CAST(coalesce(sum(cl.total_lines), 0) AS BIGINT) AS total_lines,
         CAST(coalesce(sum(cl.total_units), 0) AS BIGINT) AS total_units
  FROM companies s JOIN customer_accounts c ON c.store_id = s.business_entity_id
  LEFT JOIN co ON co.customer_id = c.customer_id LEFT JOIN cl ON cl.customer_id = c.customer_id
  WHERE s.kind = 'store' AND s.salesperson_id IS NOT NULL
  GROUP BY s.salesperson_id)
SELECT a.salesperson_id, p.first_name || ' ' || p.last_name AS salesperson_name,
       total_orders, shipped_orders, total_lines, total_units
FROM agg a LEFT JOIN persons p ON p.business_entity_id = a.salesperson_id
WHERE total_orders > 0 OR shipped_orders > 0 OR total_lines > 0 OR total_units > 0
ORDER BY 1
"""


def daily_top_customers(
    orders: DataFrame, customers: DataFrame, persons: DataFrame,
    start: str | dt.date = "2025-03-01", end: str | dt.date = "2025-03-15",
) -> DataFrame:
    """Per day in [start, end]: distinct customers seen so far and the day's top customer.

    The running count adds each customer once, on its first day in the
    range; the window that accumulates it runs over one row per day, so its
    size is bounded by the range length. The leader is a max over
    (orders, -customer_id) per day, combined map-side.
    """
    in_range = orders.select("customer_id", F.to_date("order_date").alias("day")).filter(
        F.col("day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    )
    firsts = in_range.groupBy("customer_id").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("_new"))
    days = in_range.select("day").distinct()
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = days.join(firsts, "day", "left").select(
        "day", F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("cumulative_unique")
    )
    named = customers_with_person(customers, persons)
    counts = in_range.groupBy("day", "customer_id").agg(F.count("*").alias("_n")).join(
        named.select("customer_id"), "customer_id", "left_semi"
    )
    leaders = counts.groupBy("day").agg(
        F.max(F.struct(F.col("_n"), (-F.col("customer_id")).alias("_neg"))).alias("_best")
    ).select("day", (-F.col("_best._neg")).alias("customer_id"))
    return (
        cumulative.join(leaders, "day", "left")
        .join(named, "customer_id", "left")
        .select("day", "cumulative_unique", "customer_id", "customer_name")
        .orderBy("day")
    )


DAILY_TOP_CUSTOMERS_SQL = """
WITH r AS (SELECT customer_id, CAST(order_date AS DATE) AS day FROM order_headers
           WHERE CAST(order_date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-15'),
days AS (SELECT DISTINCT day FROM r),
cum AS (SELECT d.day, (SELECT count(DISTINCT customer_id) FROM r WHERE r.day <= d.day) AS cumulative_unique FROM days d),
named AS (SELECT c.customer_id, p.first_name || ' ' || p.last_name AS customer_name
          FROM customer_accounts c JOIN persons p ON p.business_entity_id = c.person_id),
cnt AS (SELECT r.day, r.customer_id, count(*) AS n FROM r JOIN named USING (customer_id) GROUP BY 1, 2),
lead AS (SELECT day, customer_id FROM (
           SELECT day, customer_id, row_number() OVER (PARTITION BY day ORDER BY n DESC, customer_id) AS rn FROM cnt)
         WHERE rn = 1)
SELECT cum.day, cum.cumulative_unique, lead.customer_id, named.customer_name
FROM cum LEFT JOIN lead ON lead.day = cum.day LEFT JOIN named ON named.customer_id = lead.customer_id
ORDER BY 1
"""


def address_bounding_box_distance(addresses: DataFrame) -> DataFrame:
    """Latitude span plus longitude span, rounded half up to 4 places.

    The spans are taken in decimal so that half-up rounding applies to the
    decimal value of the coordinates, not to a binary approximation.
    """
    geo = addresses.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    def span(c: str):
        return F.max(c).cast("decimal(30,12)") - F.min(c).cast("decimal(30,12)")

    return geo.agg(
        F.round(
            span("latitude") + span("longitude"), 4
        ).cast("double").alias("manhattan_distance")
    )


ADDRESS_BOUNDING_BOX_DISTANCE_SQL = """
SELECT round((CAST(max(latitude) AS DECIMAL(30, 12)) - CAST(min(latitude) AS DECIMAL(30, 12)))
             + (CAST(max(longitude) AS DECIMAL(30, 12)) - CAST(min(longitude) AS DECIMAL(30, 12))), 4)::DOUBLE AS manhattan_distance
FROM addresses WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

# Person type codes and the output column each one fills, in column order.
PERSON_TYPE_COLUMNS = [("IN", "individual"), ("SC", "store_contact"), ("EM", "employee"), ("SP", "salesperson")]


def names_by_person_type(persons: DataFrame) -> DataFrame:
    """First names of each person type side by side, in sorted order, padded with nulls.

    Ranks come from a range-partitioned numbering, so the largest type is
    spread over many tasks; the pivot then groups by rank.
    """
    codes = [code for code, _ in PERSON_TYPE_COLUMNS]
    typed = persons.filter(F.col("person_type").isin(codes)).select("person_type", "first_name", "business_entity_id")
    ranked = position_in_group(typed, "person_type", ["first_name", "business_entity_id"])
    pivoted = ranked.groupBy("rn").pivot("person_type", codes).agg(F.first("first_name"))
    return pivoted.select("rn", *[F.col(code).alias(column) for code, column in PERSON_TYPE_COLUMNS]).orderBy("rn")


NAMES_BY_PERSON_TYPE_SQL = """
WITH r AS (SELECT person_type, first_name,
                  CAST(row_number() OVER (PARTITION BY person_type ORDER BY first_name, business_entity_id) AS INTEGER) AS rn
           FROM persons WHERE person_type IN ('IN', 'SC', 'EM', 'SP'))
SELECT rn, max(first_name) FILTER (WHERE person_type = 'IN') AS individual,
       max(first_name) FILTER (WHERE person_type = 'SC') AS store_contact,
       max(first_name) FILTER (WHERE person_type = 'EM') AS employee,
       max(first_name) FILTER (WHERE person_type = 'SP') AS salesperson
FROM r GROUP BY rn ORDER BY rn
"""


def classify_org_nodes(staff: DataFrame) -> DataFrame:
    links = parent_links(staff)
    has_parent = links.select(F.col("child_id").alias("employee_id"), F.lit(True).alias("_has_parent"))
    has_child = links.select(F.col("parent_id").alias("employee_id"), F.lit(True).alias("_has_child")).distinct()
    return (
        staff.select(F.col("business_entity_id").alias("employee_id"))
        .join(has_parent, "employee_id", "left")
        .join(has_child, "employee_id", "left")
        .select(
            "employee_id",
            F.when(F.col("_has_parent").isNull(), "Root").when(F.col("_has_child").isNull(), "Leaf").otherwise("Inner").alias("node_type"),
        )
    )


_LINKS_SQL = """
WITH links AS (
  SELECT c.business_entity_id AS child_id, p.business_entity_id AS parent_id
  FROM staff c JOIN staff p ON len(c.org_node) > 0 AND p.org_node = c.org_node[1:len(c.org_node) - 1])
"""

CLASSIFY_ORG_NODES_SQL = _LINKS_SQL + """
SELECT s.business_entity_id AS employee_id,
       CASE WHEN s.business_entity_id NOT IN (SELECT child_id FROM links) THEN 'Root'
            WHEN s.business_entity_id NOT IN (SELECT parent_id FROM links) THEN 'Leaf'
            ELSE 'Inner' END AS node_type
FROM staff s
"""


def org_headcounts_by_level(staff: DataFrame, persons: DataFrame) -> DataFrame:
    heads = staff.filter(F.size("org_node") == 1).select(
        F.col("business_entity_id").alias("division_id"), F.col("org_node")[0].alias("_branch")
    )
    members = staff.filter(F.size("org_node") >= 2).select(
        F.col("org_node")[0].alias("_branch"), F.size("org_node").alias("_level"), "business_entity_id"
    )
    counts = heads.join(members, "_branch", "left").groupBy("division_id").agg(
        F.count_distinct(F.when(F.col("_level") == 2, F.col("business_entity_id"))).alias("level2_count"),
        F.count_distinct(F.when(F.col("_level") == 3, F.col("business_entity_id"))).alias("level3_count"),
        F.count_distinct(F.when(F.col("_level") == 4, F.col("business_entity_id"))).alias("level4_count"),
        F.count_distinct(F.when(F.col("_level") >= 5, F.col("business_entity_id"))).alias("deeper_count"),
    )
    return (
        counts.join(person_names(persons, "division_id", "head_name"), "division_id", "left")
        .select("division_id", "head_name", "level2_count", "level3_count", "level4_count", "deeper_count")
        .orderBy(F.col("division_id").cast("string"))
    )


ORG_HEADCOUNTS_BY_LEVEL_SQL = """
WITH heads AS (SELECT business_entity_id AS division_id, org_node[1] AS branch FROM staff WHERE len(org_node) = 1),
m AS (SELECT org_node[1] AS branch, len(org_node) AS lvl, business_entity_id FROM staff WHERE len(org_node) >= 2)
SELECT h.division_id, p.first_name || ' ' || p.last_name AS head_name,
       count(DISTINCT m.business_entity_id) FILTER (WHERE m.lvl = 2) AS level2_count,
       count(DISTINCT m.business_entity_id) FILTER (WHERE m.lvl = 3) AS level3_count,
       count(DISTINCT m.business_entity_id) FILTER (WHERE m.lvl = 4) AS level4_count,
       count(DISTINCT m.business_entity_id) FILTER (WHERE m.lvl >= 5) AS deeper_count
FROM heads h LEFT JOIN m ON m.branch = h.branch
LEFT JOIN persons p ON p.business_entity_id = h.division_id
GROUP BY h.division_id, p.first_name, p.last_name ORDER BY CAST(h.division_id AS VARCHAR)
"""


def pay_share_by_department(staff: DataFrame, home_country: str = "United States") -> DataFrame:
    """Each department's percentage of the domestic and of the international pay total.

    Pay is summed per (department, segment) first; the segment totals come
    from a window over that grid, whose size is bounded by the number of
    departments. A department without pay in a segment gets 0, a segment
    whose total is zero gets null.
    """
    segments = ["domestic", "international"]
    paid = staff.filter(F.col("pay_rate").isNotNull()).select(
        "department",
        F.when(F.col("work_country") == home_country, segments[0]).otherwise(segments[1]).alias("_segment"),
        "pay_rate",
    )
    per_dept = paid.groupBy("department", "_segment").agg(F.sum("pay_rate").alias("_pay"))
    grid = staff.select("department").distinct().select(
        "department", F.explode(F.array(*[F.lit(x) for x in segments])).alias("_segment")
    ).join(per_dept, ["department", "_segment"], "left")
    total = F.sum("_pay").over(Window.partitionBy("_segment"))
    share = grid.select(
        "department", "_segment",
        ratio_half_up(F.coalesce(F.col("_pay"), F.lit(0)).cast("decimal(28,4)") * 100, total).alias("_pct"),
    )
    wide = share.groupBy("department").pivot("_segment", segments).agg(F.first("_pct"))
    return wide.select(
        "department", F.col("domestic").alias("domestic_pct"), F.col("international").alias("international_pct")
    )


PAY_SHARE_BY_DEPARTMENT_SQL = """
WITH paid AS (SELECT department, CASE WHEN work_country = 'United States' THEN 'domestic' ELSE 'international' END AS seg, pay_rate
              FROM staff WHERE pay_rate IS NOT NULL),
tot AS (SELECT seg, sum(pay_rate) AS total FROM paid GROUP BY seg),
d AS (SELECT department, seg, sum(pay_rate) AS pay FROM paid GROUP BY 1, 2)
SELECT dep.department,
  round(CAST(100 * coalesce((SELECT pay FROM d WHERE d.department = dep.department AND d.seg = 'domestic'), 0) AS DECIMAL(38, 10))
        / nullif((SELECT total FROM tot WHERE seg = 'domestic'), 0), 2)::DOUBLE AS domestic_pct,
  round(CAST(100 * coalesce((SELECT pay FROM d WHERE d.department = dep.department AND d.seg = 'international'), 0) AS DECIMAL(38, 10))
        / nullif((SELECT total FROM tot WHERE seg = 'international'), 0), 2)::DOUBLE AS international_pct
FROM (SELECT DISTINCT department FROM staff) dep
"""


def product_cost_revenue_ratio(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    joined = (
        unique_lines_by_order(lines).select("order_id", "product_id", "order_qty", "line_total")
        .join(orders.select("order_id", F.trunc(F.to_date("order_date"), "month").alias("month")), "order_id")
        .join(products.select("product_id", "standard_cost"), "product_id")
    )
    return (
        joined.groupBy("product_id", "month")
        .agg(
            F.sum(F.col("standard_cost") * F.col("order_qty")).cast("decimal(38,4)").alias("cost"),
            F.sum("line_total").cast("decimal(38,6)").alias("revenue"),
        )
        .withColumn("ratio", ratio_half_up(F.col("cost").cast("decimal(30,4)"), F.col("revenue").cast("decimal(32,6)")))
    )


PRODUCT_COST_REVENUE_RATIO_SQL = """
WITH j AS (
  SELECT l.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, p.standard_cost * l.order_qty AS c, l.line_total
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.order_id = l.order_id
  JOIN products p ON p.product_id = l.product_id)
SELECT product_id, month, sum(c) AS cost, sum(line_total) AS revenue,
       round(CAST(sum(c) AS DECIMAL(38, 10)) / nullif(sum(line_total), 0), 2)::DOUBLE AS ratio
FROM j GROUP BY 1, 2
"""


def top_earners(staff: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    best = top_n(
        staff.select(F.col("business_entity_id").alias("employee_id"), "pay_rate"), n,
        F.desc_nulls_last("pay_rate"), "employee_id",
    )
    return best.join(person_names(persons, "employee_id", "name"), "employee_id", "left").select(
        "employee_id", "name", "pay_rate"
    )


TOP_EARNERS_SQL = """
SELECT s.business_entity_id AS employee_id, p.first_name || ' ' || p.last_name AS name, s.pay_rate
FROM staff s LEFT JOIN persons p ON p.business_entity_id = s.business_entity_id
ORDER BY s.pay_rate DESC NULLS LAST, s.business_entity_id LIMIT 5
"""


def org_subtree_headcounts(staff: DataFrame) -> DataFrame:
    """Direct and all reports per staff member, counting only unbroken chains.

    Every node is paired with each proper prefix of its path; a prefix that
    names no staff row is a gap, and a node counts only for the ancestors
    below its deepest gap. No iteration is needed: the pairs are bounded by
    the depth of the tree per node.
    """
    nodes = staff.select(F.col("business_entity_id").alias("xid"), F.col("org_node").alias("_path"))
    prefixes = nodes.select(
        "xid", F.size("_path").alias("_len"),
        F.posexplode(F.sequence(F.lit(0), F.size("_path") - 1)).alias("_i", "_k"),
        "_path",
    ).filter(F.size("_path") > 0).select("xid", "_len", "_k", F.slice("_path", 1, F.col("_k")).alias("_prefix"))
    owners = staff.select(F.col("business_entity_id").alias("aid"), F.col("org_node").alias("_prefix"))
    ancestors = prefixes.join(owners, "_prefix", "left")
    deepest_gap = ancestors.groupBy("xid").agg(F.max(F.when(F.col("aid").isNull(), F.col("_k"))).alias("_gap"))
    below = ancestors.join(deepest_gap, "xid").filter(
        F.col("aid").isNotNull() & (F.col("_gap").isNull() | (F.col("_k") > F.col("_gap")))
    )
    counts = below.groupBy("aid").agg(
        F.count(F.when(F.col("_k") == F.col("_len") - 1, 1)).alias("direct_reports"),
        F.count("*").alias("all_reports"),
    )
    return (
        staff.select(F.col("business_entity_id").alias("employee_id"))
        .join(counts.withColumnRenamed("aid", "employee_id"), "employee_id", "left")
        .select(
            "employee_id",
            F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
            F.coalesce("all_reports", F.lit(0)).cast("bigint").alias("all_reports"),
        )
    )


ORG_SUBTREE_HEADCOUNTS_SQL = """
WITH pref AS (
  SELECT x.business_entity_id AS xid, len(x.org_node) AS xl, t.k, x.org_node[1:t.k] AS p
  FROM staff x, range(0, len(x.org_node)) t(k)),
anc AS (SELECT pref.*, s.business_entity_id AS aid FROM pref LEFT JOIN staff s ON s.org_node = pref.p),
gap AS (SELECT xid, max(k) FILTER (WHERE aid IS NULL) AS gap_k FROM anc GROUP BY xid),
below AS (SELECT a.aid, a.xid, a.k, a.xl FROM anc a JOIN gap g USING (xid)
          WHERE a.aid IS NOT NULL AND (g.gap_k IS NULL OR a.k > g.gap_k))
SELECT s.business_entity_id AS employee_id,
       count(b.xid) FILTER (WHERE b.k = b.xl - 1) AS direct_reports,
       count(b.xid) AS all_reports
FROM staff s LEFT JOIN below b ON b.aid = s.business_entity_id GROUP BY 1
"""


def referral_chain_roots(customers: DataFrame) -> DataFrame:
    roots = chain_roots(customers.select("customer_id", "referred_by"), node="customer_id", link="referred_by")
    return roots.select("customer_id", F.col("root").alias("root_id"), "depth", "in_cycle")


REFERRAL_CHAIN_ROOTS_SQL = """
WITH RECURSIVE walk(start_id, cur, depth, path) AS (
  SELECT customer_id, customer_id, 0, [customer_id] FROM customer_accounts
  UNION ALL
  SELECT w.start_id, c.referred_by, w.depth + 1, list_append(w.path, c.referred_by)
  FROM walk w JOIN customer_accounts c ON c.customer_id = w.cur
  JOIN customer_accounts r ON r.customer_id = c.referred_by
  WHERE NOT list_contains(w.path, c.referred_by)),
last AS (SELECT start_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start_id),
ends AS (
  SELECT l.start_id, l.cur, l.depth,
         (c.referred_by IS NOT NULL AND EXISTS (SELECT 1 FROM customer_accounts r WHERE r.customer_id = c.referred_by)) AS cyc
  FROM last l JOIN customer_accounts c ON c.customer_id = l.cur)
SELECT start_id AS customer_id,
       CASE WHEN cyc THEN NULL ELSE cur END AS root_id,
       CASE WHEN cyc THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       cyc AS in_cycle
FROM ends
"""


def run_order_day_islands(spark: SparkSession, root: str) -> DataFrame:
    return order_day_islands(Tables(spark, root).order_headers)


def run_out_earned_by_mentor(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return out_earned_by_mentor(t.staff, t.persons)


def run_mutual_referrals(spark: SparkSession, root: str) -> DataFrame:
    return mutual_referrals(Tables(spark, root).customer_accounts)


def run_salesperson_store_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return salesperson_store_totals(t.companies, t.customer_accounts, t.order_headers, t.order_lines, t.persons)


def run_daily_top_customers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daily_top_customers(t.order_headers, t.customer_accounts, t.persons)


def run_address_bounding_box_distance(spark: SparkSession, root: str) -> DataFrame:
    return address_bounding_box_distance(Tables(spark, root).addresses)


def run_names_by_person_type(spark: SparkSession, root: str) -> DataFrame:
    return names_by_person_type(Tables(spark, root).persons)


def run_classify_org_nodes(spark: SparkSession, root: str) -> DataFrame:
    return classify_org_nodes(Tables(spark, root).staff)


def run_org_headcounts_by_level(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return org_headcounts_by_level(t.staff, t.persons)


def run_pay_share_by_department(spark: SparkSession, root: str) -> DataFrame:
    return pay_share_by_department(Tables(spark, root).staff)


def run_product_cost_revenue_ratio(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_cost_revenue_ratio(t.order_lines, t.order_headers, t.products)


def run_top_earners(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_earners(t.staff, t.persons)


def run_org_subtree_headcounts(spark: SparkSession, root: str) -> DataFrame:
    return org_subtree_headcounts(Tables(spark, root).staff)


def run_referral_chain_roots(spark: SparkSession, root: str) -> DataFrame:
    return referral_chain_roots(Tables(spark, root).customer_accounts)
