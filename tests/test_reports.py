"""Reports against their DuckDB statements, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from martkit.plans import reports as r
from tests.oracle import assert_same_rows, duck

CASES = [
    ("all_customers", r.run_all_customers, r.ALL_CUSTOMERS_SQL, False),
    ("customers_by_store_suffix", r.run_customers_by_store_suffix, r.CUSTOMERS_BY_STORE_SUFFIX_SQL, False),
    ("customers_in_cities", r.run_customers_in_cities, r.CUSTOMERS_IN_CITIES_SQL, False),
    ("customers_in_countries", r.run_customers_in_countries, r.CUSTOMERS_IN_COUNTRIES_SQL, False),
    ("products_by_name", r.run_products_by_name, r.PRODUCTS_BY_NAME_SQL, True),
    ("products_by_prefix", r.run_products_by_prefix, r.PRODUCTS_BY_PREFIX_SQL, False),
    ("customers_without_orders", r.run_customers_without_orders, r.CUSTOMERS_WITHOUT_ORDERS_SQL, False),
    ("city_buyers_of_product", r.run_city_buyers_of_product, r.CITY_BUYERS_OF_PRODUCT_SQL, False),
    ("buyers_of_product", r.run_buyers_of_product, r.BUYERS_OF_PRODUCT_SQL, False),
    ("first_order", r.run_first_order, r.FIRST_ORDER_SQL, True),
    ("most_expensive_order", r.run_most_expensive_order, r.MOST_EXPENSIVE_ORDER_SQL, True),
    ("order_avg_quantity", r.run_order_avg_quantity, r.ORDER_AVG_QUANTITY_SQL, False),
    ("order_quantity_range", r.run_order_quantity_range, r.ORDER_QUANTITY_RANGE_SQL, False),
    ("manager_report_counts", r.run_manager_report_counts, r.MANAGER_REPORT_COUNTS_SQL, False),
    ("large_quantity_orders", r.run_large_quantity_orders, r.LARGE_QUANTITY_ORDERS_SQL, False),
    ("orders_since", r.run_orders_since, r.ORDERS_SINCE_SQL, False),
    ("orders_shipped_to", r.run_orders_shipped_to, r.ORDERS_SHIPPED_TO_SQL, False),
    ("orders_above_total", r.run_orders_above_total, r.ORDERS_ABOVE_TOTAL_SQL, False),
    ("sales_by_country", r.run_sales_by_country, r.SALES_BY_COUNTRY_SQL, True),
    ("contact_order_counts", r.run_contact_order_counts, r.CONTACT_ORDER_COUNTS_SQL, False),
    ("frequent_contacts", r.run_frequent_contacts, r.FREQUENT_CONTACTS_SQL, False),
    ("discontinued_products_ordered", r.run_discontinued_products_ordered, r.DISCONTINUED_PRODUCTS_ORDERED_SQL, False),
    ("employee_supervisors", r.run_employee_supervisors, r.EMPLOYEE_SUPERVISORS_SQL, False),
    ("sales_by_employee", r.run_sales_by_employee, r.SALES_BY_EMPLOYEE_SQL, True),
    ("products_by_employee", r.run_products_by_employee, r.PRODUCTS_BY_EMPLOYEE_SQL, True),
    ("products_sold_by", r.run_products_sold_by, r.PRODUCTS_SOLD_BY_SQL, False),
    ("customers_per_country", r.run_customers_per_country, r.CUSTOMERS_PER_COUNTRY_SQL, True),
    ("top_country_by_customers", r.run_top_country_by_customers, r.TOP_COUNTRY_BY_CUSTOMERS_SQL, True),
    ("monthly_revenue_by_employee", r.run_monthly_revenue_by_employee, r.MONTHLY_REVENUE_BY_EMPLOYEE_SQL, True),
    ("employees_without_sales", r.run_employees_without_sales, r.EMPLOYEES_WITHOUT_SALES_SQL, False),
    ("same_city_pairs", r.run_same_city_pairs, r.SAME_CITY_PAIRS_SQL, False),
    ("top_product_by_revenue", r.run_top_product_by_revenue, r.TOP_PRODUCT_BY_REVENUE_SQL, True),
    ("top_product_by_revenue_in_country", r.run_top_product_by_revenue_in_country, r.TOP_PRODUCT_BY_REVENUE_IN_COUNTRY_SQL, True),
    ("top_product_by_quantity", r.run_top_product_by_quantity, r.TOP_PRODUCT_BY_QUANTITY_SQL, True),
    ("top_country_by_quantity", r.run_top_country_by_quantity, r.TOP_COUNTRY_BY_QUANTITY_SQL, True),
    ("top_customers_by_spend", r.run_top_customers_by_spend, r.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    ("top_customers_by_units", r.run_top_customers_by_units, r.TOP_CUSTOMERS_BY_UNITS_SQL, True),
    ("top_products_in_country", r.run_top_products_in_country, r.TOP_PRODUCTS_IN_COUNTRY_SQL, True),
    ("top_products_in_germany", r.run_top_products_in_germany, r.TOP_PRODUCTS_IN_GERMANY_SQL, True),
    ("total_revenue", r.run_total_revenue, r.TOTAL_REVENUE_SQL, False),
    ("approx_order_value_quantiles", r.run_approx_order_value_quantiles, r.APPROX_ORDER_VALUE_QUANTILES_SQL, False),
]


@pytest.mark.parametrize("which", ["root", "odd_root"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, run, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(run(spark, folder), duck(folder), sql, ordered)


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_approx_customers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r_.country: r_.customer_count for r_ in r.run_approx_customers_per_country(spark, folder).collect()}
    want = dict(duck(folder).execute(r.APPROX_CUSTOMERS_PER_COUNTRY_SQL).fetchall())
    assert set(got) == set(want)
    for country, exact in want.items():
        assert abs(got[country] - exact) <= 0.05 * exact
