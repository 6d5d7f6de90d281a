"""Lookups and analytical patterns against their DuckDB statements."""

from __future__ import annotations

import pytest

from martkit.plans import lookups as lk
from martkit.plans import patterns as pt
from tests.oracle import assert_same_rows, duck

CASES = [
    ("people_with_addresses", lk.run_people_with_addresses, lk.PEOPLE_WITH_ADDRESSES_SQL, False),
    ("second_highest_pay", lk.run_second_highest_pay, lk.SECOND_HIGHEST_PAY_SQL, False),
    ("out_earns_manager", lk.run_out_earns_manager, lk.OUT_EARNS_MANAGER_SQL, False),
    ("duplicate_emails", lk.run_duplicate_emails, lk.DUPLICATE_EMAILS_SQL, False),
    ("never_ordered_names", lk.run_never_ordered_names, lk.NEVER_ORDERED_NAMES_SQL, False),
    ("dedupe_persons_by_email", lk.run_dedupe_persons_by_email, lk.DEDUPE_PERSONS_BY_EMAIL_SQL, False),
    ("first_order_date", lk.run_first_order_date, lk.FIRST_ORDER_DATE_SQL, False),
    ("not_referred_by", lk.run_not_referred_by, lk.NOT_REFERRED_BY_SQL, False),
    ("large_stores", lk.run_large_stores, lk.LARGE_STORES_SQL, False),
    ("lines_with_product_names", lk.run_lines_with_product_names, lk.LINES_WITH_PRODUCT_NAMES_SQL, False),
    ("order_day_islands", pt.run_order_day_islands, pt.ORDER_DAY_ISLANDS_SQL, True),
    ("out_earned_by_mentor", pt.run_out_earned_by_mentor, pt.OUT_EARNED_BY_MENTOR_SQL, True),
    ("mutual_referrals", pt.run_mutual_referrals, pt.MUTUAL_REFERRALS_SQL, True),
    ("salesperson_store_totals", pt.run_salesperson_store_totals, pt.SALESPERSON_STORE_TOTALS_SQL, True),
    ("daily_top_customers", pt.run_daily_top_customers, pt.DAILY_TOP_CUSTOMERS_SQL, True),
    ("address_bounding_box_distance", pt.run_address_bounding_box_distance, pt.ADDRESS_BOUNDING_BOX_DISTANCE_SQL, False),
    ("names_by_person_type", pt.run_names_by_person_type, pt.NAMES_BY_PERSON_TYPE_SQL, True),
    ("classify_org_nodes", pt.run_classify_org_nodes, pt.CLASSIFY_ORG_NODES_SQL, False),
    ("org_headcounts_by_level", pt.run_org_headcounts_by_level, pt.ORG_HEADCOUNTS_BY_LEVEL_SQL, True),
    ("pay_share_by_department", pt.run_pay_share_by_department, pt.PAY_SHARE_BY_DEPARTMENT_SQL, False),
    ("product_cost_revenue_ratio", pt.run_product_cost_revenue_ratio, pt.PRODUCT_COST_REVENUE_RATIO_SQL, False),
    ("top_earners", pt.run_top_earners, pt.TOP_EARNERS_SQL, True),
    ("org_subtree_headcounts", pt.run_org_subtree_headcounts, pt.ORG_SUBTREE_HEADCOUNTS_SQL, False),
    ("referral_chain_roots", pt.run_referral_chain_roots, pt.REFERRAL_CHAIN_ROOTS_SQL, False),
]


@pytest.mark.parametrize("which", ["root", "odd_root"])
@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, which, name, run, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(run(spark, folder), duck(folder), sql, ordered)
