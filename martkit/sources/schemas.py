"""Declared schemas of the sales, staff and customer-dimension tables.

Money is decimal(19,4); timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(19,4)"

_DDL = {
    "persons": (
        "business_entity_id bigint, person_type string, title string, first_name string, "
        "middle_name string, last_name string, suffix string, email string, "
        "email_promotion int, modified_at timestamp_ntz"
    ),
    "addresses": (
        "address_id bigint, business_entity_id bigint, address_type string, address_line1 string, "
        "address_line2 string, city string, state_code string, state_name string, "
        "country_code string, country_name string, postal_code string, latitude double, "
        "longitude double, modified_at timestamp_ntz"
    ),
    "companies": (
        "business_entity_id bigint, kind string, name string, account_number string, "
        "credit_rating int, preferred boolean, active boolean, salesperson_id bigint, "
        f"annual_sales {MONEY}, employee_count int, modified_at timestamp_ntz"
    ),
    "staff": (
        "business_entity_id bigint, national_id string, login_id string, job_title string, "
        "department string, org_node array<int>, birth_date date, hire_date date, "
        f"salaried boolean, pay_rate {MONEY}, pay_frequency int, vacation_hours int, "
        f"is_salesperson boolean, sales_quota {MONEY}, territory_id int, mentor_id bigint, "
        "work_country string, current_flag boolean, modified_at timestamp_ntz"
    ),
    "customer_accounts": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id int, "
        "account_number string, referred_by bigint, created_at timestamp_ntz, "
        "modified_at timestamp_ntz"
    ),
    "products": (
        "product_id bigint, name string, product_number string, make_flag boolean, "
        "finished_goods_flag boolean, color string, size string, weight double, "
        f"list_price {MONEY}, standard_cost {MONEY}, safety_stock_level int, reorder_point int, "
        "product_subcategory_id int, subcategory_name string, category_name string, "
        "sell_start_date timestamp_ntz, sell_end_date timestamp_ntz, "
        "discontinued_date timestamp_ntz, vendor_ids array<bigint>, special_offer_ids array<int>, "
        "modified_at timestamp_ntz"
    ),
    "order_headers": (
        "order_id bigint, revision_number int, status int, online_order_flag boolean, "
        "purchase_order_number string, customer_id bigint, salesperson_id bigint, "
        "territory_id int, bill_to_address_id bigint, ship_to_address_id bigint, "
        f"ship_method_id int, subtotal {MONEY}, tax_amt {MONEY}, freight {MONEY}, "
        f"total_due {MONEY}, comment string, order_date timestamp_ntz, due_date timestamp_ntz, "
        "ship_date timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "order_lines": (
        "order_id bigint, line_id bigint, carrier_tracking_number string, order_qty int, "
        f"product_id bigint, special_offer_id int, unit_price {MONEY}, "
        "unit_price_discount decimal(19,4), line_total decimal(38,6), modified_at timestamp_ntz"
    ),
    "order_requests": (
        "seq bigint, action string, order_id bigint, product_id bigint, customer_id bigint, "
        f"quantity int, unit_price {MONEY}, discount decimal(19,4), special_offer_id int, "
        "requested_at timestamp_ntz"
    ),
    "order_batch": (
        "seq bigint, action string, order_id bigint, create_seq bigint, product_id bigint, customer_id bigint, "
        f"quantity int, unit_price {MONEY}, discount decimal(19,4), special_offer_id int, "
        "requested_at timestamp_ntz"
    ),
    "customer_dim": (
        "customer_id bigint, name string, address string, phone_number string, "
        "previous_address string, effective_date timestamp_ntz, expiry_date timestamp_ntz, "
        "is_current boolean"
    ),
    "customer_stage": (
        "customer_id bigint, name string, address string, phone_number string, "
        "extracted_at timestamp_ntz"
    ),
    "territory_requests": (
        "seq bigint, salesperson_id bigint, territory_id int, requested_at timestamp_ntz"
    ),
}

# DDL text per table; ``spark.read.schema`` takes it as is and
# ``StructType.fromDDL`` turns it into a StructType once a session exists.
SCHEMAS: dict[str, str] = dict(_DDL)


def struct(name: str) -> StructType:
    """The declared schema of a table as a StructType (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])

# Declared key of each table: its first column, except where a composite or
# another column identifies a row.
KEYS: dict[str, tuple[str, ...]] = {name: (ddl.split(" ", 1)[0],) for name, ddl in SCHEMAS.items()}
KEYS["order_lines"] = ("line_id",)
KEYS["customer_dim"] = ("customer_id", "effective_date")
KEYS["customer_stage"] = ("customer_id", "extracted_at")
