"""Property tests: ordered jobs against plain sequential Python models on random small inputs."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martkit.plans.calendars import working_hours_between
from martkit.plans.history import territory_assignments
from tests.oracle import assert_same_frames

LINE_DDL = (
    "order_id bigint, line_id bigint, carrier_tracking_number string, order_qty int, product_id bigint, "
    "special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6), "
    "modified_at timestamp_ntz"
)
REQ_DDL = (
    "seq bigint, action string, order_id bigint, product_id bigint, customer_id bigint, quantity int, "
    "unit_price decimal(19,4), discount decimal(19,4), special_offer_id int, requested_at timestamp_ntz"
)


def update_model(lines, requests, stock):
    """Apply update requests one by one to a dict of lines."""
    current = {}
    for line in lines:
        current.setdefault(line[1], list(line))
    stock = dict(stock)
    out = {}
    for seq, o, p, q in sorted(requests):
        matched = [v for v in current.values() if o is not None and p is not None and v[0] == o and v[4] == p]
        delta = 0
        if matched and q is not None:
            delta = sum(q - v[3] for v in matched)
            for v in matched:
                v[3] = q
        if matched and p in stock:
            stock[p] -= delta
        out[seq] = (len(matched), delta, "ok" if matched else "not_found")
    return out, stock


def territory_model(start, requests):
    current = dict(start)
    rows = [[sp, t, True, None] for sp, t in start.items()]
    for seq, sp, t in sorted(requests):
        if t is None or current.get(sp) == t:
            continue
        for r in rows:
            if r[0] == sp:
                r[2] = False
        rows.append([sp, t, True, seq])
        current[sp] = t
    return rows


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.integers(min_value=1, max_value=5))
def test_territory_history_equals_sequential_model(spark, seed, width):
    rnd = random.Random(seed)
    start = {1: 10, 2: 20}
    requests = [(seq, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([10, 20, 30, None])) for seq in rnd.sample(range(60), 25)]
    staff = spark.createDataFrame(
        [(1, True, 10), (2, True, 20), (4, False, 40)], "business_entity_id bigint, is_salesperson boolean, territory_id int"
    )
    reqs = spark.createDataFrame(requests, "seq bigint, salesperson_id bigint, territory_id int")
    want = spark.createDataFrame(territory_model(start, requests), "salesperson_id bigint, territory_id int, is_valid boolean, valid_from_seq bigint")
    assert_same_frames(territory_assignments(staff, reqs, bucket_width=width), want)


def hours_model(start, end):
    if start is None or end is None or end < start:
        return 0
    days, d = 0, start
    while d <= end:
        weekday = d.isoweekday()  # Monday 1 .. Sunday 7
        excluded = weekday == 7 or (weekday == 6 and d.day <= 14)
        if not excluded or d in (start, end):
            days += 1
        d += dt.timedelta(days=1)
    return 24 * days


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 800), st.integers(-5, 60)), min_size=1, max_size=30))
def test_working_hours_equals_day_by_day_count(spark, spans):
    base = dt.date(2023, 1, 1)
    rows = [(i, base + dt.timedelta(days=a), base + dt.timedelta(days=a + b) if b > -5 else None) for i, (a, b) in enumerate(spans)]
    df = spark.createDataFrame(rows, "id int, s date, e date")
    got = dict(df.select("id", working_hours_between(F.col("s"), F.col("e")).alias("h")).collect())
    assert got == {i: hours_model(s, e) for i, s, e in rows}
