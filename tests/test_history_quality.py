"""Dimension loads, territory history, key checks and the validated load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.plans import history as h
from martkit.plans import quality as q
from martkit.sources.sinks import write_snapshot
from martkit.sources.tables import Tables, read_table
from tests.oracle import assert_same_rows, duck

CASES = [
    ("customer_dim_scd0", h.run_customer_dim_scd0, h.CUSTOMER_DIM_SCD0_SQL),
    ("customer_dim_scd1", h.run_customer_dim_scd1, h.CUSTOMER_DIM_SCD1_SQL),
    ("customer_dim_scd2", h.run_customer_dim_scd2, h.CUSTOMER_DIM_SCD2_SQL),
    ("customer_dim_scd3", h.run_customer_dim_scd3, h.CUSTOMER_DIM_SCD3_SQL),
    ("customer_dim_scd4", h.run_customer_dim_scd4, h.CUSTOMER_DIM_SCD4_SQL),
    ("customer_dim_scd6", h.run_customer_dim_scd6, h.CUSTOMER_DIM_SCD6_SQL),
    ("territory_assignment_requests", h.run_territory_assignment_requests, h.TERRITORY_ASSIGNMENT_REQUESTS_SQL),
    ("key_violations", q.run_key_violations, q.KEY_VIOLATIONS_SQL),
    ("load_sales_tables", q.run_load_sales_tables, q.LOAD_SALES_TABLES_SQL),
]


@pytest.mark.parametrize("which", ["root", "odd_root"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, request, which, name, run, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(run(spark, folder), duck(folder), sql)


def test_scd2_one_current_row_per_key_and_reload_is_stable(spark, odd_root):
    t = Tables(spark, odd_root)
    once = h.customer_dim_scd2(t.customer_dim, t.customer_stage)
    assert once.filter("is_current").groupBy("customer_id").count().filter("count <> 1").count() == 0
    twice = h.customer_dim_scd2(once, t.customer_stage)
    assert twice.count() == once.count()


def test_scd1_reload_changes_nothing(spark, odd_root):
    t = Tables(spark, odd_root)
    once = h.customer_dim_scd1(t.customer_dim, t.customer_stage)
    as_dim = once.withColumn("is_current", F.lit(True))
    twice = h.customer_dim_scd1(as_dim, t.customer_stage)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_scd_cases_one_key_each(spark):
    dim = spark.createDataFrame(
        [
            (1, "A", "X", "p1", None, dt.datetime(2020, 1, 1), None, True),
            (2, "B", "X", "p2", None, dt.datetime(2020, 1, 1), None, True),
            (3, "C", "X", "p3", None, dt.datetime(2020, 1, 1), None, True),
            (4, "D", "X", None, None, dt.datetime(2020, 1, 1), None, True),
            (5, "E", "X", "p5", None, dt.datetime(2020, 1, 1), None, True),
        ],
        "customer_id bigint, name string, address string, phone_number string, previous_address string, "
        "effective_date timestamp_ntz, expiry_date timestamp_ntz, is_current boolean",
    )
    ts = dt.datetime(2021, 1, 1)
    stage = spark.createDataFrame(
        [
            (1, "A", "X", "p1", ts),   # identical
            (2, "B", "Y", "p2", ts),   # address change
            (3, "Cc", "X", "p3", ts),  # name only
            (4, "D", "X", "p4", ts),   # phone null -> value
            (6, "F", "Z", "p6", ts),   # new key
            (None, "G", "Z", "p7", ts),
        ],
        "customer_id bigint, name string, address string, phone_number string, extracted_at timestamp_ntz",
    )
    s3 = {r.customer_id: r for r in h.customer_dim_scd3(dim, stage).collect()}
    assert (s3[2].address, s3[2].previous_address) == ("Y", "X")
    assert s3[3].name == "C" and s3[4].phone_number is None
    assert (s3[6].name, s3[6].phone_number, s3[6].previous_address) == ("F", None, None)
    s6 = h.customer_dim_scd6(dim, stage).filter("is_current").collect()
    cur = {r.customer_id: r for r in s6}
    assert cur[2].previous_address == "X" and cur[3].previous_address == "X" and cur[6].previous_address is None
    assert cur[1].effective_date == dt.datetime(2020, 1, 1) and cur[5].effective_date == dt.datetime(2020, 1, 1)
    new_dim, history = h.customer_dim_scd4(dim, stage)
    assert sorted(r.customer_id for r in history.collect()) == [2, 3, 4]
    assert new_dim.count() == 6


def test_territory_requests_example(spark):
    staff = spark.createDataFrame(
        [(1, True, 10), (2, True, None)], "business_entity_id bigint, is_salesperson boolean, territory_id int"
    )
    # s1 holds 10; requests s1->10, s2->10, s1->20, s1->20, s1->10
    reqs = spark.createDataFrame(
        [(1, 1, 10), (2, 2, 10), (3, 1, 20), (4, 1, 20), (5, 1, 10)], "seq bigint, salesperson_id bigint, territory_id int"
    )
    got = sorted(
        (r.salesperson_id, r.territory_id, r.is_valid, r.valid_from_seq or 0)
        for r in h.territory_assignments(staff, reqs, bucket_width=2).collect()
    )
    assert got == [(1, 10, False, 0), (1, 10, True, 5), (1, 20, False, 3), (2, 10, True, 2)]


def test_load_rejects_schema_mismatch(spark, scratch):
    path = f"{scratch}/bad/persons.parquet"
    spark.range(3).toDF("business_entity_id").write.mode("overwrite").parquet(path)
    with pytest.raises(ValueError):
        q.load_sales_tables(spark, f"{scratch}/bad", f"{scratch}/bad_out")


def test_load_shuffles_whole_rows_once(spark, root, scratch, capsys):
    orders, key = read_table(spark, root, "order_headers"), ("order_id",)
    per_row = write_snapshot(q.distinct_rows(orders), f"{scratch}/load_rows")
    shared = write_snapshot(q.shared_keys(per_row, key), f"{scratch}/load_shared_keys")
    q.classify_rows(per_row, shared, key).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
