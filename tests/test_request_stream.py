"""Stock kept between micro-batches of requests, against the batch job."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from martkit.sources.schemas import SCHEMAS
from martkit.streaming import order_requests as stream


@pytest.fixture(scope="module")
def tables(spark):
    """Three products with little stock, and the orders 1 and 2."""
    products = [(p, 10 * p, 3, [2, 5], 50 * p) for p in (1, 2, 3)]
    orders = spark.createDataFrame([(1,), (2,)], "order_id long")
    schema = "product_id long, list_price decimal(19,4), reorder_point int, special_offer_ids array<int>, safety_stock_level int"
    return orders, spark.createDataFrame([(p, Decimal(price), *rest) for p, price, *rest in products], schema)


def made_requests(seqs, seed):
    """Made-up insert requests, some of them for unknown orders and products or without a quantity."""
    pick = random.Random(seed)
    return [
        (s, pick.choice(["insert", " INSERT", "delete"]), pick.choice([1, 2, 9]), pick.choice([1, 1, 1, 2, 3, 7, None]), None,
         pick.choice([1, 2, 5, 30, 0, None]), None, None, None, dt.datetime(2024, 1, 1))
        for s in seqs
    ]


def logged_reads(monkeypatch):
    """Collects the smallest seq that each reading of the old log returned."""
    found = []
    read = stream.logged_behind

    def spy(*args):
        rows = read(*args)
        found.append(sorted(r.seq for r in rows.collect()))
        return rows

    monkeypatch.setattr(stream, "logged_behind", spy)
    return found


def test_marks_thin_out(spark):
    marks = "transform(sequence(1L, 5000L), n -> struct(n, n AS seq, 0 AS stock))"
    kept = [m.n for m in spark.range(1).selectExpr(f"{marks} AS marks").select(stream.thinned(F.col("marks"))).first()[0]]
    assert len(kept) < 100 and kept[-8:] == list(range(4993, 5001))
    for age in range(1, 5000):  # whatever a request is late by, a mark or the beginning lies not much further back
        assert any(age <= 5000 - n <= 1.5 * age + 1 for n in [0, *kept])


def test_no_insert_requests(spark, tables, scratch):
    target = os.path.join(scratch, "none")
    assert stream.read_outcomes(spark, target).collect() == stream.read_stock(spark, target).collect() == []
    stream.admit_batches(spark, *tables, target)(spark.createDataFrame([], SCHEMAS["order_requests"]), 0)
    assert stream.read_outcomes(spark, target).collect() == stream.read_stock(spark, target).collect() == []
