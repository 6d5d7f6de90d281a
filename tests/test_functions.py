"""Text matching helpers and table paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.functions.text import full_name, joined_name, norm_endswith, norm_equals, norm_in, norm_startswith
from martkit.sources.tables import stream_path, table_path


def test_matches_ignore_case_and_spaces_and_are_literal(spark):
    names = spark.createDataFrame(
        [("  Alpine Sock ",), ("alpine%",), ("a_b",), ("Chai Brake 750",), ("CHAI",), (None,)], "name string"
    )

    def pick(cond):
        return sorted(r.name for r in names.filter(cond).collect())

    assert pick(norm_startswith("name", "A")) == ["  Alpine Sock ", "a_b", "alpine%"]
    assert pick(norm_endswith("name", "%")) == ["alpine%"]
    assert pick(norm_startswith("name", "a_")) == ["a_b"]
    assert pick(norm_equals("name", "chai")) == ["CHAI"]
    assert pick(norm_in("name", [" Alpine sock", "x"])) == ["  Alpine Sock "]


def test_name_building(spark):
    people = spark.createDataFrame([("Ann", "Lee"), (None, "Lee"), (None, None)], "f string, l string")
    rows = people.select(full_name("f", "l").alias("full"), joined_name(F.col("f"), F.col("l")).alias("joined")).collect()
    assert [r.full for r in rows] == ["Ann Lee", None, None]
    assert [r.joined for r in rows] == ["Ann Lee", " Lee", " "]


def test_paths():
    assert table_path("/data/", "orders") == "/data/orders.parquet"
    assert stream_path("/data", "orders") == "/data/orders.parque[t]"
