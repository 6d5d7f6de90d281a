"""Customer dimension loads (types 0, 1, 2, 3, 4 and 6) and salesperson territory history.

Every load judges the stage first (rows with null or conflicting keys are
stored apart), derives all its outputs from the same inputs and ``as_of``, and
writes new files, never over its input.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import scd
from martkit.operators.sequence import previous_in_order
from martkit.session import fresh_path, output_dir
from martkit.sources.schemas import struct
from martkit.sources.sinks import write_partitions, write_snapshot
from martkit.sources.tables import Tables
from martkit.sources.versions import data_files, open_version, save_version, write_files

KEY = "customer_id"
TRACKED = ["name", "address", "phone_number"]
DEFAULT_AS_OF = "2026-01-05 00:00:00"
DAY_MICROS = 86_400_000_000


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def judged_stage(stage: DataFrame) -> DataFrame:
    """Customer stage rows with a verdict; see ``scd.judge_stage``."""
    return scd.judge_stage(stage, KEY, "extracted_at", TRACKED)


def accepted_rows(stage: DataFrame) -> DataFrame:
    """One stage row per customer. ``stage`` may have been judged before."""
    judged = stage if "verdict" in stage.columns else judged_stage(stage)
    return judged.filter("verdict = 'accepted'").select(KEY, *TRACKED)


def current_rows(dim: DataFrame, columns: list[str]) -> DataFrame:
    return dim.filter(F.col("is_current")).select(KEY, *columns)


def customer_dim_scd0(dim: DataFrame, stage: DataFrame) -> DataFrame:
    return scd.scd0(current_rows(dim, TRACKED), accepted_rows(stage), KEY)


def customer_dim_scd1(dim: DataFrame, stage: DataFrame) -> DataFrame:
    return scd.scd1(current_rows(dim, TRACKED), accepted_rows(stage), KEY, TRACKED)


SCD2_COLUMNS = [KEY, *TRACKED, "effective_date", "expiry_date", "is_current"]
SCD6_COLUMNS = [KEY, *TRACKED, "previous_address", "effective_date", "expiry_date", "is_current"]
CARRY = ("address", "previous_address")


def loaded_versions(dim: DataFrame, stage: DataFrame, as_of: str | dt.datetime, type6: bool) -> DataFrame:
    """The rows that a type 2 or 6 load writes: current ones and those it expires."""
    columns = SCD6_COLUMNS if type6 else SCD2_COLUMNS
    current = current_rows(dim, columns[1:])
    return scd.scd2(current, accepted_rows(stage), KEY, TRACKED, _ts(as_of), CARRY if type6 else None).select(*columns)


def customer_dim_scd2(dim: DataFrame, stage: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return dim.filter("NOT is_current").select(*SCD2_COLUMNS).unionByName(loaded_versions(dim, stage, as_of, False))


def customer_dim_scd3(dim: DataFrame, stage: DataFrame) -> DataFrame:
    current = current_rows(dim, [*TRACKED, "previous_address"])
    return scd.scd3(current, accepted_rows(stage), KEY, "address", "previous_address", ["name"])


def customer_dim_scd4(dim: DataFrame, stage: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    return scd.scd4(current_rows(dim, TRACKED), accepted_rows(stage), KEY, TRACKED, _ts(as_of))


def scd4_targets(new_dim: DataFrame, history: DataFrame) -> DataFrame:
    """Both outputs of a type 4 load in one frame, tagged by target."""
    return new_dim.select(F.lit("dim").alias("target"), KEY, *TRACKED, F.lit(None).cast("timestamp_ntz").alias("snapshot_date")).unionByName(
        history.select(F.lit("history").alias("target"), KEY, *TRACKED, "snapshot_date")
    )


def customer_dim_scd6(dim: DataFrame, stage: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return dim.filter("NOT is_current").select(*SCD6_COLUMNS).unionByName(loaded_versions(dim, stage, as_of, True))


_STAGE_SQL = """
WITH s0 AS (SELECT DISTINCT customer_id, name, address, phone_number, extracted_at FROM customer_stage WHERE customer_id IS NOT NULL),
s1 AS (SELECT * FROM s0 WHERE extracted_at = (SELECT max(extracted_at) FROM s0 x WHERE x.customer_id = s0.customer_id)),
st AS (SELECT customer_id, name, address, phone_number FROM s1
       WHERE customer_id IN (SELECT customer_id FROM s1 GROUP BY customer_id HAVING count(*) = 1)),
cur AS (SELECT * FROM customer_dim WHERE is_current)
"""

_CHANGED_SQL = """(cur.name IS DISTINCT FROM st.name OR cur.address IS DISTINCT FROM st.address
                   OR cur.phone_number IS DISTINCT FROM st.phone_number)"""

CUSTOMER_DIM_SCD0_SQL = _STAGE_SQL + """
SELECT customer_id, name, address, phone_number FROM cur
UNION ALL
SELECT customer_id, name, address, phone_number FROM st WHERE customer_id NOT IN (SELECT customer_id FROM cur)
"""

CUSTOMER_DIM_SCD1_SQL = _STAGE_SQL + f"""
SELECT coalesce(cur.customer_id, st.customer_id) AS customer_id,
       CASE WHEN st.customer_id IS NOT NULL THEN st.name ELSE cur.name END AS name,
       CASE WHEN st.customer_id IS NOT NULL THEN st.address ELSE cur.address END AS address,
       CASE WHEN st.customer_id IS NOT NULL THEN st.phone_number ELSE cur.phone_number END AS phone_number
FROM cur FULL JOIN st ON st.customer_id = cur.customer_id
"""

CUSTOMER_DIM_SCD2_SQL = _STAGE_SQL + f"""
, chg AS (SELECT st.* FROM st JOIN cur USING (customer_id) WHERE {_CHANGED_SQL}),
new AS (SELECT * FROM st WHERE customer_id NOT IN (SELECT customer_id FROM cur))
SELECT customer_id, name, address, phone_number, effective_date,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM chg) THEN TIMESTAMP '2026-01-05 00:00:00' ELSE expiry_date END,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM chg) THEN false ELSE is_current END
FROM customer_dim
UNION ALL
SELECT customer_id, name, address, phone_number, TIMESTAMP '2026-01-05 00:00:00', NULL, true FROM (SELECT * FROM chg UNION ALL SELECT * FROM new)
"""

CUSTOMER_DIM_SCD3_SQL = _STAGE_SQL + """
SELECT cur.customer_id, cur.name,
       CASE WHEN st.customer_id IS NOT NULL AND cur.address IS DISTINCT FROM st.address THEN st.address ELSE cur.address END AS address,
       cur.phone_number,
       CASE WHEN st.customer_id IS NOT NULL AND cur.address IS DISTINCT FROM st.address THEN cur.address ELSE cur.previous_address END AS previous_address
FROM cur LEFT JOIN st USING (customer_id)
UNION ALL
SELECT customer_id, name, address, NULL, NULL FROM st WHERE customer_id NOT IN (SELECT customer_id FROM cur)
"""

CUSTOMER_DIM_SCD4_SQL = _STAGE_SQL + f"""
SELECT 'dim' AS target, coalesce(st.customer_id, cur.customer_id) AS customer_id,
       CASE WHEN st.customer_id IS NOT NULL THEN st.name ELSE cur.name END AS name,
       CASE WHEN st.customer_id IS NOT NULL THEN st.address ELSE cur.address END AS address,
       CASE WHEN st.customer_id IS NOT NULL THEN st.phone_number ELSE cur.phone_number END AS phone_number,
       CAST(NULL AS TIMESTAMP) AS snapshot_date
FROM cur FULL JOIN st ON st.customer_id = cur.customer_id
UNION ALL
SELECT 'history', cur.customer_id, cur.name, cur.address, cur.phone_number, TIMESTAMP '2026-01-05 00:00:00'
FROM cur JOIN st USING (customer_id) WHERE {_CHANGED_SQL}
"""

CUSTOMER_DIM_SCD6_SQL = _STAGE_SQL + f"""
, chg AS (SELECT st.*, cur.address AS prev FROM st JOIN cur USING (customer_id) WHERE {_CHANGED_SQL}),
new AS (SELECT *, CAST(NULL AS VARCHAR) AS prev FROM st WHERE customer_id NOT IN (SELECT customer_id FROM cur))
SELECT customer_id, name, address, phone_number, previous_address, effective_date,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM chg) THEN TIMESTAMP '2026-01-05 00:00:00' ELSE expiry_date END,
       CASE WHEN is_current AND customer_id IN (SELECT customer_id FROM chg) THEN false ELSE is_current END
FROM customer_dim
UNION ALL
SELECT customer_id, name, address, phone_number, prev, TIMESTAMP '2026-01-05 00:00:00', NULL, true
FROM (SELECT * FROM chg UNION ALL SELECT * FROM new)
"""


def territory_assignments(staff: DataFrame, requests: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Assignment history after applying territory requests in seq order.

    After any request the salesperson's territory is the requested one, so a
    request changes something exactly when it differs from the previous
    territory of that salesperson: the previous request's, or the starting
    assignment for the first. Only changes become rows; the last change per
    salesperson (or the starting row when there is none) is the valid one.
    """
    start = staff.filter(F.col("is_salesperson") & F.col("territory_id").isNotNull()).select(
        F.col("business_entity_id").alias("salesperson_id"), "territory_id", F.lit(None).cast("bigint").alias("valid_from_seq")
    )
    reqs = requests.filter(F.col("territory_id").isNotNull()).select("salesperson_id", "territory_id", "seq")
    with_prev = previous_in_order(reqs, "salesperson_id", "seq", "territory_id", "_prev", bucket_width)
    with_prev = with_prev.join(start.select("salesperson_id", F.col("territory_id").alias("_start")), "salesperson_id", "left")
    before = F.coalesce(F.col("_prev"), F.col("_start"))
    changes = with_prev.filter(~before.eqNullSafe(F.col("territory_id"))).select(
        "salesperson_id", "territory_id", F.col("seq").alias("valid_from_seq")
    )
    last = changes.groupBy("salesperson_id").agg(F.max("valid_from_seq").alias("_last"))
    marked_changes = changes.join(last, "salesperson_id").withColumn(
        "is_valid", F.col("valid_from_seq") == F.col("_last")
    )
    marked_start = start.join(last, "salesperson_id", "left").withColumn("is_valid", F.col("_last").isNull())
    cols = ["salesperson_id", "territory_id", "is_valid", "valid_from_seq"]
    return marked_changes.select(*cols).unionByName(marked_start.select(*cols))


TERRITORY_ASSIGNMENT_REQUESTS_SQL = """
WITH st AS (SELECT business_entity_id AS salesperson_id, territory_id FROM staff WHERE is_salesperson AND territory_id IS NOT NULL),
r AS (SELECT salesperson_id, territory_id, seq,
             lag(territory_id) OVER (PARTITION BY salesperson_id ORDER BY seq) AS prev
      FROM territory_requests WHERE territory_id IS NOT NULL),
ch AS (SELECT r.salesperson_id, r.territory_id, r.seq FROM r LEFT JOIN st USING (salesperson_id)
       WHERE coalesce(r.prev, st.territory_id) IS DISTINCT FROM r.territory_id),
last AS (SELECT salesperson_id, max(seq) AS seq FROM ch GROUP BY 1)
SELECT ch.salesperson_id, ch.territory_id, ch.seq = last.seq AS is_valid, ch.seq AS valid_from_seq
FROM ch JOIN last USING (salesperson_id)
UNION ALL
SELECT st.salesperson_id, st.territory_id, last.salesperson_id IS NULL, CAST(NULL AS BIGINT)
FROM st LEFT JOIN last USING (salesperson_id)
"""


# --- runners: validate, write new snapshots, return them -------------------------


def write_judged_stage(stage: DataFrame, path: str) -> DataFrame:
    """Judge the stage once and store it by verdict: what the load takes, and what it sets aside."""
    return write_snapshot(judged_stage(stage), path, ["verdict"])


def _write_load(spark: SparkSession, root: str, name: str, load: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    t = Tables(spark, root)
    base = fresh_path(output_dir(spark), name)
    stage = write_judged_stage(t.customer_stage, base + "/stage")
    return write_snapshot(load(t.customer_dim, stage), base + "/dim")


def run_customer_dim_scd0(spark: SparkSession, root: str) -> DataFrame:
    return _write_load(spark, root, "customer_dim_scd0", customer_dim_scd0)


def run_customer_dim_scd1(spark: SparkSession, root: str) -> DataFrame:
    return _write_load(spark, root, "customer_dim_scd1", customer_dim_scd1)


def run_customer_dim_scd3(spark: SparkSession, root: str) -> DataFrame:
    return _write_load(spark, root, "customer_dim_scd3", customer_dim_scd3)


def run_customer_dim_scd4(spark: SparkSession, root: str) -> DataFrame:
    written = _write_load(spark, root, "customer_dim_scd4", lambda dim, stage: scd4_targets(*customer_dim_scd4(dim, stage)))
    # One partition per load time: repeating a load replaces its rows instead of adding them again.
    load = F.date_format("snapshot_date", "yyyyMMddHHmmss").alias("load")
    write_partitions(
        written.filter(F.col("target") == "history").select(KEY, *TRACKED, "snapshot_date", load),
        output_dir(spark) + "/customer_history", ["load"],
    )
    return written


class VersionedDimension(NamedTuple):
    """A type 2 or 6 dimension whose current and expired rows lie in files of their own.

    A load reads and writes current rows and adds the rows it expires. Files
    of earlier history are listed again as they are, however long it is.
    """

    current: DataFrame
    expired: DataFrame

    @classmethod
    def of_table(cls, dim: DataFrame) -> VersionedDimension:
        """A dimension stored in one piece: both kinds of rows are read from all of its files."""
        return cls(dim, dim)

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> VersionedDimension:
        return cls(*(open_version(spark, struct("customer_dim"), f"{path}/{part}") for part in ("current", "expired")))

    def rows(self) -> DataFrame:
        return self.expired.filter("NOT is_current").unionByName(self.current.filter("is_current"))

    def load(self, stage: DataFrame, path: str, as_of: str | dt.datetime = DEFAULT_AS_OF, type6: bool = False) -> VersionedDimension:
        """Load ``stage`` and store the new version at ``path``."""
        spark, schema = stage.sparkSession, self.current.schema
        part = F.when(F.col("is_current"), "current").otherwise("expired").alias("part")
        files = write_files(loaded_versions(self.current, stage, as_of, type6).select("*", part), f"{path}/data", ["part"])
        new = {name: [f for f in files if f"/part={name}/" in f] for name in ("current", "expired")}
        expired = save_version(spark, schema, data_files(self.expired) + new["expired"], f"{path}/expired")
        return VersionedDimension(save_version(spark, schema, new["current"], f"{path}/current"), expired)


def _write_versions(spark: SparkSession, root: str, name: str, type6: bool) -> DataFrame:
    t = Tables(spark, root)
    base = fresh_path(output_dir(spark), name)
    stage = write_judged_stage(t.customer_stage, base + "/stage")
    return VersionedDimension.of_table(t.customer_dim).load(stage, base + "/dim", type6=type6).rows()


def run_customer_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    return _write_versions(spark, root, "customer_dim_scd2", False).select(*SCD2_COLUMNS)


def run_customer_dim_scd6(spark: SparkSession, root: str) -> DataFrame:
    return _write_versions(spark, root, "customer_dim_scd6", True).select(*SCD6_COLUMNS)


def run_territory_assignment_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    history = territory_assignments(t.staff, t.territory_requests)
    return write_snapshot(history, fresh_path(output_dir(spark), "territory_assignments"))


def customer_dim_from_extracts(dim: DataFrame, stage: DataFrame) -> DataFrame:
    """Type 2 dimension after applying every stage row per key in extracted_at order.

    Null keys and exact repeats are dropped, and rows of one key that differ
    at the same extracted_at are skipped. A row starts a new version when it
    differs from the key's version before it (the previous applied row, or
    the dimension's current row for the first); the new version runs from
    its extracted_at to the next change. The previous row per key comes from
    a bucketed window (``previous_in_order``), so a key with very many
    extracts is not one task.
    """
    rows = stage.filter(F.col(KEY).isNotNull()).select(KEY, *TRACKED, "extracted_at").distinct()
    clashes = rows.groupBy(KEY, "extracted_at").agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    rows = rows.join(clashes.select(KEY, "extracted_at"), [KEY, "extracted_at"], "left_anti")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)")
    rows = rows.withColumn("_values", F.struct(*TRACKED)).withColumn("_t", micros)
    with_prev = previous_in_order(rows, KEY, "_t", "_values", "_prev", DAY_MICROS)
    current = dim.filter(F.col("is_current")).select(KEY, F.struct(*TRACKED).alias("_cur"))
    before = F.coalesce(F.col("_prev"), F.col("_cur"))
    changes = with_prev.join(current, KEY, "left").filter(~F.col("_values").eqNullSafe(before))
    changes = changes.select(KEY, *TRACKED, "extracted_at", (-F.col("_t")).alias("_neg_t"))
    with_next = previous_in_order(
        changes.withColumn("_ts", F.col("extracted_at")), KEY, "_neg_t", "_ts", "_next", DAY_MICROS
    )
    versions = with_next.select(
        KEY, *TRACKED, F.col("extracted_at").alias("effective_date"), F.col("_next").alias("expiry_date"),
        F.col("_next").isNull().alias("is_current"),
    )
    first_change = changes.groupBy(KEY).agg(F.min("extracted_at").alias("_first"))
    old = dim.select(*SCD2_COLUMNS).join(first_change, KEY, "left")
    closes = F.col("is_current") & F.col("_first").isNotNull()
    old = old.select(
        KEY, *TRACKED, "effective_date",
        F.when(closes, F.col("_first")).otherwise(F.col("expiry_date")).alias("expiry_date"),
        F.when(closes, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return old.unionByName(versions)


CUSTOMER_DIM_STREAM_SCD2_SQL = """
WITH r0 AS (SELECT DISTINCT customer_id, name, address, phone_number, extracted_at FROM customer_stage WHERE customer_id IS NOT NULL),
r AS (SELECT * FROM r0 WHERE (customer_id, extracted_at) IN
        (SELECT (customer_id, extracted_at) FROM r0 GROUP BY 1 HAVING count(*) = 1)),
cur AS (SELECT customer_id, name, address, phone_number FROM customer_dim WHERE is_current),
lagged AS (SELECT r.*, lag(name) OVER w AS pn, lag(address) OVER w AS pa, lag(phone_number) OVER w AS pp,
                  row_number() OVER w AS rn
           FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)),
ch AS (SELECT l.customer_id, l.name, l.address, l.phone_number, l.extracted_at
       FROM lagged l LEFT JOIN cur c USING (customer_id)
       WHERE (l.rn = 1 AND (c.customer_id IS NULL OR l.name IS DISTINCT FROM c.name OR l.address IS DISTINCT FROM c.address
                            OR l.phone_number IS DISTINCT FROM c.phone_number))
          OR (l.rn > 1 AND (l.name IS DISTINCT FROM l.pn OR l.address IS DISTINCT FROM l.pa OR l.phone_number IS DISTINCT FROM l.pp))),
v AS (SELECT *, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS nxt FROM ch),
fc AS (SELECT customer_id, min(extracted_at) AS f FROM ch GROUP BY 1)
SELECT d.customer_id, d.name, d.address, d.phone_number, d.effective_date,
       CASE WHEN d.is_current AND fc.f IS NOT NULL THEN fc.f ELSE d.expiry_date END AS expiry_date,
       CASE WHEN d.is_current AND fc.f IS NOT NULL THEN false ELSE d.is_current END AS is_current
FROM customer_dim d LEFT JOIN fc USING (customer_id)
UNION ALL
SELECT customer_id, name, address, phone_number, extracted_at, nxt, nxt IS NULL FROM v
"""
