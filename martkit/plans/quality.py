"""Data quality: declared-key checks and the validated load of the raw tables.

Both work by aggregation: rows are first combined per exact row (so copies
collapse map-side), then per key, so a key shared by a huge number of rows
never reaches one task as a list.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.rows import unique_lines_by_order
from martkit.session import checkpoint_dir, fresh_path, output_dir
from martkit.sources.schemas import KEYS, SCHEMAS
from martkit.sources.sinks import write_snapshot
from martkit.sources.tables import Tables, read_table, verify_schema


def key_report(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """(table_name, key_value, row_count, distinct_rows) for null or repeated key values.

    Rows are first counted per key, which shuffles only the key column. Whole
    rows are compared only for the keys that are null or repeated, reached by
    a null-safe semi join, so the wide shuffle is as small as the repeats.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("row_count"))
    suspects = counts.filter(F.col("key_value").isNull() | (F.col("row_count") >= 2))
    rows = df.join(suspects.select("key_value"), df[key].eqNullSafe(suspects["key_value"]), "left_semi")
    versions = rows.distinct().groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("distinct_rows"))
    return suspects.join(versions, suspects["key_value"].eqNullSafe(versions["key_value"])).select(
        F.lit(table_name).alias("table_name"), suspects["key_value"].cast("bigint").alias("key_value"), "row_count", "distinct_rows"
    )


# Column that refers -> table whose first column it must name.
REFERENCES = {
    "order_lines.order_id": "order_headers",
    "order_lines.product_id": "products",
    "order_headers.customer_id": "customer_accounts",
    "order_headers.bill_to_address_id": "addresses",
    "order_headers.ship_to_address_id": "addresses",
    "order_headers.salesperson_id": "staff",
    "customer_accounts.referred_by": "customer_accounts",
    "customer_accounts.person_id": "persons",
    "customer_accounts.store_id": "companies",
    "companies.salesperson_id": "staff",
    "staff.mentor_id": "staff",
    "staff.business_entity_id": "persons",
    "products.vendor_ids": "companies",
}


def _reference(reference: str, target: str) -> Callable[[Column], Column]:
    """Function that turns an id into (reference, target, missing_id)."""
    return lambda i: F.struct(F.lit(reference).alias("reference"), F.lit(target).alias("target"), i.cast("long").alias("missing_id"))


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(reference, missing_id, row_count) for every id that a table refers to and that doesn't exist.

    Ids are counted per reference first, so an id named by very many rows
    meets the tables as one row. Copies of an order line count once.
    """
    named = []
    for table in dict.fromkeys(reference.partition(".")[0] for reference in REFERENCES):
        df = unique_lines_by_order(tables[table]) if table == "order_lines" else tables[table]
        ids = []
        for reference, target in REFERENCES.items():
            if reference.startswith(f"{table}."):
                column = F.col(reference.partition(".")[2])
                several = F.array_distinct(column) if reference.endswith("_ids") else F.array(column)
                ids.append(F.transform(several, _reference(reference, target)))
        named.append(df.select(F.explode(F.flatten(F.array(*ids))).alias("r")).select("r.*"))
    counts = reduce(DataFrame.unionByName, named).filter("missing_id is not null").groupBy("reference", "target", "missing_id").agg(F.count("*").alias("row_count"))
    known = [tables[t].select(F.lit(t).alias("target"), F.col(tables[t].columns[0]).cast("long").alias("missing_id")) for t in dict.fromkeys(REFERENCES.values())]
    return counts.join(reduce(DataFrame.unionByName, known), ["target", "missing_id"], "left_anti").select("reference", "missing_id", "row_count")


_REFERRING_SQL = {"order_lines": "(SELECT DISTINCT line_id, order_id, product_id FROM order_lines)"}
BROKEN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{reference}' AS reference, id AS missing_id, count(*) AS row_count
    FROM (SELECT {f"unnest(list_distinct({column}))" if column.endswith("_ids") else column} AS id FROM {_REFERRING_SQL.get(table, table)})
    WHERE id IS NOT NULL AND id NOT IN (SELECT {"business_entity_id" if target in ("staff", "persons", "companies") else
        {"order_headers": "order_id", "products": "product_id", "customer_accounts": "customer_id", "addresses": "address_id"}[target]} FROM {target})
    GROUP BY id"""
    for reference, target in REFERENCES.items()
    for table, column in [reference.split(".")]
)


def run_broken_references(spark: SparkSession, root: str) -> DataFrame:
    names = {reference.partition(".")[0] for reference in REFERENCES} | set(REFERENCES.values())
    return broken_references({name: read_table(spark, root, name) for name in names})


CHECKED_KEYS = [("customer_stage", "customer_id"), ("order_lines", "line_id"), ("order_requests", "seq")]


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, key in CHECKED_KEYS:
        report = key_report(tables[name], key, name)
        out = report if out is None else out.unionByName(report)
    return out


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {name} x WHERE x.{key} IS NOT DISTINCT FROM t.{key})) AS distinct_rows
       FROM {name} t GROUP BY {key} HAVING {key} IS NULL OR count(*) >= 2"""
    for name, key in CHECKED_KEYS
)


LOADED_TABLES = [name for name in SCHEMAS if name != "order_batch"]  # a batch is applied, not loaded


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each different row once, with the number of its ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def shared_keys(per_row: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys without nulls that several distinct rows have."""
    return per_row.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("_versions")).filter("_versions > 1").select(*keys)


def classify_rows(per_row: DataFrame, shared: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct rows with ``reason`` (null for clean rows).

    A row is quarantined for a null key part, or when other distinct rows
    share its key.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    keyed = per_row.filter(~null_key)
    conflicting = keyed.join(shared, list(keys), "left_semi").withColumn("reason", F.lit("conflicting_key"))
    clean = keyed.join(shared, list(keys), "left_anti").withColumn("reason", F.lit(None).cast("string"))
    nulls = per_row.filter(null_key).withColumn("reason", F.lit("null_key"))
    return clean.unionByName(conflicting).unionByName(nulls)


def load_summary(table_name: str, classified: DataFrame) -> DataFrame:
    return classified.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("bigint").alias("rows_written"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).cast("bigint").alias("rows_quarantined"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_dropped"),
    )


def load_sales_tables(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load every raw table with its declared schema into clean tables under ``target``.

    Fails on a schema mismatch. Exact repeats keep one copy; rows with a null
    or conflicting key go to ``target/quarantine`` with the table name, the
    reason and the row as JSON. Writes overwrite, so a rerun replaces the
    previous output. Each table's distinct rows and shared keys are kept as
    Parquet under the checkpoint folder, so the clean write, the quarantine write
    and the counts read the same rows. As shared keys are usually few and their
    size is known by then, whole rows are shuffled only once.
    """
    base = checkpoint_dir(spark)
    summaries = []
    for i, name in enumerate(LOADED_TABLES):
        verify_schema(spark, root, name)
        df = read_table(spark, root, name)
        kept = fresh_path(base, f"load/{name}")
        per_row = write_snapshot(distinct_rows(df), f"{kept}/rows")
        shared = write_snapshot(shared_keys(per_row, KEYS[name]), f"{kept}/shared_keys")
        classified = classify_rows(per_row, shared, KEYS[name])
        classified.filter(F.col("reason").isNull()).select(*df.columns).write.mode("overwrite").parquet(
            f"{target}/clean/{name}"
        )
        classified.filter(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason", F.to_json(F.struct(*df.columns)).alias("row"), "_copies"
        ).write.mode("overwrite" if i == 0 else "append").parquet(f"{target}/quarantine")
        summaries.append(load_summary(name, classified))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


LOAD_SALES_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
         (SELECT count(*) FROM {name}) AS rows_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d
            WHERE {' AND '.join(f'{k} IS NOT NULL' for k in KEYS[name])}
              AND ({', '.join(KEYS[name])}) IN (SELECT ({', '.join(KEYS[name])}) FROM (SELECT DISTINCT * FROM {name}) e
                                  GROUP BY {', '.join(KEYS[name])} HAVING count(*) = 1)) AS rows_written,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) -
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d
            WHERE {' AND '.join(f'{k} IS NOT NULL' for k in KEYS[name])}
              AND ({', '.join(KEYS[name])}) IN (SELECT ({', '.join(KEYS[name])}) FROM (SELECT DISTINCT * FROM {name}) e
                                  GROUP BY {', '.join(KEYS[name])} HAVING count(*) = 1)) AS rows_quarantined,
         (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicates_dropped"""
    for name in LOADED_TABLES
)


def run_key_violations(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return key_violations({name: getattr(t, name) for name, _ in CHECKED_KEYS})


def run_load_sales_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_sales_tables(spark, root, output_dir(spark) + "/load_sales_tables")
