"""Readers for the sales tables under a root folder.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of parts).
Reads use the declared schema, so Spark never infers types and prunes columns
and pushes filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.schemas import SCHEMAS, struct


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a declared table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def verify_schema(spark: SparkSession, root: str, name: str) -> StructType:
    """Compare the stored schema with the declared one and fail on a mismatch.

    Only file footers are read.
    """
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = struct(name)
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{name}: missing or different {missing}; unexpected {extra}")
    return declared


def stream_path(root: str, name: str) -> str:
    """Glob for a table's files that works whether the table is one file or a folder of parts."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a declared table as a stream of new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


class Tables:
    """Lazy access to the declared tables under one root: ``Tables(spark, root).orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
