"""Declared schemas, table readers and snapshot writers."""

from martkit.sources.schemas import KEYS, SCHEMAS
from martkit.sources.tables import read_table, read_stream, verify_schema
from martkit.sources.sinks import write_snapshot, write_partitions

__all__ = ["KEYS", "SCHEMAS", "read_table", "read_stream", "verify_schema", "write_snapshot", "write_partitions"]
