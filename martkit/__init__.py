"""martkit: sales, staff and customer-dimension analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to DataFrames built from Spark's own
operators, so Catalyst plans it and it runs on a cluster as it does locally.
``martkit.plans`` holds the jobs, ``martkit.operators`` the reusable patterns
they are built from, ``martkit.sources`` the declared table schemas, readers
and snapshot writers, ``martkit.functions`` column expressions and
``martkit.streaming`` the incremental (Structured Streaming) variants.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
