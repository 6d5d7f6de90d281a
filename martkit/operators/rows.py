"""Row identity: exact repeats, unique keys and order lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

LINES_PER_PARTITION = 250_000  # on average; a task holds them in some 100 MB


def unique_lines(lines: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once.

    Rows that share a line_id are copies, so keeping one row per line_id
    removes the repeats.
    """
    return lines.dropDuplicates(["line_id"])


def lines_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines, copies included, of the given orders only.

    Applied before lines are shuffled for other work: a small set of orders is
    sent to the lines, and only what it keeps moves on.
    """
    return lines.join(orders.select("order_id"), "order_id", "left_semi")


def unique_lines_by_order(lines: DataFrame) -> DataFrame:
    """Unique order lines, hash-partitioned by order_id.

    Copies of a line belong to one order, so a single shuffle on order_id
    both removes repeats and serves a following aggregate or join keyed by
    order_id without a second exchange of the largest table.

    The number of partitions is given, as adaptive execution would merge them
    by their compressed size. Lines take many times that in memory, where each
    task holds all lines of its partition to find the repeats. More lines
    therefore get more partitions; counting them reads no column of a stored table.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(partitions, math.ceil(lines.count() / LINES_PER_PARTITION))
    return lines.repartition(partitions, "order_id").dropDuplicates(["order_id", "line_id"])
