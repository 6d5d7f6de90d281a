"""Gaps and islands over days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_islands(days: DataFrame, key: str, day: str) -> DataFrame:
    """Runs of consecutive days per key from distinct (key, day) rows.

    Consecutive days keep a constant ``day - row_number``, which labels each
    run. The window holds one key's distinct days, which the calendar bounds
    (at most 366 per year of data), however many rows the key has.
    Returns (key, start_date, end_date, days) with end_date the day after the
    run's last day.
    """
    w = Window.partitionBy(key).orderBy(day)
    labelled = days.select(key, day).distinct().withColumn(
        "_run", F.date_sub(F.col(day), F.row_number().over(w))
    )
    return labelled.groupBy(key, "_run").agg(
        F.min(day).alias("start_date"), F.date_add(F.max(day), 1).alias("end_date"), F.count("*").cast("int").alias("days")
    ).drop("_run")
