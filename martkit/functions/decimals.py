"""Exact decimal results where Spark's own division would round twice."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole`` rounded half up (away from zero) to ``digits`` places, as double; null when ``whole`` is null or 0.

    Whole-number division on scaled values decides the last digit, so no
    intermediate rounding can push a value over a half.
    """
    scale = 10**digits
    size = F.nullif(F.abs(whole), F.lit(0))
    steps = F.call_function("div", F.abs(part) * F.lit(2 * scale) + size, size * F.lit(2))
    return F.when((part < 0) != (whole < 0), -steps).otherwise(steps) / F.lit(float(scale))
