"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def yyyymmdd(day: Column) -> Column:
    """The day as the integer yyyyMMdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def fiscal_week(day: Column) -> Column:
    """Sunday-based week of the year in which week 1 holds 1 January."""
    jan1 = F.trunc(day, "year")
    return ((F.dayofyear(day) + F.dayofweek(jan1) - 2) / 7).cast("int") + 1


def day_suffix(day: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    d = F.dayofmonth(day)
    suffix = (
        F.when((d % 100).between(11, 13), "th")
        .when(d % 10 == 1, "st")
        .when(d % 10 == 2, "nd")
        .when(d % 10 == 3, "rd")
        .otherwise("th")
    )
    return F.concat(d.cast("string"), suffix)
