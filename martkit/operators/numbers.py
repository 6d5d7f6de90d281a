"""Number series and primes.

A number is prime when it exceeds 1 and no d in 2..floor(sqrt(n)) divides
it. The test is a higher-order ``exists`` over ``sequence(2, sqrt(n))`` on
each row, so it runs where the numbers are, inside code generation, with no
join and no pairing of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def number_series(spark: SparkSession, lo: int = 2, hi: int = 1000, col: str = "n") -> DataFrame:
    """Consecutive integers lo..hi, both ends included."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", col)


def is_prime(n: Column) -> Column:
    root = F.floor(F.sqrt(n)).cast("long")
    has_divisor = F.exists(F.sequence(F.lit(2).cast("long"), root), lambda d: n % d == 0)
    return (n > 1) & F.when(root >= 2, ~has_divisor).otherwise(F.lit(True))


def primes(numbers: DataFrame, col: str = "n") -> DataFrame:
    """Rows of ``numbers`` whose value is a prime."""
    return numbers.filter(is_prime(F.col(col).cast("long")))


def prime_list(numbers: DataFrame, col: str = "n", sep: str = "&") -> DataFrame:
    """The primes among ``numbers`` as one ``sep``-joined text in ascending order.

    The text is a single row by nature, so its size is bounded by the number
    range; the ``primes`` table is the output that scales.
    """
    return primes(numbers, col).agg(F.array_join(F.sort_array(F.collect_list(col)), sep).alias("prime_numbers"))
