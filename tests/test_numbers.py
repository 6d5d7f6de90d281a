"""Number series and the prime sieve."""

from __future__ import annotations

from martkit.operators.numbers import number_series, prime_list, primes


def brute_primes(lo, hi):
    return [n for n in range(max(lo, 2), hi + 1) if all(n % d for d in range(2, int(n**0.5) + 1))]


def test_series_and_primes_two_to_thousand(spark):
    numbers = number_series(spark, 2, 1000)
    assert numbers.count() == 999
    got = sorted(r.n for r in primes(numbers).collect())
    assert got == brute_primes(2, 1000) and len(got) == 168
    text = prime_list(numbers).first().prime_numbers
    assert text.startswith("2&3&5&7&") and text.endswith("&997")


def test_primes_of_odd_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (2,), (9,), (97,), (-7,)], "n long")
    assert sorted(r.n for r in primes(df).collect()) == [2, 2, 97]
