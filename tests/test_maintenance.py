"""Order maintenance batches against DuckDB statements and sequential models."""

from __future__ import annotations

import random

import pytest

from martkit.operators.admission import admit_in_order


def sequential_with_shifts(rows, starts):
    """rows: (key, order, qty, eligible, shift); shifts apply to ineligible rows."""
    avail = dict(starts)
    out = {}
    for key, order, qty, eligible, shift in sorted(rows, key=lambda r: (r[0], r[1])):
        ok = None
        if eligible:
            ok = qty <= avail[key]
            if ok:
                avail[key] -= qty
        else:
            avail[key] += shift
        out[(key, order)] = (ok, avail[key])
    return out


@pytest.mark.parametrize("width", range(1, 8))
def test_chunked_admission_equals_sequential_fold(spark, width):
    """Thirty random streams of three keys each, side by side; half of them also move the stock unconditionally."""
    rnd = random.Random(width)
    rows, starts = [], {}
    for case in range(30):
        starts.update({3 * case + k: rnd.randint(-3, 30) for k in range(3)})
        for order in range(60):
            key = 3 * case + rnd.choice([0, 0, 0, 1, 2])  # the first key is hot
            eligible = rnd.random() > 0.3
            rows.append((key, order, rnd.randint(1, 9), eligible, 0 if eligible or case % 2 else rnd.randint(-6, 6)))
    df = spark.createDataFrame(
        [(*row, starts[row[0]]) for row in rows], "k long, o long, q int, e boolean, sh int, s int"
    )
    decided = admit_in_order(df, "k", "o", "q", "e", "s", chunk_width=width, shift="sh").collect()
    assert len(decided) == len(rows)
    assert {(r.k, r.o): (r.accepted, r.available_after) for r in decided} == sequential_with_shifts(rows, starts)


def test_admission_example(spark):
    # stock 20, reorder point 10: requests 6, 6, 4 -> ok, rejected, ok, stock ends at 10
    df = spark.createDataFrame([(1, 1, 6, True, 10), (1, 2, 6, True, 10), (1, 3, 4, True, 10)], "k long, o long, q int, e boolean, s int")
    got = sorted((r.o, r.accepted, r.available_after + 10) for r in admit_in_order(df, "k", "o", "q", "e", "s").collect())
    assert got == [(1, True, 14), (2, False, 14), (3, True, 10)]
