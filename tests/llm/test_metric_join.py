"""The metric range join of vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm import metric_join
from tests.llm.test_duplicates import groups

SCHEMA = "vec_id long, embedding array<float>, name string, n_links string"  # the last two only clash with result names


def brute_force(rows, least):
    """vec_id -> (n_links, component_id, kept), for distinct ids."""
    width = max((len(v or []) for _, v in rows), default=0)
    units = np.zeros((len(rows), width))
    for i, (_, v) in enumerate(rows):
        if v and None not in v and np.isfinite(v).all() and any(v):
            units[i, : len(v)] = np.array(v, "f4")
            units[i] /= np.linalg.norm(units[i])
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    heads = groups(len(rows), np.argwhere(near).tolist())
    smallest = {h: min(rows[i][0] for i in range(len(rows)) if heads[i] == h) for h in set(heads)}
    return {rows[i][0]: (int(near[i].sum()), smallest[heads[i]], rows[i][0] == smallest[heads[i]]) for i in range(len(rows))}


def made_vectors(seed):
    """A crowd around one vector, looser groups whose links form chains, lone vectors and odd rows."""
    draw = np.random.default_rng(seed)
    centre = draw.normal(size=12)
    rows = [*(centre + draw.normal(size=(120, 12)) * 0.03), *draw.normal(size=(60, 12))]
    for _ in range(12):
        step = draw.normal(size=12)
        for _ in range(10):
            step = step + draw.normal(size=12) * 0.2
            rows += [step, step * 3]
    rows = [np.array(r, "f4").tolist() for r in rows]
    rows += [None, [], [0.0] * 12, [None] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [1e-30] * 12, [1e30] * 12, [1.0], [2.0]]
    ids = draw.permutation(len(rows)) * 3
    return list(zip(ids.tolist(), rows, strict=True))


@pytest.mark.parametrize("part_rows", [40, 8_192])
@pytest.mark.parametrize("least", [0.95, 0.8])
def test_links_and_components(spark, part_rows, least):
    rows = made_vectors(int(part_rows * least))
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    got = metric_join.near_vectors(table, least, part_rows=part_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows, least)
    assert len(got) == len(rows)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [2.0, 0.0]), (None, [0.0, 1.0]), (7, [0.0, -1.0])]
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    got = [(r.vec_id, r.n_links, r.component_id, r.kept) for r in metric_join.near_vectors(table).collect()]
    want = [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True), (7, 0, 7, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert metric_join.near_vectors(table.limit(0)).collect() == []


def test_every_vector_of_the_table(spark, root):
    """The registered job on the whole table, compared with all pairs."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    got = metric_join.embedding_near_duplicates(spark, root).collect()
    want = brute_force([(r.vec_id, list(r.embedding) if r.embedding is not None else None) for r in table], 0.95)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
