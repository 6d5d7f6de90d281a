"""Near-duplicate vectors by an exact metric range join.

Angles between vectors are a metric, so "cosine at least c" means "within an
angle". Pivots taken from the data partition the vectors into cells, and the
triangle inequality works both ways:

- Vectors within half the angle of one pivot are surely linked with each
  other. Such a dense cell is linked as a whole, without comparing its
  vectors, so a group holding a large share of all rows costs next to nothing.
- A vector can only have links in a cell that its distances to the pivots
  allow. It is copied to those cells, and to no others.

A large cell is divided into parts. Parts are numbered, and a pair is compared
once: in the part of the lower number. There the resident vectors are held as
a matrix while the visiting ones stream past, so a task's memory is bounded.
A task reports how many links each vector has and a few links that connect
the same vectors, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from martkit.llm.common import read_documents, stored
from martkit.llm.components import components

SAMPLE = 4_096  # vectors that pivots are chosen from
DENSE = 8  # sampled vectors that make a pivot's surroundings dense
MARGIN = 1e-6  # radians; keeps rounding from deciding where a vector goes
BLOCK = 256  # vectors compared with a part at once


def matrix(vectors: pa.Array, kind: str, width: int) -> np.ndarray:
    """Unit vectors from binary rows; vectors of fewer than ``width`` components end in zeros."""
    full = width * np.dtype(kind).itemsize
    rows = np.frombuffer(b"".join(v.ljust(full, b"\0") for v in vectors.to_pylist()), kind).reshape(len(vectors), width).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)  # squares of tiny or huge components stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def angles(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ others.T, -1, 1))


def choose_pivots(sample: np.ndarray, reach: float, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """(dense, plain) pivots: the centres of crowded places within half the reach, and ``cells`` others."""
    near = angles(sample, sample) <= reach / 2 - MARGIN if len(sample) else np.zeros((0, 0), bool)
    free, dense = np.ones(len(sample), bool), []
    while free.any():
        crowd = (near & free).sum(axis=1) * free
        best = int(crowd.argmax())
        if crowd[best] < DENSE:
            break
        dense.append(best)
        free &= ~near[best]
    plain = sample[np.flatnonzero(free)[:cells]]
    return sample[dense], plain if len(plain) else np.zeros((1, sample.shape[1]))


class Part:
    """Resident vectors of one part of a cell, compared with each other and with visitors."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, dense: bool, least: float):
        self.rows, self.vectors, self.least = rows, vectors, least
        self.links = np.zeros(len(rows), np.int64)
        self.group = np.zeros(len(rows), np.int64) if dense else np.arange(len(rows))
        if not dense:
            for at in range(0, len(rows), BLOCK):
                one, other = np.nonzero(vectors[at : at + BLOCK] @ vectors[at:].T >= least)
                one, other = one[one < other] + at, other[one < other] + at
                self.links += np.bincount(one, minlength=len(rows)) + np.bincount(other, minlength=len(rows))
                self.connect(one, other)

    def connect(self, one: np.ndarray, other: np.ndarray) -> None:
        """Join the groups of linked residents; a group is named by its first resident."""
        while True:
            a, b = self.group[one], self.group[other]
            apart = a != b
            if not apart.any():
                return
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(self.group, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(upper := self.group[self.group], self.group):
                self.group = upper

    def visit(self, rows: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(visitor, a linked resident, number of links) of the visitors with links."""
        found = []
        for at in range(0, len(rows), BLOCK):
            visitor, resident = np.nonzero(vectors[at : at + BLOCK] @ self.vectors.T >= self.least)
            self.links += np.bincount(resident, minlength=len(self.rows))
            follows = visitor[1:] == visitor[:-1]
            self.connect(resident[:-1][follows], resident[1:][follows])
            who, first, n = np.unique(visitor, return_index=True, return_counts=True)
            found.append((rows[at + who], self.rows[resident[first]], n))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heads = self.rows[self.group]
        kept = (self.links > 0) | (heads != self.rows)
        return self.rows[kept], heads[kept], self.links[kept]


def _join(parts: DataFrame, kind: str, width: int, least: float) -> DataFrame:
    """(row, other, n) found in each part of ``parts``, whose residents come before its visitors."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, waiting, part = None, [], None

        def settle() -> Part:
            dense = waiting[0][2]
            return Part(np.concatenate([w[0] for w in waiting]), np.concatenate([w[1] for w in waiting]), dense, least)

        def batch_of(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["row", "other", "n"])

        for batch in batches:
            unit, visits = batch["unit"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero((np.diff(unit, prepend=unit[:1] - 1) != 0) | np.diff(visits, prepend=visits[:1]))
            for start, end in zip(starts, [*starts[1:], len(unit)], strict=True):
                if unit[start] != here:
                    if waiting:
                        yield batch_of((part or settle()).result())
                    here, waiting, part = unit[start], [], None
                rows = batch["row"].to_numpy()[start:end]
                vectors = matrix(batch["vector"].slice(start, end - start), kind, width)
                if not visits[start]:
                    waiting.append((rows, vectors, batch["dense"][int(start)].as_py()))
                elif waiting:
                    part = part or settle()
                    yield batch_of(part.visit(rows, vectors))
        if waiting:
            yield batch_of((part or settle()).result())

    return parts.mapInArrow(join, "row long, other long, n long")


def near_vectors(
    vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector: str = "embedding", part_rows: int = 8_192
) -> DataFrame:
    """(id, n_links, component_id, kept) per row: vectors are linked when their cosine is ``least`` (above 0) or more.

    ``component_id`` is the smallest id reachable over links, the own one
    included, and ``kept`` marks the rows that bear it. Vectors that are null,
    empty, zero, or hold a null, infinite or undefined component have no
    links. Missing components at the end of a shorter vector count as zero.
    Repeated rows are vectors of their own, linked with each other. A row
    without id belongs to its component but never names it.
    """
    spark = vectors.sparkSession
    reach = float(np.arccos(least))
    single = isinstance(vectors.schema[vector].dataType, ArrayType) and isinstance(vectors.schema[vector].dataType.elementType, FloatType)
    kind, element = ("<f4", pa.float32()) if single else ("<f8", pa.float64())

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            values = column.flatten().cast(element)
            flat = values.fill_null(float("nan")).to_numpy()
            ends = np.cumsum([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()], dtype=np.int64)
            rows = np.split(flat, ends[:-1]) if len(ends) else []
            yield pa.array([r.tobytes() if np.isfinite(r).all() and r.any() else None for r in rows], pa.binary())

    packed.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    rows = stored(
        vectors.select(F.col(id_column).alias("id"), F.arrow_udf(packed, returnType="binary")(vector).alias("vector"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    size = np.dtype(kind).itemsize
    usable = rows.filter("vector is not null")
    total, longest = usable.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    width = (longest or 0) // size
    sample = usable.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    dense, plain = choose_pivots(matrix(sample, kind, width), reach, -(-total // part_rows))
    sent = spark.sparkContext.broadcast((dense, plain))

    # The nearest plain pivot's cell, or a dense cell within half the reach.
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense, plain = sent.value
        for column in batches:
            found = matrix(column, kind, width)
            to_plain = angles(found, plain)
            cell, angle = to_plain.argmin(axis=1), to_plain.min(axis=1, initial=np.pi)
            if len(dense):
                to_dense = angles(found, dense)
                inside = to_dense.min(axis=1) <= reach / 2 - MARGIN
                cell = np.where(inside, to_dense.argmin(axis=1), cell + len(dense))
                angle = np.where(inside, to_dense.min(axis=1), angle)
            yield pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(angle, pa.float64())], ["cell", "angle"])

    place.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    placed = stored(usable.select("row", "vector", F.arrow_udf(place, returnType="cell int, angle double")("vector").alias("at")).select("row", "vector", "at.*"))
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius"), F.min("row").alias("first")).collect()
    n = np.zeros(len(dense) + len(plain), np.int64)
    radius, first = np.full(len(n), -np.pi), np.zeros(len(n), np.int64)
    for c in cells:
        n[c.cell], radius[c.cell], first[c.cell] = c.n, c.radius, c.first
    parts = -(-n // part_rows)
    begins = np.cumsum(parts) - parts
    layout = spark.sparkContext.broadcast((dense, plain, radius, parts, begins))

    # The part where a vector is resident, then every part of a lower number where it may have links.
    def visited(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        dense, plain, radius, parts, begins = layout.value
        for rows, column, homes in batches:
            found, home = matrix(column, kind, width), homes.to_numpy()
            to_plain = angles(found, plain)
            limit = np.full((len(found), len(parts)), reach + MARGIN) + radius
            nearest = to_plain.min(axis=1, initial=np.pi)[:, None]
            limit[:, len(dense) :] = np.minimum(limit[:, len(dense) :], nearest + 2 * (reach + MARGIN))
            may = np.hstack([angles(found, dense), to_plain]) <= limit if len(dense) else to_plain <= limit
            own = begins[home] + rows.to_numpy() % parts[home]
            out = []
            for k in range(len(found)):
                to = [own[k]]
                for c in np.flatnonzero(may[k, : home[k]]):
                    to.extend(range(begins[c], begins[c] + parts[c]))
                if home[k] >= len(dense):
                    to.extend(range(begins[home[k]], own[k]))
                out.append(to)
            yield pa.array(out, pa.list_(pa.int32()))

    visited.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    at = F.arrow_udf(visited, returnType="array<int>")("row", "vector", "cell")
    dealt = placed.select("row", "vector", (F.col("cell") < len(dense)).alias("dense"), F.posexplode(at).alias("nth", "unit"))
    dealt = dealt.select("unit", (F.col("nth") > 0).alias("visits"), "row", "vector", "dense").repartition(2 * max(int(parts.sum()), 1), "unit").sortWithinPartitions("unit", "visits")
    found = stored(_join(dealt, kind, width, least))

    # Everything in a dense cell is linked with everything else in it.
    whole = placed.filter(F.col("cell") < len(dense)).select(
        "row",
        F.element_at(F.lit([int(x) for x in first[: len(dense) + 1]]), F.col("cell") + 1).cast("long").alias("other"),
        (F.element_at(F.lit([int(x) for x in n[: len(dense) + 1]]), F.col("cell") + 1) - 1).cast("long").alias("n"),
    )
    found = found.unionByName(whole)
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    roots = stored(components(found.select("row", "other")))
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    named = members.join(rows.select(F.col("row").alias("node"), "id"), "node")
    names = named.groupBy("root").agg(F.min("id").alias("name"))
    of_row = members.join(names, "root").select(F.col("node").alias("row"), "name", F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("name")).otherwise(F.col("id"))
    return rows.select("row", "id").join(counts, "row", "left").join(of_row, "row", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and whether it is kept, for every vector of the table."""
    return near_vectors(read_documents(spark, root, "embeddings"))
