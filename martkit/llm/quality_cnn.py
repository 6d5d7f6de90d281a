"""Document quality by a small convolutional network over the text's bytes.

Filters of eight bytes slide over the whole text. It is read in chunks that
overlap by seven bytes, so no position of a filter is lost. Each filter's
largest response in a chunk is kept, a linear layer turns these into the
chunk's evidence, and the mean evidence of all chunks gives one probability.
Everything is numpy: the first layer is a sum of looked-up rows, one for each
pair of neighbouring bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import labelled_sample, read_documents, text_function

WIDTH = 8  # bytes a filter sees
CHUNK = 256  # bytes of a chunk
STEP = CHUNK - WIDTH + 1
PIECE = STEP * 1_024  # filter positions computed at once


@dataclass
class ByteCNN:
    """``filters[k, byte]`` are the weights for ``byte`` at place ``k`` of each filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def __post_init__(self) -> None:
        low, high = self.filters[0::2], self.filters[1::2]
        self.pairs = (low[:, :, None, :] + high[:, None, :, :]).reshape(WIDTH // 2, 1 << 16, -1)

    def evidence(self, text: str) -> np.ndarray:
        """Log-odds of each chunk of the whole text; a short text is padded with zero bytes to one filter's width."""
        data = np.frombuffer(text.encode().ljust(WIDTH, b"\0"), np.uint8).astype(np.int64)
        pairs = data[:-1] << 8 | data[1:]
        positions = len(data) - WIDTH + 1
        found = []
        for start in range(0, positions, PIECE):
            end = min(start + PIECE, positions)
            response = self.pairs[0][pairs[start:end]]
            for k in range(1, WIDTH // 2):
                response += self.pairs[k][pairs[start + 2 * k : end + 2 * k]]
            found.append(np.maximum.reduceat(response, np.arange(0, end - start, STEP)))
        pooled = np.maximum(np.concatenate(found) + self.bias, 0)
        return pooled @ self.weights + self.offset

    def probability(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.evidence(text).mean(dtype=np.float64))))


def sample_chunks(text: str, most: int) -> list[bytes]:
    """Up to ``most`` evenly spread chunks of the text."""
    data = text.encode()
    starts = np.unique(np.linspace(0, max(len(data) - CHUNK, 0), most).astype(int))
    return [data[start : start + CHUNK].ljust(CHUNK, b"\0") for start in starts]


def train(examples: list[list[bytes]], labels: list[int], n_filters: int = 16, steps: int = 1_200, batch: int = 64, seed: int = 7) -> ByteCNN:
    """Fit the network to texts labelled 0 or 1, given as sampled chunks, by stochastic gradient steps (Adam)."""
    random = np.random.default_rng(seed)
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    values = {
        "filters": random.normal(0, 0.15, (WIDTH, 256, n_filters)).astype(np.float32),
        "bias": np.zeros(n_filters, np.float32),
        "weights": random.normal(0, 0.3, n_filters).astype(np.float32),
        "offset": np.array([np.log(share / (1 - share))], np.float32),
    }
    if len(set(labels)) < 2:  # nothing to tell apart: the share of label 1 is the answer
        return ByteCNN(values["filters"], values["bias"], np.zeros(n_filters, np.float32), float(values["offset"][0]))
    chunks = np.frombuffer(b"".join(chunk for example in examples for chunk in example), np.uint8).reshape(-1, CHUNK)
    target = np.repeat(np.array(labels, np.float32), [len(example) for example in examples])
    sides = [np.flatnonzero(target == side) for side in (0, 1)]
    # Batches hold both labels equally; the offset is put right for their true shares afterwards.
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}
    values["offset"][:] = 0
    places = np.arange(WIDTH)
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(side, batch // 2) for side in sides])
        data, y = chunks[rows], target[rows]
        response = sum(values["filters"][k][data[:, k : k + STEP]] for k in places)
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + values["bias"]
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ values["weights"] + values["offset"]))) - y) / len(y)
        back = error[:, None] * values["weights"] * (pooled > 0)
        gradient = {"filters": np.zeros_like(values["filters"]), "bias": back.sum(0), "weights": active.T @ error + 1e-4 * values["weights"], "offset": error.sum(keepdims=True)}
        filters = np.broadcast_to(np.arange(n_filters), best.shape)
        for k in places:
            np.add.at(gradient["filters"][k], (np.take_along_axis(data, best + k, 1), filters), back)
        for name, g in gradient.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.001 * (g * g - second[name])
            rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            values[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-8)
    prior = np.log(len(sides[1]) / len(sides[0]))
    return ByteCNN(values["filters"], values["bias"], values["weights"], float(values["offset"][0] + prior))


def quality_score(docs: DataFrame, labels: DataFrame, max_examples: int = 4_000, chunks: int = 3, text: str = "text") -> Column:
    """Probability that each whole text has quality label 1.

    ``labels`` has doc_id and quality, and only the rows to learn from. At
    most ``max_examples`` labelled documents are learned from, by ``chunks``
    short chunks of each, which is all that leaves the tasks. Null and empty
    texts get the score of a chunk of zero bytes.
    """
    sample = labelled_sample(labels.select("doc_id", "quality"), max_examples)
    cut = text_function(lambda: lambda texts: [sample_chunks(t, chunks) for t in texts], "array<binary>")
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(sample, "doc_id")
    examples = labelled.select(cut(F.col("text")).alias("chunks"), "quality", F.xxhash64("text").alias("h")).collect()
    examples.sort(key=lambda row: (row.h, row.quality))
    sent = docs.sparkSession.sparkContext.broadcast(train([e.chunks for e in examples], [int(e.quality) for e in examples]))
    return text_function(lambda: lambda texts: [sent.value.probability(t) for t in texts], "double")(F.col(text))


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the part that is never learned from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score. A third of the documents is held out from learning."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = read_documents(spark, root, "labels")
    score = quality_score(docs, labels.filter(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
