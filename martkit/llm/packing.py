"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing depends on lengths only, so it is decided on the histogram of
lengths, which has at most ``capacity`` rows however large the corpus is:

1. Large-item matching. At most two pieces above a third of the capacity fit
   one sequence. From the longest down, each is paired with the longest large
   piece that still fits, which gives the most pairs possible.
2. Best fit. Shorter pieces, again from the longest down, go to the sequence
   with the smallest gap that holds them, and to a new one when none does.

Equal sequences are handled as one range of sequence numbers. The plan is
sent to the tasks, and each piece takes the place of its rank among the
pieces of its length, which is counted in parallel.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.common import kept_in_worker, read_documents, stored, text_function, tokenizer_file
from martkit.llm.token_ids import StretchIds

SEPARATOR = 0  # token id that ends a document
# Begins with the mark itself, which is found much faster than a letter before it.
MARK = re.compile(r"[.,](?<=[a-z\u00df-\u00f6\u00f8-\u00ff].)(?=[ \n]|$)")


def split_words(text: str) -> list[str]:
    """Stretches that the tokenizer encodes independently: it drops white space, lower-cases, and parts letters from marks.

    Spelling that can't matter is evened out, so that fewer different words need encoding.
    """
    if "<|" not in text and "\u03a3" not in text:  # added tokens are matched as written; sigma's lower case depends on its place
        text = text.lower()
    return MARK.sub(r" \g<0>", text).replace("\n", " ").split(" ")


def plan_places(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Places for ``counts[length]`` pieces of each length (1 to ``capacity``).

    Per length, ranges of ranks in order: (first rank, first sequence, pieces of
    this range per sequence, offset of the first one in its sequence).
    """
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranked: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> (first sequence, sequences)
    sequences = 0

    def put(length: int, first: int, bins: int, each: int, offset: int) -> None:
        places[length].append((ranked[length], first, each, offset))
        ranked[length] += bins * each

    left = {length: n for length, n in counts.items() if 3 * length > capacity and n > 0}
    waiting = sorted(left)
    while waiting:
        long = waiting[-1]
        fitting = waiting[: bisect_right(waiting, capacity - long)]
        if fitting and fitting[-1] == long and left[long] < 2:
            fitting.pop()
        mate = fitting[-1] if fitting else None
        bins = left[long] if mate is None else left[long] // 2 if mate == long else min(left[long], left[mate])
        put(long, sequences, bins, 1, 0)
        left[long] -= bins
        if mate is not None:
            put(mate, sequences, bins, 1, long)
            left[mate] -= bins
        gaps[capacity - long - (mate or 0)].append((sequences, bins))
        sequences += bins
        waiting = [length for length in waiting if left[length]]

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        rest = counts[length]
        for gap in range(length, capacity):
            while rest and gaps[gap]:
                first, bins = gaps[gap].pop()
                each = min(gap // length, rest)
                used = min(bins, rest // each)
                put(length, first, used, each, capacity - gap)
                rest -= used * each
                gaps[gap - each * length].append((first, used))
                if used < bins:
                    gaps[gap].append((first + used, bins - used))
        while rest:
            each = min(capacity // length, rest)
            bins = rest // each
            put(length, sequences, bins, each, 0)
            gaps[capacity - each * length].append((sequences, bins))
            rest -= bins * each
            sequences += bins
    return dict(places)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (both long) to pieces of 1 to ``capacity`` tokens.

    Sequences are filled from offset 0 without gaps. Equal rows are separate
    pieces. An empty table gives an empty result.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Written once, so that ranks stay the same if tasks are repeated.
    rows = stored(
        pieces.select(F.struct(*columns).alias("piece"), F.col(length).cast("int").alias("size"))
        .withColumn("part", F.spark_partition_id())
        .withColumn("row", F.monotonically_increasing_id())
    )
    parts = stored(rows.groupBy("size", "part").agg(F.count("*").alias("n")))
    counts = {r["size"]: r["n"] for r in parts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = {
        size: tuple(np.array(column, np.int64) for column in zip(*found, strict=True))
        for size, found in plan_places(counts, capacity).items()
    }
    sent = pieces.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sizes, ranks in batches:
            size, rank = sizes.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for value in np.unique(size):
                at = np.flatnonzero(size == value)
                firsts, sequences, each, offsets = sent.value[int(value)]
                k = np.searchsorted(firsts, rank[at], side="right") - 1
                nth = rank[at] - firsts[k]
                sequence[at] = sequences[k] + nth // each[k]
                offset[at] = offsets[k] + nth % each[k] * value
            yield pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    place.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("size", "part").orderBy("row")
    ranked = rows.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["size", "part"])
    placed = ranked.select(
        "piece", F.arrow_udf(place, returnType="sequence_id long, offset long")("size", F.col("start") + F.col("nth")).alias("at")
    )
    return placed.select("piece.*", "at.*")


def document_pieces(docs: DataFrame, model: bytes, capacity: int, text: str = "text") -> DataFrame:
    """``docs`` with one row per piece: piece (from 0), start, length and ids (binary, 32-bit little-endian).

    A document's tokens end with the separator; only documents above ``capacity``
    tokens are cut, into full pieces and a rest. A null text is an empty one,
    whose only token is the separator. Columns of ``docs`` with these names are replaced.
    """
    sent, model_id = docs.sparkSession.sparkContext.broadcast(model), hash(model)

    def start():
        def make() -> StretchIds:
            tokenizer = Tokenizer.from_buffer(sent.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return StretchIds(tokenizer, split_words, " ")

        words = kept_in_worker("packing", model_id, make)
        end = SEPARATOR.to_bytes(4, "little")
        step = 4 * capacity

        def cut(texts: list[str]) -> list[list[bytes]]:
            encoded = [ids + end for ids in words.encode(texts)]
            return [[ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded]

        return cut

    others = [c for c in docs.columns if c not in ("piece", "start", "length", "ids", text)]
    pieces = docs.select(*others, F.posexplode(text_function(start, "array<binary>")(F.col(text))).alias("piece", "ids"))
    return pieces.select(
        *others,
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def packed_documents(
    spark: SparkSession, root: str, tokenizers: str | None = None, model: str = "word_bpe_49k.json", capacity: int = 2_048
) -> DataFrame:
    """Every document's pieces with their place in the packed sequences and a checksum of their ids.

    Repeated rows are packed as often as they occur, rows without id too.
    """
    docs = read_documents(spark, root).select("doc_id", "text")
    return pack_texts(docs, tokenizer_file(model, tokenizers), capacity)


def pack_texts(docs: DataFrame, model: bytes, capacity: int = 2_048) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset for the texts of ``docs``."""
    pieces = document_pieces(docs.select("doc_id", "text"), model, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)
