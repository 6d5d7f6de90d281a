"""Quality rules: counts of words and repeats, and likeness to trusted text by hashed n-grams.

Two multinomials over hashed word n-grams are counted, one from trusted
documents and one from the whole corpus. A document's score is the mean, over
its n-grams, of the logarithm of their probability ratio, so its length
doesn't matter. A document is kept when it passes the counts and its score
reaches a fixed threshold; no chance is involved.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_documents, text_function

BITS = 20
BUCKETS = 1 << BITS
BLOCKS = 256
MARKS = 1 << 27  # bits that tell which documents may be labelled good
SLICE = 256  # texts counted at once
SYMBOLS = "#*$%&|<>"
TOKEN = re.compile(r"\w+|[^\w\s]+")
RULES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MEASURES = RULES + ", likeness double"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside windows of ``width`` words that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = np.zeros(len(words), bool)
    for i in np.flatnonzero([seen[w] > 1 for w in windows]):
        covered[i : i + width] = True
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words); words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


class Buckets(dict):
    """Token -> 64-bit hash, remembered for frequent words."""

    def __missing__(self, token: str) -> int:
        data = token.encode()
        value = crc32(data) << 32 | crc32(data, 0x9E3779B9)
        if len(self) < 300_000:
            self[token] = value
        return value

    def of(self, text: str) -> np.ndarray:
        """Buckets of the text's one- and two-token n-grams, repeats included."""
        one = np.array(list(map(self.__getitem__, TOKEN.findall(text.lower()))), np.uint64)
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ one[1:]
        mixed = np.concatenate([one, two]) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (mixed >> np.uint64(64 - BITS)).astype(np.int64)


def packed(buckets: np.ndarray) -> bytes:
    """Buckets in any order at two bytes each: how many there are of each upper part, then the lower parts."""
    upper = buckets >> 16
    order = np.argsort(upper.astype(np.uint8), kind="stable")
    return np.bincount(upper, minlength=BUCKETS >> 16).astype("<u4").tobytes() + buckets[order].astype("<u2").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    n = BUCKETS >> 16
    upper = np.repeat(np.arange(n), np.frombuffer(data, "<u4", n))
    return upper << 16 | np.frombuffer(data, "<u2", offset=4 * n)


def bucket_totals(rows: DataFrame, start: Callable[[], Callable[[object], np.ndarray]]) -> np.ndarray:
    """How often each bucket occurs in all rows of a one-column table. ``start`` gives a task the function from value to buckets.

    Every task counts its own rows. The counts travel in blocks of buckets
    and are summed by block, so the driver gets one number per bucket.
    """
    block = BUCKETS // BLOCKS

    def blocks(total: np.ndarray) -> pa.RecordBatch:
        parts = total.reshape(BLOCKS, block)
        found = np.flatnonzero(parts.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array([parts[i].tobytes() for i in found], pa.binary())], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets_of, total = start(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            values = batch.column(0).drop_null()
            for at in range(0, len(values), SLICE):
                total += np.bincount(np.concatenate([buckets_of(v.as_py()) for v in values.slice(at, SLICE)]), minlength=BUCKETS)
        yield blocks(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BLOCKS, block), np.int64)
        for batch in batches:
            for i, counts in zip(batch["block"].to_pylist(), batch["counts"], strict=True):
                total[i] += np.frombuffer(counts.as_py(), np.int64)
        yield blocks(total)

    schema = "block long, counts binary"
    summed = rows.mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    total = np.zeros((BLOCKS, block), np.int64)
    for i, counts in zip(summed["block"].to_pylist(), summed["counts"].to_pylist(), strict=True):
        total[i] = np.frombuffer(counts, np.int64)
    return total.ravel()


def marked_ids(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with a bit set for the hash of each id."""
    place = ids.select(F.pmod(F.xxhash64(*ids.columns), F.lit(MARKS)).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    found = {row.part: row.bits for row in parts.collect()}
    size = 4_096  # bytes of a part; part 0 holds place 0 only
    bits = np.zeros(MARKS // 8 + 2 * size, np.uint8)
    for part, data in found.items():
        bits[part * size : part * size + len(data)] = np.frombuffer(data, np.uint8)
    return bits


def trusted_ngrams(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Hashed n-grams (``ngrams``, binary) of the documents that ``labels`` (doc_id, quality) call good.

    A bitmap of the good ids, sent to all tasks, tells which documents can't
    be good. The others' n-grams, not their texts, are joined with the labels.
    """
    good = labels.filter("quality = 1").select("doc_id").dropna().distinct()
    sent = docs.sparkSession.sparkContext.broadcast(marked_ids(good))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    rows = docs.select("doc_id", F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"), F.col(text).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, marks = Buckets(), sent.value
        for batch in batches:
            bit = batch["part"].to_numpy() * 32_768 + batch["bit"].to_numpy()
            maybe = batch.filter(pa.array(marks[bit >> 3] >> (bit & 7) & 1 == 1))
            for at in range(0, maybe.num_rows, SLICE):
                part = maybe.slice(at, SLICE)
                ngrams = pa.array([packed(buckets.of(t.as_py() or "")) for t in part["text"]], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], ngrams], ["doc_id", "ngrams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # The same join at every size, so that its cost grows evenly with the corpus.
    return rows.filter("doc_id is not null").mapInArrow(hashed, f"doc_id {kind}, ngrams binary").join(good.hint("merge"), "doc_id", "left_semi").select("ngrams")


def ngram_counts(docs: DataFrame, labels: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in the texts that ``labels`` (doc_id, quality) call good, and in all texts."""
    return bucket_totals(trusted_ngrams(docs, labels, text), lambda: unpacked), bucket_totals(docs.select(text), lambda: Buckets().of)


def log_ratio(trusted: np.ndarray, corpus: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """Per bucket, the logarithm of its probability in trusted text over that in the corpus.

    The trusted counts are smoothed towards the corpus's distribution, so an
    n-gram too rare to tell anything has a ratio near one.
    """
    expected = corpus * (trusted.sum() / max(corpus.sum(), 1))
    return np.log((trusted + prior) / (expected + prior)).astype(np.float32)


def text_measures(spark: SparkSession, ratio: np.ndarray, text: str = "text") -> Column:
    """The counts of ``text_counts`` and ``likeness``, the mean log ratio of the text's n-grams (0 without any), as a struct.

    One function gives them all. With two, every task would keep two Python
    processes, each with its own copy of the texts. A null text has no words.
    """
    sent = spark.sparkContext.broadcast(ratio)
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def start():
        buckets, ratio = Buckets(), sent.value

        def likeness(text: str) -> float:
            found = buckets.of(text)
            return float(ratio[found].mean(dtype=np.float64)) if len(found) else 0.0

        return lambda texts: dict(zip(names, zip(*((*text_counts(t), likeness(t)) for t in texts), strict=True), strict=True))

    return text_function(start, MEASURES)(F.col(text))


def rule_counts(text: str = "text") -> Column:
    """The counts of ``text_counts`` as a struct; a null text has no words."""
    names = [field.split()[0] for field in RULES.split(", ")]

    def counts(texts: list[str]) -> dict[str, list[int]]:
        return dict(zip(names, zip(*map(text_counts, texts), strict=True), strict=True))

    return text_function(lambda: counts, RULES)(F.col(text))


def base_failed(counts: Column) -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    words = counts["n_words"]
    return (words < 50) | (100 * counts["n_repeat_words"] > 50 * words)


def rule_measures(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Each text's counts and its likeness to documents labelled as good, compared with all of ``docs``.

    ``labels`` has doc_id and quality. The trusted text and the corpus are
    both counted whole. Without trusted documents every likeness is 0.
    """
    trusted, corpus = ngram_counts(docs, labels, text)
    ratio = log_ratio(trusted, corpus) if trusted.any() else np.zeros(BUCKETS, np.float32)
    return text_measures(docs.sparkSession, ratio, text)


def trusted_likeness(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Only the likeness of ``rule_measures``."""
    return rule_measures(docs, labels, text)["likeness"]


def accepted(counts: Column, like: Column, least: float = -0.5) -> Column:
    """Whether a text passes: its n-grams may be at most exp(0.5) times rarer in trusted text than in the corpus."""
    return ~base_failed(counts) & (like >= least)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts, likeness to trusted text and verdict. Repeated rows are judged alike."""
    docs = read_documents(spark, root).select("doc_id", "text")
    measures = rule_measures(docs, read_documents(spark, root, "labels"))
    judged = docs.select("doc_id", measures.alias("measures"))
    counts = [f"measures.{field.split()[0]}" for field in RULES.split(", ")]
    return judged.select(
        "doc_id",
        *counts,
        base_failed(F.col("measures")).alias("base_failed"),
        accepted(F.col("measures"), F.col("measures.likeness")).alias("kept"),
        "measures.likeness",
    )
