"""Alignment of two tokenizers on the same text, by interval coalescing.

Every token of both tokenizers is an interval of bytes. Sorted by start, with
the running maximum of their ends, the intervals fall into groups: a new one
begins where a start reaches the maximum so far. These are the shortest
stretches that both tokenizers cover with whole tokens, and all tokens of one
side are linked with all tokens of the other within a group.

Both tokenizers start anew at the ends of most words, so a text is cut there
and each different stretch is aligned once per worker. Each text keeps its
different pairs of linked ids, from which Spark counts the documents per pair.
The most frequent pairs, a fixed number, are sent to all tasks to rate the
links; the other pairs are looked up by a join.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.common import kept_in_worker, read_documents, stored, text_function, tokenizer_file
from martkit.llm.token_ids import byte_alphabet

SPACE = "▁"  # how the piece model writes a space
LETTER = "[a-zß-öø-ÿ]"
# Both tokenizers start anew before white space and where a word meets a full stop or comma.
STRETCH = re.compile(rf"(?<=\S)(?=[ \n])|(?<={LETTER})(?=[.,])")
CROSSING = re.compile(rf"[^{SPACE}]{SPACE}|\n|{LETTER}[.,]")
FIRST = " a"  # stands before stretches that are encoded together, as text does in a document
CHUNK = 1 << 16  # characters encoded at once


class Aligner:
    """Aligned stretches of text, numbered as they come."""

    def __init__(self, byte_model: bytes, piece_model: bytes, room: int = 200_000):
        self.one = Tokenizer.from_buffer(byte_model)
        self.one.no_truncation()
        self.one.no_padding()
        self.one.encode_special_tokens = True
        self.other = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        self.one_bytes = [bytes(alphabet.get(c, 0) for c in self.one.id_to_token(i)) for i in range(self.one.get_vocab_size())]
        pieces = [self.other.id_to_piece(i) for i in range(self.other.get_piece_size())]
        if any(CROSSING.search(piece) for piece in pieces):
            raise ValueError("the piece model has pieces that cross a word's start or end; stretches can't be aligned apart")
        self.other_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.other.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.one_length, self.other_length = (np.array([len(b) for b in side]) for side in (self.one_bytes, self.other_bytes))
        self.room = room
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []  # per stretch, its groups' ids as text
        self.sums = np.zeros((1024, 5), np.int64)  # tokens of either side, groups, links, whether bytes differ
        self.begin = np.zeros(1024, np.int64)  # where the stretch's different pairs begin and end below
        self.end = np.zeros(1024, np.int64)
        self.pairs, self.times = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.n_pairs = 0

    def stretches(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's stretches in order; no stretches for an empty text."""
        if len(self.number) > self.room:
            self.clear()
        parts = [STRETCH.split(" " + text) if text else [] for text in texts]
        new = [s for s in set().union(*parts) if s not in self.number]
        together, length = [], 0
        for stretch in new:
            if stretch[-1].isspace() or stretch[0] in ".,":  # its neighbours would change its tokens
                self._add([stretch])
                continue
            together.append(stretch)
            length += len(stretch)
            if length > CHUNK:
                self._add(together)
                together, length = [], 0
        self._add(together)
        return [np.fromiter(map(self.number.__getitem__, part), np.int64, len(part)) for part in parts]

    def _add(self, stretches: list[str]) -> None:
        if not stretches:
            return
        text = FIRST + "".join(stretches)
        data = text.encode()
        one = self.one.encode_batch_fast([text], add_special_tokens=False)[0].ids
        other = self.other.encode(text[1:])
        if b"".join(map(self.one_bytes.__getitem__, one)) == data == b"".join(map(self.other_bytes.__getitem__, other)):
            self._align(stretches, text, np.array(one, np.int64), np.array(other, np.int64))
        elif len(stretches) > 1:
            self._add(stretches[: len(stretches) // 2])
            self._add(stretches[len(stretches) // 2 :])
        else:
            none = np.zeros(0, np.int64)
            self._keep(stretches, [""], [np.zeros(1)] * 4 + [np.ones(1)], none, none, none)

    def _align(self, stretches: list[str], text: str, one: np.ndarray, other: np.ndarray) -> None:
        ids, side = np.concatenate([one, other]), np.repeat([0, 1], [len(one), len(other)])
        one_length, other_length = self.one_length[one], self.other_length[other]
        ends = np.concatenate([np.cumsum(one_length), np.cumsum(other_length)])
        starts = ends - np.concatenate([one_length, other_length])
        order = np.lexsort((side, starts))
        reached = np.maximum.accumulate(ends[order])
        group = np.zeros(len(ids), np.int64)
        group[order] = np.cumsum(np.concatenate([[0], starts[order][1:] >= reached[:-1]]))

        n = len(stretches)
        sizes = map(len, stretches) if text.isascii() else (len(s.encode()) for s in stretches)
        edges = np.cumsum([len(FIRST), *sizes])
        order = np.argsort(2 * group + side, kind="stable")  # within a group, one side's tokens and then the other's
        order = order[starts[order] >= edges[0]]
        ids, turn, group = ids[order], side[order], group[order]
        group -= group[0]
        stretch = np.searchsorted(edges, starts[order], side="right") - 1
        first = np.concatenate([[True], group[1:] != group[:-1]])
        of_group = stretch[first]
        marks = np.where(first, 0, np.where(np.concatenate([[False], turn[1:] != turn[:-1]]), 1, 2))
        written = [";|,"[mark] + str(i) for mark, i in zip(marks.tolist(), ids.tolist(), strict=True)]
        bounds = np.searchsorted(stretch, np.arange(n + 1)).tolist()
        texts = ["".join(written[a:b])[1:] for a, b in zip(bounds, bounds[1:])]

        # Different ids of each side of a group, with how often they occur in it; then all pairs of them.
        keys, times = np.unique((2 * group + turn) << 32 | ids, return_counts=True)
        ids, group, is_one = keys & 0xFFFFFFFF, keys >> 33, keys >> 32 & 1 == 0
        a, b = np.flatnonzero(is_one), np.flatnonzero(~is_one)
        partners = np.bincount(group[b], minlength=len(of_group))
        repeat = partners[group[a]]
        begin = (np.cumsum(partners) - partners)[group[a]] - (np.cumsum(repeat) - repeat)
        b = b[np.arange(repeat.sum()) + np.repeat(begin, repeat)]
        a = np.repeat(a, repeat)
        pairs, linked, of = ids[a] << 32 | ids[b], times[a] * times[b], of_group[group[a]]
        sums = [
            np.bincount(stretch, turn == 0, n), np.bincount(stretch, turn, n), np.bincount(of_group, minlength=n),
            np.bincount(of, linked, n), np.zeros(n),
        ]
        self._keep(stretches, texts, sums, pairs, linked, of)

    def _keep(self, stretches: list[str], texts: list[str], sums: list[np.ndarray], pairs: np.ndarray, times: np.ndarray, of: np.ndarray) -> None:
        start = len(self.groups)
        self.number.update(zip(stretches, range(start, start + len(stretches)), strict=True))
        self.groups += texts
        stop, last = len(self.groups), self.n_pairs + len(pairs)
        for name, size in [("sums", stop), ("begin", stop), ("end", stop), ("pairs", last), ("times", last)]:
            column = getattr(self, name)
            if len(column) < size:
                setattr(self, name, np.concatenate([column, np.zeros((size, *column.shape[1:]), column.dtype)]))
        self.sums[start:stop] = np.stack(sums, axis=1)
        self.begin[start:stop] = self.n_pairs + np.searchsorted(of, np.arange(len(stretches)))
        self.end[start:stop] = self.n_pairs + np.searchsorted(of, np.arange(len(stretches)), side="right")
        self.pairs[self.n_pairs : last], self.times[self.n_pairs : last] = pairs, times
        self.n_pairs = last

    def measure(self, part: np.ndarray) -> tuple:
        """Sums, digest, different pairs and how often each is linked, for a text's stretches."""
        none = np.zeros(0, np.int64)
        sums = self.sums[part].sum(axis=0).tolist()
        if not len(part) or sums[4]:  # no text, or bytes that differ
            return 0, 0, 0, 0, "", none, none
        digest = hashlib.sha256(";".join(map(self.groups.__getitem__, part.tolist())).encode()).hexdigest()
        n = self.end[part] - self.begin[part]
        at = np.arange(n.sum()) + np.repeat(self.begin[part] - (np.cumsum(n) - n), n)
        order = np.argsort(self.pairs[at])
        pairs = self.pairs[at][order]
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        return *sums[:4], digest, pairs[first], np.add.reduceat(self.times[at][order], first)


MEASURED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def aligned_tokens(spark: SparkSession, byte_model: bytes, piece_model: bytes, text: str = "text") -> Column:
    """Struct of a text's token, group and link counts, the digest of its groups, and its linked pairs of ids.

    A pair holds the byte-level id in its upper and the piece id in its lower 32 bits; ``times`` says how often each is linked.
    """
    sent, key = spark.sparkContext.broadcast((byte_model, piece_model)), hash((byte_model, piece_model))
    fields = [field.split()[0] for field in re.split(", ", MEASURED)]

    def start():
        aligner = kept_in_worker("alignment", key, lambda: Aligner(*sent.value))

        def measure(texts: list[str]) -> dict[str, list]:
            return dict(zip(fields, zip(*map(aligner.measure, aligner.stretches(texts)), strict=True), strict=True))

        return measure

    return text_function(start, MEASURED)(F.col(text))


def rating(known: DataFrame) -> Callable[[str, str], Column]:
    """A function of linked pairs and their times: links of best pairs, documents of all links, and the pairs not in ``known``."""
    table = known.orderBy("pair").toArrow()
    sent = known.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "n_docs", "best")))

    def rate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, n_docs, best = sent.value
        known, n_docs, best = np.append(known, -1), np.append(n_docs, 0), np.append(best, False)  # the last entry is for unknown pairs
        for lists, counts in batches:
            pairs, times = lists.flatten().to_numpy(), counts.flatten().to_numpy()
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            at = np.searchsorted(known[:-1], pairs)
            at[known[at] != pairs] = len(known) - 1
            unknown = at == len(known) - 1

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

            rest = pa.StructArray.from_arrays([pa.array(pairs[unknown]), pa.array(times[unknown])], ["pair", "times"])
            bounds = np.concatenate([[0], np.cumsum(unknown)])[ends]
            yield pa.StructArray.from_arrays(
                [pa.array(total(times * best[at])), pa.array(total(times * n_docs[at])), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rest)],
                ["n_best", "count_sum", "rest"],
            )

    rate.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(rate, returnType="n_best long, count_sum long, rest array<struct<pair: long, times: long>>")


def align(docs: DataFrame, byte_model: bytes, piece_model: bytes, text: str = "text", frequent: int = 1 << 20) -> DataFrame:
    """``docs`` without its text, with the alignment of a byte-level BPE and a SentencePiece model.

    Per row: tokens of either side (``n_a``, ``n_b``), groups, links between
    tokens, how many of them join an id with its most common partner in the
    corpus (``n_best``), the sum over the links of how many documents have
    their pair (``count_sum``), and a digest of the groups' ids. A text that
    is null, empty, or that one of the tokenizers doesn't reproduce byte for
    byte has no tokens: its numbers are 0 and its digest is empty. Columns of
    ``docs`` with these names are replaced. ``frequent`` pairs are sent to all
    tasks; the number changes speed only.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kept = [c for c in docs.columns if c != text and c not in names]
    found = aligned_tokens(docs.sparkSession, byte_model, piece_model, text)
    rows = stored(docs.select(F.struct(*kept).alias("doc"), found.alias("found"), F.monotonically_increasing_id().alias("row")))

    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = rows.select(F.explode("found.pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = stored(counts.withColumn("best", F.col("n_docs") == most))
    rate = rating(counts.orderBy(F.desc("n_docs"), "pair").limit(frequent))
    rated = stored(rows.select("row", "doc", "found.n_a", "found.n_b", "found.n_groups", "found.n_links", "found.groups_sha256", rate("found.pairs", "found.times").alias("rated")))
    rest = rated.select("row", F.inline("rated.rest")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n_docs")).alias("more_count")
    )
    return rated.join(rest, "row", "left").select(
        "doc.*", "n_a", "n_b", "n_groups", "n_links",
        (F.col("rated.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("rated.count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )


def document_alignments(
    spark: SparkSession, root: str, tokenizers: str | None = None,
    byte_model: str = "byte_bpe_50k.json", piece_model: str = "piece_bpe_32k.model",
) -> DataFrame:
    """The alignment of every document's tokens under both tokenizers. Repeated rows count as documents of their own."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return align(docs, tokenizer_file(byte_model, tokenizers), tokenizer_file(piece_model, tokenizers))
