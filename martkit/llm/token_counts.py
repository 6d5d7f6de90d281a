"""Token counts of whole texts under a SentencePiece BPE model.

A text is cut before every run of spaces. No piece of the model continues
past such a cut, so the pre-tokens' lengths add up to the text's length
exactly. Lengths are looked up in two tiers inside the map tasks: a broadcast
table of the corpus's frequent pre-tokens, then a cache per worker that
encodes what is missing. Pre-tokens themselves are never shuffled; only each
task's short list of frequent ones is.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import kept_in_worker, read_documents, text_function, tokenizer_file

SPACE = "▁"  # how the model writes a space
PRETOKEN = re.compile(" +[^ ]*")
LONGEST_KEPT = 48  # characters; longer pre-tokens are encoded each time they occur


def pretokens(text: str) -> list[str]:
    """The text's pre-tokens, each with its leading spaces; the first has one more, as the model adds it."""
    return PRETOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


class PretokenLengths(dict):
    """Pre-token -> number of tokens. Starts with the frequent ones and encodes and keeps the others."""

    def __init__(self, model: bytes, frequent: dict[str, int], room: int = 200_000):
        super().__init__(frequent)
        self.frequent = frequent
        self.room = len(frequent) + room
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def __missing__(self, pretoken: str) -> int:
        if pretoken.isspace():  # spaces at the end of a text; encoding them alone would add one
            length = len(self.model.encode("x" + pretoken)) - len(self.model.encode("x"))
        else:
            length = len(self.model.encode(pretoken[1:]))
        if len(pretoken) <= LONGEST_KEPT:
            if len(self) >= self.room:
                self.clear()
                self.update(self.frequent)
            self[pretoken] = length
        return length

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pretokens(text)))


def check_model(model: bytes) -> None:
    """Refuse a model with pieces that go on after a word's end, whose counts would not add up."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(pieces.get_piece_size()):
        if re.search(f"[^{SPACE}]{SPACE}", pieces.id_to_piece(i)):
            raise ValueError(f"piece {pieces.id_to_piece(i)!r} crosses a space; pre-tokens can't be counted apart")


def frequent_pretokens(docs: DataFrame, text: str = "text", size: int = 32_768, per_task: int = 4_096) -> list[str]:
    """The corpus's ``size`` most frequent pre-tokens, from the ``per_task`` most frequent ones of every task.

    Tasks count all their texts in bounded memory (rare pre-tokens are
    dropped from the counter when it is full). The list only speeds up
    counting; no result depends on it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(pretokens(value.as_py() or ""))
                if len(seen) > 64 * per_task:
                    seen = Counter(dict(seen.most_common(16 * per_task)))
        top = [(p, n) for p, n in seen.most_common(per_task) if len(p) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["pretoken", "n"]
        )

    counted = docs.select(F.col(text)).mapInArrow(count, "pretoken string, n long")
    top = counted.groupBy("pretoken").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pretoken").limit(size)
    return [row.pretoken for row in top.collect()]


def token_count(docs: DataFrame, model: bytes, text: str = "text") -> Column:
    """Number of tokens of each whole ``text``, without begin or end tokens; 0 for null and empty texts.

    ``docs`` is the table the column is used on; its frequent pre-tokens fill the broadcast table.
    """
    check_model(model)
    lengths = PretokenLengths(model, {})
    table = {p: lengths[p] for p in frequent_pretokens(docs, text)}
    sent, key = docs.sparkSession.sparkContext.broadcast((model, table)), uuid.uuid4().hex

    def start():
        lengths = kept_in_worker("token_counts", key, lambda: PretokenLengths(*sent.value))
        return lambda texts: [lengths.count(t) for t in texts]

    return text_function(start, "long")(F.col(text))


def document_token_counts(
    spark: SparkSession, root: str, tokenizers: str | None = None, model: str = "piece_bpe_32k.model", limit: int = 4_096
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    One row per row of the table, repeated rows and rows without id included; a null text counts as empty.
    """
    docs = read_documents(spark, root).select("doc_id", "text")
    counted = docs.withColumn("n_tokens", token_count(docs, tokenizer_file(model, tokenizers)))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
