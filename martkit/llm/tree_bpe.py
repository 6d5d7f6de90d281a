"""Exact byte-level BPE of whole texts, with long ones encoded as a tree of halves.

Text is cut where a white space follows another character: the tokenizer
always starts a new pre-token there, and each stretch is encoded once per
worker. A long text is first halved down to short pieces, whose new stretches
are encoded in parallel. Going up the tree, two halves are concatenated: a
window of tokens around the join is encoded again and grown until its first
and last token agree with what both sides had there. Byte-pair encoding is
fixed by its neighbouring pairs of tokens, so beyond agreeing tokens nothing
can change and the result equals encoding the whole text at once.
"""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.common import kept_in_worker, read_documents, text_function, tokenizer_file
from martkit.llm.token_ids import StretchIds, byte_alphabet

STRETCH = re.compile(r"(?<=\S)(?=[ \n])")
WINDOW = 8  # tokens on each side of a join at first


class TreeEncoder:
    """Ids of whole texts for a byte-level BPE tokenizer file.

    Texts above ``longest`` characters are encoded from halves; pieces of up to ``leaf`` characters stay whole.
    """

    def __init__(self, model: bytes, longest: int = 1 << 13, leaf: int = 1 << 11):
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.longest, self.leaf = longest, max(leaf, 2)
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = Decoder(model)
        self.token_bytes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)

        def alone(stretch: str) -> bool:  # its neighbours would change its tokens
            return not stretch[:1].isspace() or stretch[-1].isspace()

        self.stretches = StretchIds(self.tokenizer, STRETCH.split, "\na", alone, self.token_bytes)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        leaves = [self._leaves(text) if len(text) > self.longest else [text] for text in texts]
        ids = iter(self.stretches.encode([piece for pieces in leaves for piece in pieces]))
        return [self._concatenated(pieces, list(islice(ids, len(pieces)))) for pieces in leaves]

    def _leaves(self, text: str) -> list[str]:
        """The tree's leaves from left to right. No added token's text is cut."""
        inside = {i for mark in self.marks for m in re.finditer(re.escape(mark), text) for i in range(m.start() + 1, m.end())}
        cuts = [0]
        while (cut := cuts[-1] + self.leaf) < len(text):
            while cut in inside:
                cut += 1
            cuts.append(cut)
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True) if a < b]

    def _concatenated(self, pieces: list[str], ids: list[bytes]) -> bytes:
        if len(pieces) == 1:
            return ids[0]
        level = [(piece.encode(), np.frombuffer(found, "<u4")) for piece, found in zip(pieces, ids, strict=True)]
        while len(level) > 1:
            joined = [self._join(*level[i], *level[i + 1]) for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2 :]
        return level[0][1].tobytes()

    def _join(self, left: bytes, ids: np.ndarray, right: bytes, next_ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Concatenate two encoded neighbours, encoding again only a window around their join."""
        text, size = left + right, self.token_bytes
        width = WINDOW
        while True:
            i, j = max(len(ids) - width, 0), min(width, len(next_ids))
            begin, end = len(left) - int(size[ids[i:]].sum()), len(left) + int(size[next_ids[:j]].sum())
            # A window begins and ends between characters, not between the bytes of one.
            while i > 0 and text[begin] & 0xC0 == 0x80:
                i -= 1
                begin -= int(size[ids[i]])
            while j < len(next_ids) and text[end] & 0xC0 == 0x80:
                end += int(size[next_ids[j]])
                j += 1
            window = self.tokenizer.encode_batch_fast([text[begin:end].decode()], add_special_tokens=False)[0].ids
            if (i == 0 or window[0] == ids[i]) and (j == len(next_ids) or window[-1] == next_ids[j - 1]):
                return text, np.concatenate([ids[:i], np.array(window, "<u4"), next_ids[j:]])
            width *= 2


class Decoder(dict):
    """Token id -> the bytes it stands for, added tokens included."""

    def __init__(self, model: bytes):
        tokenizer, alphabet = Tokenizer.from_buffer(model), byte_alphabet()
        super().__init__((i, bytes(map(alphabet.__getitem__, t))) for t, i in tokenizer.get_vocab(with_added_tokens=False).items())
        self.update((i, token.content.encode()) for i, token in tokenizer.get_added_tokens_decoder().items())

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def token_ids(spark: SparkSession, model: bytes, text: str = "text") -> Column:
    """Token ids of each whole text as binary (little-endian unsigned 32-bit); no ids for null and empty texts."""
    sent, model_id = spark.sparkContext.broadcast(model), hash(model)
    return text_function(lambda: kept_in_worker("tree_bpe", model_id, lambda: TreeEncoder(sent.value)).encode, "binary")(F.col(text))


def decoded_text(spark: SparkSession, model: bytes, ids: str = "ids") -> Column:
    """The text that ids (binary, as ``token_ids`` gives them) stand for, added tokens included."""
    sent = spark.sparkContext.broadcast(model)

    def start():
        decoder = Decoder(sent.value)
        return lambda rows: [decoder.decode(row or b"") for row in rows]

    return text_function(start, "string")(F.col(ids))


ROUND_TRIP = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip(spark: SparkSession, model: bytes, text: str = "text") -> Column:
    """Each whole text encoded and decoded again in one step: its number of tokens, and digests of the ids and the decoded text."""
    sent, model_id = spark.sparkContext.broadcast(model), hash(model)

    def start():
        ids_of, decoder = kept_in_worker("round_trip", model_id, lambda: (TreeEncoder(sent.value), Decoder(sent.value)))

        def digests(texts: list[str]) -> dict[str, list]:
            ids = ids_of.encode(texts)
            return {
                "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [sha256(i).hexdigest() for i in ids],
                "decoded_sha256": [sha256(decoder.decode(i).encode()).hexdigest() for i in ids],
            }

        return digests

    return text_function(start, ROUND_TRIP)(F.col(text))


def document_round_trips(
    spark: SparkSession, root: str, tokenizers: str | None = None, model: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded text.

    One row per row of the table; a null text is encoded as an empty one.
    """
    trip = round_trip(spark, tokenizer_file(model, tokenizers))
    return read_documents(spark, root).select("doc_id", trip.alias("trip")).select("doc_id", "trip.*")
