"""Token counts, exact BPE and packing against the tokenizer libraries and brute force."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import packing, token_counts, tree_bpe
from martkit.llm.token_ids import as_bytes

# Made-up texts with the cases that cuts could get wrong.
ODD = [None, "", " ", "  \n ", "a", " a  b ", "it's ''''s", "▁x▁ y", "<|endoftext|>a<|endoftext|>", "日本語 テキスト", "tab\t\t x", "same", "same", "x" * 70_000, "word " * 5_000]


def random_texts(seed: int, n: int) -> list[str]:
    parts = ["a", "s", "the", "'", "'s", " ", "  ", "\n", "\t", "7", "é", "日", "😀", ".", "-", "<|endoftext|>", "\xa0", "́", "É", "Σ"]
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 60))) for _ in range(n)]


def test_token_counts_equal_the_library(spark, make_docs, tokenizer_content):
    model = tokenizer_content("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + random_texts(1, 200)
    docs = make_docs(texts)
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count(docs, model).alias("n")).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_token_counts_of_an_empty_table(make_docs, tokenizer_content):
    docs = make_docs([])
    assert docs.select(token_counts.token_count(docs, tokenizer_content("piece_bpe_32k.model"))).collect() == []


def test_a_full_cache_keeps_counting_right(tokenizer_content):
    lengths = token_counts.PretokenLengths(tokenizer_content("piece_bpe_32k.model"), {" the": 1}, room=3)
    texts = random_texts(2, 50)
    assert [lengths.count(t) for t in texts] == [len(lengths.model.encode(t)) for t in texts]


@pytest.mark.parametrize("leaf", [2, 5, 33])
def test_tree_of_halves_equals_whole_encoding(tokenizer_content, leaf):
    model = tokenizer_content("byte_bpe_50k.json")
    whole, tree = Tokenizer.from_buffer(model), tree_bpe.TreeEncoder(model, longest=1, leaf=leaf)
    for text in random_texts(leaf, 300) + ["abcabcab" * 200, "日本語" * 100, " " * 500 + "x", "'" * 99 + "stuff"]:
        want = as_bytes(whole.encode(text, add_special_tokens=False).ids)
        assert tree.encode([text])[0] == want


def test_round_trip(spark, make_docs, tokenizer_content):
    model = tokenizer_content("byte_bpe_50k.json")
    docs = make_docs(ODD).select("doc_id", "text", tree_bpe.token_ids(spark, model).alias("ids"))
    rows = docs.select("doc_id", "text", "ids", tree_bpe.decoded_text(spark, model).alias("back")).collect()
    library = Tokenizer.from_buffer(model)
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.back == (row.text or "")
        assert bytes(row.ids) == as_bytes(library.encode(row.text or "", add_special_tokens=False).ids)


def check_sequences(rows, capacity):
    """Every sequence is filled from 0 without gaps and within the capacity."""
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_packed_texts(make_docs, tokenizer_content):
    model = tokenizer_content("word_bpe_49k.json")
    texts = ODD + random_texts(3, 200)
    ids = {i: [*Tokenizer.from_buffer(model).encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = packing.pack_texts(make_docs(texts), model, 64).collect()
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for row in rows:
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == 64 * row.piece and len(piece) == row.length
        assert zlib.crc32(np.array(piece, "<u4").tobytes()) == row.ids_crc32
    assert check_sequences(rows, 64) <= 1.05 * sum(map(len, ids.values())) / 64 + 1


def test_packing_pairs_large_pieces_and_fills_gaps(spark):
    lengths = [60, 60, 40, 40, 35, 10, 5, 5, 100]
    rows = packing.pack(spark.createDataFrame([(n,) for n in lengths], "length long"), 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_sequences(rows, 100) == 4


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "length long"), 100).collect() == []


def test_repeated_rows_are_packed_each(spark):
    rows = packing.pack(spark.range(300).select(F.lit(7).alias("length"), F.lit("same").alias("offset")), 20).collect()
    assert len(rows) == 300 and check_sequences(rows, 20) == 150
