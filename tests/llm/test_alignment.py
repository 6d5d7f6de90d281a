"""Aligned tokens of two tokenizers against a plain loop over each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from martkit.llm import alignment
from martkit.llm.token_ids import byte_alphabet
from tests.llm.test_tokens import ODD, random_texts

MODELS = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def plain_alignment(texts, folder):
    """The result per text, by walking the offsets at which tokens of both sides end."""
    one = Tokenizer.from_file(os.path.join(folder, MODELS[0]))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODELS[1]))
    alphabet = byte_alphabet()
    every_group = []
    for text in texts:
        full = (" " + text).encode() if text else b""
        a = [(i, bytes(alphabet[c] for c in one.id_to_token(i))) for i in one.encode(full.decode(), add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(other.id_to_piece(i)[3:-1], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode())
             for i in (other.encode(text) if text else [])]
        groups = []
        if text and b"".join(x for _, x in a) == full == b"".join(x for _, x in b):
            while a:
                left, right, n, m = [], [], 0, 0
                while not left or n != m:
                    if n <= m:
                        left.append(a[0][0])
                        n += len(a.pop(0)[1])
                    else:
                        right.append(b[0][0])
                        m += len(b.pop(0)[1])
                groups.append((left, right))
        every_group.append(groups)
    linked = [Counter((x, y) for left, right in groups for x in left for y in right) for groups in every_group]
    n_docs = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (x, _), n in n_docs.items():
        most[x] = max(most[x], n)
    for groups, pairs in zip(every_group, linked, strict=True):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), sum(pairs.values()),
            sum(n for (x, y), n in pairs.items() if n_docs[x, y] == most[x]), sum(n * n_docs[pair] for pair, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        )


TEXTS = [
    *ODD, *random_texts(11, 150), "", "<|endoftext|> and <s>", "\n\nfirst \n lines\n", "  spaces   between ", "▁not a space", "▁", "x" * 3_000,
    "ab" * 2_000 + "é中" * 500, "\u0000 zero \x1c\x85 end", "same text twice", "same text twice",
]


@pytest.mark.parametrize("frequent", [1 << 20, 50, 0])
def test_alignments(make_docs, tokenizer_content, frequent):
    got = alignment.align(make_docs(TEXTS), *map(tokenizer_content, MODELS), frequent=frequent).collect()
    fields = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r.doc_id: tuple(r[f] for f in fields) for r in got}
    for i, want in enumerate(plain_alignment(TEXTS, os.environ["TOKENIZER_DIR"])):
        assert found[i] == want, repr(TEXTS[i])[:80]


def test_no_documents(make_docs, tokenizer_content):
    assert alignment.align(make_docs([]), *map(tokenizer_content, MODELS)).collect() == []


def test_every_document_of_the_table(spark, write_tables, make_docs):
    """The registered job reads the whole table and keeps rows without id."""
    folder = write_tables(documents=make_docs(["a tale", None, "a tale", ""], [3, None, 3, 9]))
    rows = alignment.document_alignments(spark, folder).collect()
    want = list(plain_alignment(["a tale", "", "a tale", ""], os.environ["TOKENIZER_DIR"]))
    assert sorted((r.doc_id or 0, *r[1:]) for r in rows) == sorted((i, *w) for i, w in zip([3, 0, 3, 9], want, strict=True))
    assert rows[0].asDict().keys() == {"doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"}
