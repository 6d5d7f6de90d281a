"""Small tables with odd rows, and tokenizer files, for the text operators' tests."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, score double, kept boolean, length string"  # the last three only clash with result names


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, 0.5, True, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_content():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    return read


@pytest.fixture(scope="session")
def write_tables(spark, scratch):
    """Write DataFrames as a folder of tables and return the folder."""
    made = []

    def write(**tables):
        folder = os.path.join(scratch, f"tables-{len(made)}")
        made.append(folder)
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write
