"""Prepare a document corpus for training: filter, deduplicate and pack.

``run(spark, folder)`` applies the stages in order to the folder's documents.
Each stage's result is written to the shared checkpoint folder and read back,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import packing, quality_cnn, quality_rules, simhash
from martkit.llm.common import read_documents, stored, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the byte-level classifier finds good (at least even odds)."""
    labels = read_documents(spark, sf_dir, "labels")
    return docs.filter(quality_cnn.quality_score(docs, labels) >= 0.5)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counts of words and repeats and read like trusted ones."""
    measures = quality_rules.rule_measures(docs, read_documents(spark, sf_dir, "labels"))
    return docs.filter(quality_rules.accepted(measures, measures["likeness"]))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked within four bits."""
    return simhash.one_per_group(docs, shingle=4, distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), 2_048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_rule_abiding),
    ("near-duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
