"""Toxicity of documents by a word model that is indifferent to which group a sentence mentions.

Labelled text often insults some groups more than others, and a plain model
then takes the group's name for an insult. Here every labelled sentence that
mentions an identity term is rewritten with the other terms of its kind and
with a neutral word, and training penalises the square of the change in
score. What remains is what is said, not about whom.

Besides whole words the model sees how words begin, since in many languages
an insult has many endings, each of them rare.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import labelled_sample, read_documents, stored, text_function
from martkit.llm.quality_cnn import held_out

WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[.!?\n]+")
NEUTRAL = "people"
STEM = 4  # characters; chosen by cross-validation
# Group names by kind; within a kind they can replace each other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "females", "males"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)


def words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def signs(text: str, whole: frozenset[str] = frozenset()) -> set[str]:
    """The words of ``text`` and the beginnings of longer ones, marked with *.

    Words in ``whole`` have no beginning of their own: a group's name must not count in a way that swapping it leaves as it is.
    """
    found = words(text)
    return found | {word[:STEM] + "*" for word in found - whole if len(word) > STEM}


def swaps(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """(term, replacement) for every way to rewrite an identity term in each sentence of ``text``."""
    kind = {term: group for group in terms for term in group}
    return [
        (term, other)
        for sentence in SENTENCE.split(text)
        for term in sorted(words(sentence) & kind.keys())
        for other in (*kind[term], NEUTRAL)
        if other != term
    ]


def telling_signs(examples: DataFrame, size: int, whole: frozenset[str], least: int = 3) -> list[str]:
    """The ``size`` signs whose presence differs most between toxic and other examples, each in at least ``least``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                seen[toxic.as_py()].update(signs(text.as_py() or "", whole))
        found = sorted(seen[0].keys() | seen[1].keys())
        columns = [pa.array(found, pa.string()), *(pa.array([c[w] for w in found], pa.int64()) for c in seen)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "plain", "toxic"])

    counts = examples.select("text", F.col("toxic").cast("int")).mapInArrow(count, "word string, plain long, toxic long")
    by_word = counts.groupBy("word").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
    totals = examples.agg(F.sum(1 - F.col("toxic")).alias("plain"), F.sum("toxic").alias("toxic")).first()
    if not totals.plain or not totals.toxic:
        return []
    odds = F.log((F.col("toxic") + 0.5) / (totals.toxic + 1)) - F.log((F.col("plain") + 0.5) / (totals.plain + 1))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("plain") + 0.5))
    best = by_word.filter(F.col("toxic") + F.col("plain") >= least).orderBy(F.desc(F.abs(odds / spread)), "word").limit(size)
    return [row.word for row in best.collect()]


def train(
    features: list[list[int]],
    labels: list[int],
    changes: list[tuple[int, int, int]],
    size: int,
    fairness: float = 5.0,
    decay: float = 0.03,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Weights per word and offset of a logistic model.

    ``features`` are the numbers of the words present in each example,
    ``changes`` the (removed, added) words of the rewritten sentences and how many have them.
    Minimises the log loss plus ``fairness`` times the mean squared change in
    score, plus ``decay`` times the squared weights per example. A strong
    decay would keep words that few examples hold too weak to tell.
    """
    n = max(len(labels), 1)
    y = np.array(labels, np.float64)
    share = (y.sum() + 0.5) / (n + 1)
    weights, offset = np.zeros(size), np.log(share / (1 - share))
    if len(set(labels)) < 2:
        return weights, offset
    column = np.array([w for row in features for w in row], np.int64)
    row = np.repeat(np.arange(n), [len(r) for r in features])
    pairs = np.array(changes, np.int64).reshape(-1, 3)
    moments = [np.zeros(size + 1), np.zeros(size + 1)]
    for step in range(1, steps + 1):
        logits = offset + np.bincount(row, weights[column], minlength=n)
        error = (1 / (1 + np.exp(-logits)) - y) / n
        gradient = np.append(np.bincount(column, error[row], minlength=size) + decay * weights / n, error.sum())
        if len(pairs):
            change = 2 * fairness * (weights[pairs[:, 1]] - weights[pairs[:, 0]]) * pairs[:, 2] / pairs[:, 2].sum()
            gradient[:size] += np.bincount(pairs[:, 1], change, minlength=size) - np.bincount(pairs[:, 0], change, minlength=size)
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        weights -= move[:size]
        offset -= move[size]
    return weights, float(offset)


def toxicity_score(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vocabulary: int = 512,
    fairness: float = 5.0,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    text: str = "text",
) -> Column:
    """Probability that each whole text is toxic.

    ``labels`` has doc_id and toxic (0 or 1), and only the rows to learn from;
    at most ``max_examples`` labelled documents are used. Null and empty texts
    get the score of a text without telling signs.
    """
    sample = labelled_sample(labels.select("doc_id", "toxic"), max_examples)
    examples = docs.select("doc_id", F.col(text).alias("text")).join(sample, "doc_id")
    whole = frozenset({NEUTRAL}.union(*terms))
    names = sorted(whole.union(telling_signs(examples, vocabulary, whole)))
    number = {word: i for i, word in enumerate(names)}

    def describe(texts: list[str]) -> dict[str, list]:
        found = [sorted(number[w] for w in signs(t, whole) & number.keys()) for t in texts]
        changed = [[number[w] for pair in swaps(t, terms) for w in pair] for t in texts]
        return {"words": found, "changes": changed}

    described = text_function(lambda: describe, "words array<int>, changes array<int>")(F.col("text"))
    found = stored(examples.select("toxic", described.alias("d")).select("toxic", "d.*"))
    rows = sorted(found.select("toxic", "words").collect())
    # Equal changes are counted in the tasks: there are no more than pairs of terms, however long the texts are.
    pairs = found.select(F.posexplode("changes").alias("at", "removed"), "changes").filter("at % 2 = 0")
    changes = sorted(pairs.groupBy("removed", F.get("changes", F.col("at") + 1).alias("added")).count().collect())
    weights, offset = train([r.words for r in rows], [int(r.toxic) for r in rows], changes, len(names), fairness)
    sent = docs.sparkSession.sparkContext.broadcast((dict(zip(names, weights.tolist(), strict=True)), offset))

    def start():
        weight, offset = sent.value

        def score(text: str) -> float:
            total = offset + sum(weight[w] for w in sorted(signs(text, whole) & weight.keys()))
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return lambda texts: [score(t) for t in texts]

    return text_function(start, "double")(F.col(text))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity score. A quarter of the documents is held out from learning."""
    docs = read_documents(spark, root).select("doc_id", "text")
    score = toxicity_score(docs, read_documents(spark, root, "labels").filter(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
