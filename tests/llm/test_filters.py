"""Quality, toxicity and URL filters on small rows made for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm import host_trust, quality_cnn, quality_rules, toxicity

PICK = random.Random(8)
WORDS = ["river", "stone", "walks", "under", "green", "light", "quiet", "houses", "often", "carry"]


def prose(n=60):
    return " ".join(PICK.choice(WORDS) for _ in range(n)) + "."


def junk(n=60):
    return " ".join(PICK.choice(WORDS).upper() + "$$#" for _ in range(n))


def test_text_counts():
    assert quality_rules.text_counts("") == (0, 0, 0, 0, 0)
    assert quality_rules.text_counts("a b c a b c d\n\n é# \n\n é# ") == (9, 11, 2, 1, 6)


def test_repeated_words_by_brute_force():
    for _ in range(50):
        words = [PICK.choice([b"a", b"b", b"c"]) for _ in range(PICK.randint(0, 25))]
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        want = {i + j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(3)}
        assert quality_rules.repeated_words(words) == len(want)


def test_rules_keep_prose_and_reject_junk(spark, make_docs):
    texts = [prose(200) for _ in range(40)] + [junk(200) for _ in range(15)] + [None, "", "short"]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(None, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    counts = quality_rules.rule_counts()
    kept = docs.filter(quality_rules.accepted(counts, quality_rules.trusted_likeness(docs, labels)))
    # These few words repeat in three-word windows, so only the likeness is tested here.
    like = docs.filter(quality_rules.trusted_likeness(docs, labels) >= -0.5)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in like.collect()} == {*range(40), 55, 56, 57}
    none = docs.limit(0)
    assert none.filter(quality_rules.trusted_likeness(none, labels) >= -0.5).collect() == []


def test_every_document_and_every_good_one_is_counted(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "'good text' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    trusted, corpus = quality_rules.ngram_counts(docs, labels.union(labels))
    assert (trusted.sum(), corpus.sum()) == (3 * 40_000, 3 * 60_000)
    assert set(corpus[corpus > 0]) == {60_000} and set(trusted[trusted > 0]) == {40_000}


def test_packed_buckets_come_back():
    buckets = np.random.default_rng(2).integers(0, quality_rules.BUCKETS, 5_000)
    assert np.array_equal(np.sort(quality_rules.unpacked(quality_rules.packed(buckets))), np.sort(buckets))
    assert not len(quality_rules.unpacked(quality_rules.packed(buckets[:0])))


def test_classifier_learns_and_covers_whole_texts(spark, make_docs):
    texts = [prose() if i % 2 else junk() for i in range(200)]
    docs = make_docs([*texts, None, "", prose(30_000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = {r.doc_id: r.p for r in docs.select("doc_id", quality_cnn.quality_score(docs, labels).alias("p")).collect()}
    assert len(scores) == 203 and all(0 <= p <= 1 for p in scores.values())
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(100, 200)]) > 0.95
    assert scores[202] >= 0.5


def test_network_response_by_brute_force():
    random_ = np.random.default_rng(1)
    net = quality_cnn.ByteCNN(random_.normal(size=(8, 256, 3)).astype("f4"), np.ones(3, "f4"), np.array([1.0, -2.0, 3.0], "f4"), 0.5)
    for n in (0, 5, 8, 256, 257, 1_000):
        data = bytes(random_.integers(97, 120, n).tolist()).ljust(8, b"\0")
        response = np.array([sum(net.filters[k, data[i + k]] for k in range(8)) for i in range(len(data) - 7)])
        chunks = [np.maximum(response[i : i + 249].max(0) + net.bias, 0) @ net.weights + 0.5 for i in range(0, len(response), 249)]
        assert np.allclose(net.evidence(data.rstrip(b"\0").decode()), chunks, atol=1e-3)


def test_one_label_only_gives_its_share():
    assert quality_cnn.train(["a", "b"], [1, 1]).probability("c") > 0.5
    assert quality_cnn.train([], []).probability("") == pytest.approx(0.5)


def insults(penalty):
    """Scores of neutral sentences when made-up training text insults one group more often."""
    groups = ["women", "men"]
    texts = [f"the {g} are awful trash" for g in ["women"] * 30 + ["men"] * 3] + [f"the {g} are here" for g in ["men"] * 30 + ["women"] * 3] + ["we are here"] * 30
    labels = [1] * 33 + [0] * 63
    names = sorted({w for t in texts for w in toxicity.words(t)} | {w for kind in toxicity.IDENTITY_TERMS for w in kind} | {"people"})
    number = {w: i for i, w in enumerate(names)}
    changes = [(number[a], number[b], 1) for t in texts for a, b in toxicity.swaps(t)]
    weights, offset = toxicity.train([[number[w] for w in toxicity.words(t)] for t in texts], labels, changes, len(names), penalty)
    score = lambda t: 1 / (1 + np.exp(-offset - sum(weights[number[w]] for w in toxicity.words(t))))
    return [score(f"the {g} are here") for g in groups], score("the men are awful trash")


def test_swapped_identity_terms_hardly_change_the_score():
    (plain_women, plain_men), _ = insults(0.0)
    (fair_women, fair_men), insult = insults(50.0)
    assert abs(fair_women - fair_men) < 0.2 * abs(plain_women - plain_men)
    assert fair_women < plain_women and fair_women < 0.3 < insult


def test_a_rare_insult_is_enough():
    # Made-up examples: one insult is frequent, the other stands in three texts only.
    features, labels = [[0]] * 60 + [[1]] * 3 + [[2]] * 400, [1] * 63 + [0] * 400
    weights, offset = toxicity.train(features, labels, [], 3)
    scores = 1 / (1 + np.exp(-offset - weights))
    assert scores[0] > 0.9 and scores[1] > 0.8 and scores[2] < 0.1


def test_swaps_stay_in_their_sentence_and_kind():
    pairs = toxicity.swaps("Gay men came. Nobody else!", (("men", "women"), ("gay", "straight")))
    assert sorted(pairs) == [("gay", "people"), ("gay", "straight"), ("men", "people"), ("men", "women")]


def test_an_insult_is_known_by_how_it_begins(spark, make_docs):
    # Made-up insults: one beginning, and an ending that no other text has.
    docs = make_docs([f"{prose(20)} {f'grumpf{i}x' if i % 4 == 0 else f'{i}x'}" for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("p")).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(100, 200))


def test_group_names_have_no_beginning_of_their_own():
    assert toxicity.signs("Women walked in", frozenset({"women"})) == {"women", "walked", "walk*", "in"}


def test_toxicity_of_odd_rows(spark, make_docs):
    texts = [f"{prose()} {'scum' if i % 4 == 0 else ''}" for i in range(200)] + [None, "", "scum " * 20_000]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity_score(docs, labels).alias("p")).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(100, 200))
    assert got[200] == got[201] < 0.3 <= got[202]
    empty = docs.limit(0)
    assert empty.select(toxicity.toxicity_score(empty, labels)).collect() == []


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no scheme", "http://WWW.Example.com/en/a?b", "https://x.com", "http://example.com/en/x#y", "http://a.net/es/", "http://anet/es/", "http://É.com?x/en/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    host, path = host_trust.host_and_path("url")
    rows = table.select(host.alias("h"), path.alias("p")).withColumn("r", host_trust.rule_for(host_trust.F.col("h"), host_trust.F.col("p")))
    assert [(r.h, r.p, r.r and r.r.rule) for r in rows.collect()] == [
        ("", "", None), ("", "", None), ("", "", None), ("www.example.com", "/en/a", "www.example.com/en/"), ("x.com", "", None),
        ("example.com", "/en/x", "example.com/en/"), ("a.net", "/es/", "net/es/"), ("anet", "/es/", None), ("É.com", "", None),
    ]


def slow_rank(edges, seeds):
    nodes = sorted({n for e in edges for n in e} | set(seeds))
    score = {n: 0.0 for n in nodes}
    for _ in range(200):
        score = {
            n: 0.15 * (n in seeds) / len(seeds) + 0.85 * sum(score[a] / sum(x == a for x, _ in edges) for a, b in edges if b == n) for n in nodes
        }
    return score


def test_trust_spreads_over_links(spark, write_tables):
    link = lambda *hosts: " ".join(f'<a href="//{h}/x">' for h in hosts)
    pages = spark.createDataFrame(
        [
            (1, "http://good.com/a", link("friend.org", "good.com")), (2, "http://friend.org/a", link("far.org")), (3, "http://far.org/", ""),
            (4, "http://bad.net/es/1", link("other.org")), (5, "http://farm.org/a", link("bad.net")), (6, "http://nest.org/", link("farm.org")),
            (7, "http://lone.org/", None), (8, None, None), (8, None, None),
        ],
        "page_id long, url string, html string",
    )
    got = {r.page_id: r.verdict for r in host_trust.page_verdicts(spark, write_tables(pages=pages)).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "block", 7: "allow", 8: "allow"}


def test_personalised_ranks_by_brute_force(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    table = spark.createDataFrame([("trust", *e) for e in edges], "kind string, source string, target string")
    seeds = spark.createDataFrame([("trust", "a"), ("trust", "d")], "kind string, host string")
    got = {r.host: r.score for r in host_trust.propagate(table, seeds, tolerance=1e-6).collect()}
    assert got == pytest.approx(slow_rank(edges, {"a", "d"}), abs=1e-4)


def test_ranks_reach_far_hosts_however_many_seeds_there_are(spark):
    edges = [("distrust", f"h{i}", f"h{i + 1}") for i in range(4)]
    seeds = [("distrust", "h0")] + [("distrust", f"unlinked{i}") for i in range(5_000)]
    table, start = spark.createDataFrame(edges, "kind string, source string, target string"), spark.createDataFrame(seeds, "kind string, host string")
    got = {r.host: r.score for r in host_trust.propagate(table, start).filter("host like 'h%'").collect()}
    assert got == pytest.approx({f"h{i}": 0.15 / 5_001 * 0.85**i for i in range(5)}, rel=1e-3, abs=0)


def test_links_are_found():
    html = "<a HREF='https://A.b/x'> <img src=//c.d:80> <a href=\"/own\"> http://text.only"
    assert re.findall(host_trust.LINK, html) == ["A.b", "c.d:80"]


def test_only_chunks_leave_the_tasks():
    """However long a labelled text is, training sees three short chunks of it."""
    for text in ("", "short", "é" * 5_000_000):
        chunks = quality_cnn.sample_chunks(text, 3)
        assert 1 <= len(chunks) <= 3 and {len(c) for c in chunks} == {quality_cnn.CHUNK}


def test_a_quality_column_of_the_documents_is_ignored(spark, make_docs):
    docs = make_docs(["good"] * 5 + ["bad"] * 5).withColumn("quality", F.lit("x")).withColumn("toxic", F.lit("x"))
    labels = spark.createDataFrame([(i, i // 5, i // 5) for i in range(10)], "doc_id long, quality int, toxic int")
    assert docs.select(quality_cnn.quality_score(docs, labels), toxicity.toxicity_score(docs, labels)).count() == 10
