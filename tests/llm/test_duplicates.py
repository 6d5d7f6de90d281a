"""Near-duplicates, components, fingerprints and archives against brute force."""

from __future__ import annotations

import hashlib
import os
import random
import re

import xxhash
from pyspark.sql import functions as F

from martkit.llm import simhash, warc, winnowing
from martkit.llm.components import components


def slow_simhash(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(n, links):
    parent = list(range(n))

    def head(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((head(a), head(b)))
        parent[b] = a
    return [head(i) for i in range(n)]


def test_simhash_bits():
    for text in ["", "one", "A b C d", "É a\x0bb\xa0c d e f g", "same word " * 50]:
        assert simhash.simhash(text, 4) % (1 << 64) == slow_simhash(text)


def test_near_links_connect_what_brute_force_connects(spark):
    pick = random.Random(4)
    prints = [pick.getrandbits(64) for _ in range(150)]
    for _ in range(350):  # chains of small changes
        value = pick.choice(prints)
        for bit in pick.sample(range(64), pick.randint(1, 6)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    number = {p: i for i, p in enumerate(prints)}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 4]
    for part_size in (4_096, 2):  # the second splits every shard
        found = [(number[r.a], number[r.b]) for r in simhash.near_links(table, 4, part_size=part_size).collect()]
        assert set(map(frozenset, found)) <= set(map(frozenset, near))
        assert groups(len(prints), found) == groups(len(prints), near)


def test_components(spark):
    pick = random.Random(9)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(300, 360)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups(361, [pair for pair in links if None not in pair])
    assert got == {i: w for i, w in enumerate(want) if i != w}


def test_one_document_of_each_group_stays(make_docs):
    long = " ".join(f"w{i}" for i in range(300))
    texts = [long, long + " end", long.upper(), "", None, "something else entirely", "something else entirely", "no id", "no id", long]
    ids = [3, 1, 2, 9, 8, 5, 5, None, None, 7]
    docs = make_docs(texts, ids)
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted([(1, long + " end"), (8, None), (5, texts[5]), (None, "no id")], key=str)
    assert simhash.one_per_group(docs.limit(0)).collect() == []


def slow_winnow(text, k, window):
    hashes = [int(winnowing.winnow(text[i : i + k], k, 1)[0][0]) % (1 << 64) for i in range(len(text) - k + 1)]
    kept = set()
    for i in range(len(hashes) - window + 1):
        least = min(hashes[i : i + window])
        kept.add(max(j for j in range(i, i + window) if hashes[j] == least))
    return sorted(kept)


def test_winnowing_keeps_the_rightmost_minimum(monkeypatch):
    monkeypatch.setattr(winnowing, "PIECE", 16)  # long texts are hashed in pieces
    pick = random.Random(2)
    for k, window in ((1, 2), (5, 4), (8, 7)):
        for text in ["ab" * 40, "a" * 60, "".join(pick.choice("abc日😀") for _ in range(200))]:
            assert winnowing.winnow(text, k, window)[1].tolist() == slow_winnow(text, k, window)


def test_shared_passages_share_a_hash():
    pick = random.Random(3)
    text = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    for _ in range(30):
        shared = text(32 + 64 - 1)
        one, other = (set(winnowing.winnow(text(pick.randint(0, 300)) + shared + text(100), 32, 64)[0].tolist()) for _ in range(2))
        assert one & other


def test_edited_texts_of_every_length_stay_alike(make_docs):
    pick = random.Random(5)
    text = lambda n: "".join(pick.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    lengths = [n for n in (42, 60, 95, 200, 2_000) for _ in range(20)]
    texts = [text(n) for n in lengths]
    edited = [t[: len(t) - len(t) // 3] + text(len(t) // 3) for t in texts]
    own, changed = (winnowing.fingerprint(F.col(c)) for c in ("text", "edited"))
    pairs = make_docs(texts).sparkSession.createDataFrame(list(zip(lengths, texts, edited, strict=True)), "n int, text string, edited string")
    rows = pairs.select("n", winnowing.likeness(own, changed).alias("near")).collect()
    for n in set(lengths):  # two thirds of each text are unchanged: at least 27 characters
        near = [r.near for r in rows if r.n == n]
        assert min(near) > 0 and sum(near) / len(near) > 0.4


def test_likeness_of_odd_texts(make_docs):
    docs = make_docs([None, "", "short", "x" * 3_000])
    own = winnowing.fingerprint("text")
    rows = docs.select(own.alias("p")).select(winnowing.likeness(F.col("p"), F.col("p")).alias("same"), winnowing.as_text(F.col("p")).alias("t")).collect()
    assert [r.same for r in rows] == [1.0] * 4
    assert [bool(r.t) for r in rows] == [False, False, True, True]


def test_archive_rejects_records_inside_payloads(spark, scratch):
    # Made-up pages: payloads that hold magics, whole records and broken headers.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [
        (1, "http://a/", "x" * 150), (2, "http://b/", "x" * 150), (3, None, None), (4, "http://c/\r\nEvil: 1", "short"), (5, "u", "short"),
        (6, "u", inner * 3), (7, "u", "WARC/1.1\r\n" * 40), (8, "u", "a WARC/1.1\r\nContent-Length: 9999999\r\n\r\n é"), (9, "u", inner * 3), (None, "u", "no id"),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = os.path.join(scratch, "archive")
    warc.write_archive(table.coalesce(2), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")  # records and magics cross the splits
    try:
        rows = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == len(pages)
    for page, _, html in pages:
        row, payload = rows[f"<urn:page:{'' if page is None else page}>"], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        first = {2: 1, 9: 6}.get(page)
        assert (row.record_type, row.refers_to) == (("revisit", f"<urn:page:{first}>") if first else ("response", None))


def test_long_urls_keep_their_header_fields(spark, scratch):
    url = "http://a/" + "x" * 70_000
    pages = [(1, url, "y" * 150), (2, url, "y" * 150), (3, url, "WARC/1.1\r\n" * 20)]
    path = os.path.join(scratch, "long-urls")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in warc.read_records(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to, r.target_uri == url, r.payload_bytes) for i, r in rows.items()} == {
        "<urn:page:1>": ("response", None, True, 150),
        "<urn:page:2>": ("revisit", "<urn:page:1>", True, 150),
        "<urn:page:3>": ("response", None, True, 200),
    }


def test_each_payload_of_a_repeated_id_is_kept(spark, scratch):
    pages = [(1, "a" * 150), (2, "b" * 150), (3, "a" * 150), (3, "b" * 150), (3, "c" * 150)]
    path = os.path.join(scratch, "repeated-ids")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")), path)
    got = sorted((r.record_id, r.payload_digest, r.refers_to or "") for r in warc.read_records(spark, path).collect())
    first = {"a": "<urn:page:1>", "b": "<urn:page:2>"}
    assert got == sorted((f"<urn:page:{i}>", hashlib.sha256(t.encode()).hexdigest(), first.get(t[0], "") if i == 3 else "") for i, t in pages)


def test_archive_of_no_pages(spark, scratch):
    path = os.path.join(scratch, "empty-archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_records(spark, path).collect() == []
