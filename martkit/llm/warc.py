"""WARC archives: writing pages with identical payloads stored once, and reading archives in parallel.

Reading splits the files at the record magic wherever it occurs, so large
archives are read by many tasks. Every piece is a candidate record: its
header tells where its successor must begin. A record is real only if the
chain of successors from the file's start reaches it; magic inside a payload
isn't reached. Candidates that follow each other directly form a run, and
only the jumps between runs are followed, by pointer jumping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.common import read_documents, stored
from martkit.session import checkpoint_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"  # ends a header, and every record
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_SHARED = 100  # bytes; shorter payloads are always stored


def write_archive(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write one record per row under the new folder ``path``.

    Of equal payloads of at least 100 bytes the one with the smallest page id
    is a response and the others are revisit records that refer to it; rows
    that repeat this id are all responses. A null payload is empty. Revisits
    keep the HTTP header, whose Content-Length is that of the full payload.
    """
    rows = pages.select(
        F.col(page_id).cast("string").alias("id"),
        F.col(page_id).alias("page"),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "").alias("url"),
        F.coalesce(html, F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    # Only the digests move to find repeats. Their table is written first, so that Spark knows
    # its size: a small one is sent to the pages, a large one joined by shuffle.
    shared = rows.filter(F.octet_length("payload") >= MIN_SHARED).select("page", "digest")
    firsts = shared.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = shared.join(firsts, "digest").filter("page != first").select("page", "digest", F.col("first").cast("string").alias("first"))
    rows = rows.join(stored(revisits.distinct()), ["page", "digest"], "left")

    is_revisit = F.col("first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(END)
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC),
        field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        field("WARC-Date", F.lit(date)),
        F.when(F.col("url") != "", field("WARC-Target-URI", F.col("url"))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(is_revisit, F.concat(field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">"))), field("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "),
        F.octet_length(block),
        F.lit(END),
        block,
    )
    # The line separator of the text writer is the end of a record.
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _number(header: Column) -> Column:
    """The Content-Length a WARC or HTTP header gives."""
    found = F.regexp_extract(header, r"(?i)(?:^|\r\n)Content-Length:[ \t]*([0-9]{1,18})(?:\r|$)", 1)
    return F.nullif(found, F.lit("")).cast("long")


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of the archives between two magics, with its position and where its successor must begin.

    Payloads stay behind: a piece is described by the fields of its header, sizes and digests.
    """
    size = F.octet_length("bytes")
    head = F.substring_index("value", END, 1)
    block_at = F.octet_length("header") + len(END)
    pieces = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
        )
        .withColumn("bytes", F.col("value").cast("binary"))
        .withColumn("header", F.when(F.instr("value", END) > 0, head))
        .withColumn("declared", _number(F.col("header")))
    )
    # A response's payload follows its HTTP header.
    block = F.expr(f"substring(bytes, octet_length(header) + {len(END) + 1}, cast(declared as int))")
    http = F.octet_length(F.substring_index(block.cast("string"), END, 1)) + len(END)
    is_http = F.coalesce(_header("Content-Type"), F.lit("")).startswith("application/http")
    whole = size == block_at + F.col("declared") + len(END)
    payload = F.when(is_http, F.substring(block, http + 1, F.octet_length(block))).otherwise(block)
    described = pieces.select(
        "file",
        "split",
        "row",
        (size + len(MAGIC)).alias("size"),
        (block_at + F.col("declared") + len(END) + len(MAGIC)).alias("to_next"),
        F.octet_length("header").alias("header_bytes"),
        is_http.alias("is_http"),
        _header("WARC-Type").alias("record_type"),
        _header("WARC-Record-ID").alias("record_id"),
        _header("WARC-Target-URI").alias("target_uri"),
        _header("WARC-Refers-To").alias("refers_to"),
        _header("WARC-Payload-Digest").alias("stated_digest"),
        F.sha2("bytes", 256).alias("piece_digest"),
        F.when(whole, F.sha2(payload, 256)).alias("digest"),
        F.when(whole, F.octet_length(payload)).cast("long").alias("payload_bytes"),
        # What a revisit says of the payload it doesn't hold.
        F.when(_header("WARC-Type") == "revisit", _number(F.substring_index(block.cast("string"), END, 1))).alias("full_bytes"),
    )
    # A file's index, without payloads, is ordered in one task; splits keep their order within the file.
    order = Window.partitionBy("file").orderBy("split", "row")
    return stored(described).withColumn("at", F.sum("size").over(order) - F.col("size")).withColumn("next", F.col("at") + F.col("to_next"))


def reachable(found: DataFrame) -> DataFrame:
    """Candidates (file, at, next, ...) with ``record``: the position of the real record each belongs to.

    Pieces before a file's first record or after a break in the chain (a cut
    or damaged file) have none.
    """
    order = Window.partitionBy("file").orderBy("at")
    # A run goes on as long as each candidate's successor is the next candidate.
    breaks = F.coalesce(F.lag("next").over(order) != F.col("at"), F.lit(True)).cast("int")
    runs = stored(found.withColumn("starts", breaks).withColumn("run", F.sum("starts").over(order)))
    last = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("next"))
    targets = runs.select("file", F.col("at").alias("next"), F.col("run").alias("to"))
    # The file's first piece is what stands before the first magic: nothing, so the chain starts at the second.
    jumps = stored(last.join(targets, ["file", "next"]).select("file", "run", "to", F.col("next").alias("entry")))
    start = runs.filter(F.col("at") == len(MAGIC)).select("file", "run")
    reached, pointers = stored(start), jumps.select("file", "run", "to")
    while not pointers.isEmpty():
        further = reached.join(pointers, ["file", "run"]).select("file", F.col("to").alias("run"))
        reached = stored(reached.unionByName(further).distinct())
        beyond = pointers.select("file", F.col("run").alias("to"), F.col("to").alias("beyond"))
        pointers = stored(pointers.join(beyond, ["file", "to"]).select("file", "run", F.col("beyond").alias("to")))
    entries = start.withColumn("entry", F.lit(len(MAGIC)).cast("long")).unionByName(
        jumps.join(reached, ["file", "run"]).select("file", F.col("to").alias("run"), "entry")
    )
    real = F.col("at") >= F.col("entry")
    owner = F.last(F.when(real, F.struct("at", "next")), ignorenulls=True).over(order)
    owned = runs.join(entries, ["file", "run"], "left").withColumn("owner", owner)
    inside = F.col("at") < F.coalesce(F.col("owner.next"), F.col("at"))
    return owned.withColumn("record", F.when(inside, F.col("owner.at"))).drop("starts", "run", "entry", "owner")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records: file, at, header fields, payload_bytes and digest of the payload.

    For a revisit both describe the full payload that it stands for. A record
    cut off by the end of its file has neither.
    """
    pieces = stored(reachable(candidates(spark, path)).filter("record is not null"))
    records = pieces.filter("at = record")
    # Payloads that contain the magic came in several pieces. Those are fetched by their digests.
    broken = stored(
        pieces.join(records.filter("digest is null").select("file", "record"), ["file", "record"])
        .select("file", "record", "at", "piece_digest")
    )
    if not broken.isEmpty():
        texts = (
            spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("value").cast("binary").alias("bytes"), F.sha2(F.col("value").cast("binary"), 256).alias("piece_digest"))
            .join(broken.select("piece_digest").distinct(), "piece_digest", "left_semi")
            .dropDuplicates(["piece_digest"])
        )
        joined = F.array_join(F.transform(F.array_sort("parts"), lambda p: F.hex(p["bytes"])), MAGIC.encode().hex())
        mended = (
            broken.join(texts, "piece_digest").groupBy("file", "record").agg(F.collect_list(F.struct("at", "bytes")).alias("parts"))
            .select("file", "record", F.unhex(joined).alias("bytes"))
            .join(records.select("file", "record", "header_bytes", "is_http", "to_next"), ["file", "record"])
            .filter(F.octet_length("bytes") + len(MAGIC) == F.col("to_next"))
            .withColumn("block", F.expr(f"substring(bytes, header_bytes + {len(END) + 1}, octet_length(bytes) - header_bytes - {2 * len(END)})"))
            .withColumn("skip", F.when(F.col("is_http"), F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + len(END)).otherwise(0))
            .withColumn("payload", F.expr("substring(block, skip + 1, octet_length(block))"))
            .select("file", "record", F.sha2("payload", 256).alias("whole_digest"), F.octet_length("payload").cast("long").alias("whole_bytes"))
        )
        records = (
            records.join(mended, ["file", "record"], "left")
            .withColumn("digest", F.coalesce("digest", "whole_digest"))
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "whole_bytes"))
        )
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "file",
        "at",
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        F.when(revisit, F.regexp_replace("stated_digest", "^sha256:", "")).otherwise(F.col("digest")).alias("payload_digest"),
        F.when(revisit, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in a new folder under the checkpoint folder, and report what reading the archives finds.

    page_id, payload_bytes, payload_digest, record_type and refers_to (a
    revisit's response). Rows without id are archived with a null page_id.
    """
    pages = read_documents(spark, root, "pages").select("page_id", "url", "html")
    path = f"{checkpoint_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(pages, path)

    def page(uri: str) -> Column:
        return F.nullif(F.regexp_extract(uri, "^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)

    return read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
