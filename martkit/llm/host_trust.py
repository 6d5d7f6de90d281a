"""URL filtering by rules, and by trust that spreads over links where no rule speaks.

Hosts whose pages are mostly allowed by rules are trusted seeds; trust flows
along links, since good sites rarely link to bad ones. Hosts whose pages are
mostly blocked are distrusted seeds; distrust flows against the links, to the
sites that point there. Both are personalised PageRanks over host edges. A
host with more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.common import read_documents, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
# (verdict, host, start of the path); a rule also holds for subdomains, and the longest that fits decides.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct of the longest fitting rule (``rule``, ``verdict``), null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target) for each pair of different hosts of which a page of the first links to the second.

    ``pages`` has host and html. Relative links stay on their host and give no edge.
    """
    links = pages.select(
        F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target")
    )
    target = F.translate(F.regexp_replace("target", r"^[^@]*@|:\d*$", ""), UPPER, LOWER)
    return links.withColumn("target", target).filter("source != '' and target != '' and source != target").distinct()


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(kind, host, score): personalised PageRank of each kind of seed over its own edges.

    ``edges`` has kind, source and target; ``seeds`` kind and host. Each
    kind's seeds share a score of one, so single scores shrink as seeds are
    added. Repeats until no new host is reached and no score changes by more
    than ``tolerance`` of itself; a host without edges out passes nothing on.
    """
    totals = seeds.groupBy("kind").agg(F.count("*").alias("n"))
    start = seeds.join(totals, "kind").select("kind", "host", ((1 - damping) / F.col("n")).alias("base"))
    shares = stored(edges.join(edges.groupBy("kind", "source").agg((damping / F.count("*")).alias("share")), ["kind", "source"]))
    start = stored(start)
    scores = start.select("kind", "host", F.col("base").alias("score"))
    while not shares.isEmpty():
        given = scores.withColumnRenamed("host", "source").join(shares, ["kind", "source"])
        parts = given.select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        new = stored(parts.unionByName(start.withColumnRenamed("base", "score")).groupBy("kind", "host").agg(F.sum("score").alias("score")))
        old = scores.withColumnRenamed("score", "old")
        changed = F.col("old").isNull() | (F.abs(F.col("score") - F.col("old")) > tolerance * F.col("score"))
        moving = not new.join(old, ["kind", "host"], "left").filter(changed).isEmpty()
        scores = new
        if not moving:
            break
    return scores


def blocked_hosts(pages: DataFrame, ratio: float = 1.0) -> DataFrame:
    """Hosts with more than ``ratio`` times as much distrust as trust. ``pages`` has host, html and the rules' verdict."""
    share = lambda verdict: F.avg(F.coalesce(F.col("verdict") == verdict, F.lit(False)).cast("int"))
    judged = stored(pages.filter("host != ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")))
    seeds = judged.select("host", F.explode(F.array(*[F.when(F.col(k) > 0.5, F.lit(k)) for k in ("trust", "distrust")])).alias("kind"))
    edges = stored(host_edges(pages))
    both = edges.withColumn("kind", F.lit("trust")).unionByName(
        edges.select(F.col("target").alias("source"), F.col("source").alias("target"), F.lit("distrust").alias("kind"))
    )
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    scores = propagate(both, seeds.filter("kind is not null")).groupBy("host")
    return scores.agg(total("trust").alias("trust"), total("distrust").alias("distrust")).filter(F.col("distrust") > ratio * F.col("trust")).select("host")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    Without a rule the host's standing in the link graph decides. Pages
    without a host, and hosts no seed's links reach, are allowed.
    """
    pages = read_documents(spark, root, "pages")
    host, path = host_and_path("url")
    parts = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("found", rule_for(F.col("host"), F.col("path"))).select("page_id", "html", "host", "path", "found.*")
    blocked = stored(blocked_hosts(judged)).withColumn("standing", F.lit("block"))
    return judged.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "standing", F.lit("allow")).alias("verdict")
    )
