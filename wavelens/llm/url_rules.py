"""URL filters: block and allow rules matched to pages by a sorted sweep over reversed host names.

A host is keyed by its labels in reverse, each followed by a dot (``net.example.``). A rule's host
and all its subdomains then lie in one interval, from ``net.example.`` up to ``net.example/``,
because ``/`` directly follows ``.``. Intervals nest or are disjoint. Each interval edge carries the stack of rules
active from there on, and a sorted pass gives every host the stack of the last edge before it. Among the
active rules whose path starts the page's path, the longest wins.

Each distinct host is swept once, in one of ``lanes`` sorted passes picked by its hash, so neither
a host with a third of all pages nor a crowded domain gathers in one task. The rule edges are copied to each lane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 64


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(F.col(host), r"\.")), "."), F.lit("."))


def rule_edges(rules: DataFrame) -> DataFrame:
    """(key, stack): at each interval edge of the rules, the rules active from there on.

    Inside a rule's interval these are the rules of its host and of every domain above; past its
    end, those of the domains above.
    """
    hosts = rules.select("host").distinct().withColumn("key", host_key("host"))
    labels = F.split("host", r"\.")
    parents = hosts.select("key", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("up", "host"))
    entry = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"), F.concat("host", "path").alias("rule"), "path", "verdict")
    active = parents.join(rules, "host")
    opened = active.groupBy("key").agg(F.collect_set(entry).alias("stack"))
    above = active.groupBy("key").agg(F.collect_set(F.when(F.col("up") > 0, entry)).alias("stack"))
    closed = above.select(F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/")).alias("key"), "stack")
    return opened.unionByName(closed)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow", lanes: int = LANES) -> DataFrame:
    """One row per page: page_id, host, path, the winning rule or null, and its verdict or ``default``.

    ``rules`` has host, path and verdict. Null urls and those without ``://`` have an empty host and
    path and fit no rule. Among rules of equal length the one with the longer host wins, then the
    greater text. Repeated rules and pages are harmless; each page row gets its own verdict.
    """
    rules = rules.select("host", "path", "verdict").where("host <> '' AND path IS NOT NULL AND verdict IS NOT NULL")
    seen = pages.select(F.col(page_id).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    hosts = seen.select("host").distinct().select("host", host_key("host").alias("key"), F.pmod(F.xxhash64("host"), F.lit(lanes)).alias("lane"))
    edges = rule_edges(rules).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    sweep = Window.partitionBy("lane").orderBy("key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = hosts.unionByName(edges, allowMissingColumns=True).withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
    stacks = swept.where("host IS NOT NULL").select("host", "active")
    best = F.array_max(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])))
    judged = seen.join(stacks, "host", "left").withColumn("best", best)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
