"""Allowing and blocking web pages by rules on hosts and paths.

A rule such as ``example.org/shop/`` fits its host, all subdomains and every
path that starts like its own.  Each URL is expanded into the host suffixes and
path prefixes that a rule could name, judging by its number of labels and its length.  Expressions and rules meet in an
equi-join on short hash prefixes; full digests then confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z in lower case, port and login included; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL, up to its query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def label_count(host: str) -> Column:
    """Number of a host's labels, the parts between its dots."""
    return F.length(host) - F.length(F.replace(F.col(host), F.lit("."))) + 1


def split_rules(rules: DataFrame) -> DataFrame:
    """Rules with ``rule`` (host, then path) and ``verdict`` as host, path, digest and short hash.

    Rules that are null or lack a host are left out.  Of several verdicts on one
    rule, ``block`` counts.
    """
    at = F.locate("/", "rule")
    host = F.when(at > 0, F.substring("rule", F.lit(1), at - 1)).otherwise(F.col("rule"))
    rules = rules.where("rule is not null and verdict is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("host", host).where("host != ''")
    rules = rules.withColumn("path", F.expr("substring(rule, length(host) + 1)"))
    digest = F.sha2(F.concat_ws("\n", "host", "path"), 256)
    return rules.select("rule", "verdict", label_count("host").alias("labels"), F.length("path").alias("path_length"), digest.alias("digest")).withColumn(
        "short", F.substring("digest", 1, PREFIX_DIGITS)
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge each page by the longest rule that fits its URL.

    ``rules`` has the text columns ``rule`` and ``verdict`` (``allow`` or
    ``block``).  Returns one row per page: ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict`` (``allow`` if none fits).
    Between rules of equal length the one with the longer host wins.  A null
    URL, or one without ``://``, has an empty host that no rule fits.  Ids may be
    repeated or null: host and path alone decide.  Extra columns are ignored.
    """
    known = split_rules(rules)
    # Only shapes that occur in rules can match: a short list, whatever the number of rules and the length of hosts.
    found = known.select("labels", "path_length").distinct().collect()
    shapes = F.array(*(F.struct(F.lit(r[0]).alias("labels"), F.lit(r[1]).alias("length")) for r in found)).cast("array<struct<labels:int,length:int>>")
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    expressions = (
        urls.where("host != ''")
        .withColumns({"labels": label_count("host"), "path_length": F.length("path")})
        .withColumn("shape", F.explode(F.filter(shapes, lambda s: (s["labels"] <= F.col("labels")) & (s["length"] <= F.col("path_length")))))
        .withColumns({"suffix": F.expr("substring_index(host, '.', -shape.labels)"), "prefix": F.expr("substring(path, 1, shape.length)")})
        .select("host", "path", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("full"))
        .withColumn("short", F.substring("full", 1, PREFIX_DIGITS))
    )
    hits = expressions.join(known, "short").where("full = digest")
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("length"), (-F.col("path_length")).alias("host_first"), "rule", "verdict")).alias("best")
    )
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")
    )
