"""URL allow and block lists matched by hashed host and path expressions.

A rule names a host and a path. It fits that host and its subdomains, for
URLs whose path starts with the rule's; of several the longest decides. Every
URL is expanded into the expressions that could be rules, its host suffixes
each with its path prefixes, and joined to the rules on the first digits of
the expression's hash. The full hash then confirms the match, so the join key
stays short however long hosts and paths are.

Equal URLs are judged once. One expression, such as a top-level domain, may
belong to a large share of all URLs: Spark broadcasts short rule lists and
splits the skewed partitions of the join for long ones.

The host of a null URL, or of one without ``://``, is empty, as is its path;
no rule fits it. With no rules every URL gets the default verdict. Rules that
are repeated or contradict each other count once, and ``block`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8
HOST = r"^(?s).*?://([^/?#]*)"
PATH = r"^(?s).*?://[^/?#]*([^?#]*)"


def host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for null or without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PATH, 1)


def _digest(host_part: Column, path_part: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host_part, path_part), 256)


def _expressions(hosts: Column, paths: Column, most_labels: int, path_lengths: list[int]) -> Column:
    """Host suffixes at label borders, each with path prefixes that end in ``/``
    or have a length at which some rule ends otherwise."""
    longest = max(path_lengths)
    odd_lengths = F.array(*[F.lit(n) for n in path_lengths])
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(F.split(hosts, r"\.")), F.lit(most_labels))),
        lambda n: F.call_function("substring_index", hosts, F.lit("."), -n))
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.least(F.length(paths), F.lit(longest))),
                 lambda n: (F.substring(paths, n, F.lit(1)) == "/") | F.array_contains(odd_lengths, n)),
        lambda n: F.substring(paths, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(
        prefixes, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. Columns of
    ``pages`` with the names of the added ones are replaced.
    """
    parsed = pages.withColumns({"host": host(F.col(url)), "path": path(F.col(url))}).drop("rule", "verdict")
    listed = (rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("digest", _digest(F.col("host"), F.col("path")))
              .select("verdict", "digest", F.substring("digest", 1, PREFIX_DIGITS).alias("short")))
    # As many numbers as the longest rule path has characters, at most.
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.length("path")).alias("longest"),
        F.collect_set(F.when(~F.endswith("path", F.lit("/")), F.length("path"))).alias("lengths")).first()
    if shape["labels"] is None:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    lengths = sorted({*shape["lengths"], shape["longest"]})

    expanded = (parsed.select("host", "path").where(F.col("host") != "").distinct()
                .withColumn("e", F.explode(_expressions(F.col("host"), F.col("path"), shape["labels"], lengths)))
                .withColumn("full", _digest(F.col("e.host"), F.col("e.path")))
                .withColumn("short", F.substring("full", 1, PREFIX_DIGITS)))
    rule = F.concat("e.host", "e.path")
    best = (expanded.join(listed, "short").where(F.col("full") == F.col("digest"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule).alias("length"), F.length("e.host").alias("host_length"),
                                F.col("verdict"), rule.alias("rule"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return (parsed.join(best, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))
