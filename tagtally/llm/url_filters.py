"""Allow and block rules for URLs, found by joins on short hash prefixes.

A rule names a host and a path, such as ``example.com/en/``.  It fits a URL if
the URL's host is that host or a subdomain of it and the URL's path starts with
the rule's path.  The longest fitting rule decides.

Every URL is expanded into expressions: each suffix of its host with each
prefix of its path that ends in a slash.  Rules are keyed by the same kind of
expression.  Both sides meet in an equi-join on the first four bytes of the
expression's SHA-256; the full digest then confirms the match, and the rest of
the rule's path is compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.sources.tables import table_path

#: Host, path and verdict of each rule that the crawl filter applies.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Verdict on URLs that no rule fits.
NO_RULE = "allow"

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parts(text: Column, mark: str) -> Column:
    return F.split(text, f"[{mark}]", -1)


def _host_suffixes(host: Column, deepest: int) -> Column:
    labels = _parts(host, ".")
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_prefixes(path: Column, deepest: int) -> Column:
    """Prefixes ending in a slash, and the empty one."""
    pieces = _parts(path, "/")
    return F.transform(F.sequence(F.lit(0), F.least(F.size(pieces) - 1, F.lit(deepest))),
                       lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(pieces, 1, n), "/"), F.lit("/")))
                       .otherwise(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The deciding rule of each different URL: ``url, rule, verdict``; URLs without a rule are left out.

    ``urls`` has a column ``url``; ``rules`` has ``host``, ``path`` and
    ``verdict``.  Repeated URLs and rules count once, and null hosts, paths and
    URLs fit nothing.  Of two equally long rules the one with the longer host
    decides; if one rule has two verdicts, ``block`` does.
    """
    keyed = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .select(F.translate("host", CAPITALS, SMALL).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
             .withColumn("digest", _digest(F.concat("rule_host", F.lit("\n"), F.regexp_extract("rule_path", "(?s)^(.*/)?", 0))))
             .withColumn("short", F.substring("digest", 1, 8)))
    depth = keyed.agg(F.max(F.size(_parts(F.col("rule_host"), "."))).alias("host"),
                      F.max(F.size(_parts(F.col("rule_path"), "/"))).alias("path")).first()
    expressions = (
        urls.select("url").where(F.col("url").isNotNull()).distinct()
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), depth["host"] or 1)))
        .withColumn("prefix", F.explode(_path_prefixes(F.col("path"), depth["path"] or 0)))
        .select("url", "path", _digest(F.concat("suffix", F.lit("\n"), "prefix")).alias("url_digest"))
        .withColumn("short", F.substring("url_digest", 1, 8)))
    fitting = expressions.join(keyed, "short").where(
        (F.col("digest") == F.col("url_digest")) & F.expr("startswith(path, rule_path)"))
    rank = F.struct((F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
                    F.col("verdict"), F.concat("rule_host", "rule_path").alias("rule"))
    return (fitting.groupBy("url").agg(F.max(rank).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the crawl rules: ``page_id, host, path, rule, verdict``."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return (pages.join(judge_urls(pages, rules), "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    "rule", F.coalesce("verdict", F.lit(NO_RULE)).alias("verdict")))
