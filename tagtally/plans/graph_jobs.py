"""Connected groups: communities of tracked tags, and threads of posts that quote one another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.json_lines import json_long
from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators.components import connected_components
from tagtally.plans.inputs import Inputs
from tagtally.sources.workspace import shared_root


def tag_cooccurrence_communities(spark: SparkSession, tables_dir: str, min_lines: int = 5) -> DataFrame:
    """Each tag that occurs, its community (smallest tag of its component) and the component size."""
    inp = Inputs(spark, tables_dir)
    hits = tag_ops.line_hits(inp.forwarded(), inp.tracks, inp.tracks_df).persist()
    nodes = hits.select(F.explode("hits").alias("node")).distinct()
    edges = (tag_ops.cooccurrence(hits).where(F.col("lines") >= min_lines)
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    groups = connected_components(edges)
    # A tag without any link is a community of its own.
    comp = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = comp.groupBy("component").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("size"))
    return comp.join(named, "component").select(F.col("node").alias("hashtag"), "community", "size")


def quote_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts joined by quotes, directly or through others: one row per thread of two or more posts.

    ``thread`` is its smallest post id.  ``posts`` also counts quoted posts that
    the feed never delivered; authors, arrivals and tracked hashtags come from
    the delivered ones.  The narrow post rows are written to the checkpoint
    folder once, for the links and for the summaries.
    """
    inp = Inputs(spark, tables_dir)
    shared_root(spark)
    posts = (feed_ops.decoded_posts(inp.feed).where(F.col("post_id").isNotNull())
             .select("arrival_ts", F.col("post_id").alias("node"), "user_id",
                     json_long(F.col("doc"), "$.quoted.id").alias("quoted")).checkpoint())
    members = connected_components(posts.select("node", "quoted"))
    threads = members.groupBy("component").agg(F.min("node").alias("thread"), F.count(F.lit(1)).alias("posts"))
    delivered = posts.join(members, "node").groupBy("component").agg(
        F.count_distinct("user_id").alias("authors"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    hits = tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df, keep=("post_id",))
    tags = (hits.join(members, hits["post_id"] == members["node"]).groupBy("component")
            .agg(F.array_sort(F.collect_set("hashtag")).alias("hashtags")))
    return threads.join(delivered, "component").join(tags, "component", "left").select(
        "thread", "posts", "authors", "first_arrival", "last_arrival",
        F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags"))
