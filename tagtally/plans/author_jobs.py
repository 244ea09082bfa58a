"""Jobs about authors: who uses which tracked tags, and how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.plans.inputs import Inputs

# Relative standard deviation asked of the distinct-author sketch (HyperLogLog++).
AUTHOR_SKETCH_RSD = 0.01


def _author_occurrences(inp: Inputs) -> DataFrame:
    """Tracked-tag occurrences with the line's decoded author (user.id)."""
    return tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df, keep=("user_id",))


def top_authors_per_tag(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each tag the k authors who used it most (ties by user_id).

    The row_number filter lets Spark cut each tag to its top k inside every
    task before the exchange, so a tag used by millions of authors moves
    only k rows per task.
    """
    occ = _author_occurrences(Inputs(spark, tables_dir)).where(F.col("user_id").isNotNull())
    per = occ.groupBy("hashtag", "user_id").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("hashtag").orderBy(F.desc("occurrences"), F.asc("user_id"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hashtag", "rank", "user_id", "occurrences"))


def distinct_authors_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors and distinct lines per tag."""
    occ = _author_occurrences(Inputs(spark, tables_dir))
    return occ.groupBy("hashtag").agg(F.count_distinct("user_id").alias("authors"),
                                      F.count_distinct("line_id").alias("lines"))


def approx_distinct_authors_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per tag estimated with a fixed-size HyperLogLog++ sketch."""
    occ = _author_occurrences(Inputs(spark, tables_dir))
    return occ.groupBy("hashtag").agg(
        F.approx_count_distinct("user_id", rsd=AUTHOR_SKETCH_RSD).cast("double").alias("authors_estimate"))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: lines, distinct posts, tracked-tag use and first/last arrival."""
    inp = Inputs(spark, tables_dir)
    posts = (feed_ops.decoded_posts(inp.feed).where(F.col("user_id").isNotNull())
             .select("line_id", "user_id", "post_id", "arrival_ts"))
    base = posts.groupBy("user_id").agg(
        F.count_distinct("line_id").alias("posts"), F.count_distinct("post_id").alias("distinct_posts"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    occ = (_author_occurrences(inp).where(F.col("user_id").isNotNull())
           .groupBy("user_id").agg(F.count(F.lit(1)).alias("occurrences")))
    return (base.join(occ, "user_id", "left")
            .select("user_id", "posts", "distinct_posts",
                    F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
                    "first_arrival", "last_arrival"))
