"""Jobs over the raw feed: validation, decoding, relay filters and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.tags import is_tag
from tagtally.functions.text import space_tokens
from tagtally.functions.times import utc_hour
from tagtally.operators import feed as feed_ops
from tagtally.operators.schema_profile import schema_profile
from tagtally.operators.tracks import distinct_tracks
from tagtally.plans.inputs import Inputs
from tagtally.sources.workspace import written


def valid_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are one strict JSON object holding both text and created_at."""
    return feed_ops.valid_lines(Inputs(spark, tables_dir).feed)


def rejected_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every other line, with the reason (not_json, not_object or missing_keys), written to a quarantine table."""
    return written(feed_ops.rejected_lines(Inputs(spark, tables_dir).feed), "rejected_feed_lines")


def parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed top-level fields of every valid line."""
    return feed_ops.parse_posts(Inputs(spark, tables_dir).feed)


def encode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid post as a two-field JSON message (text, created_at)."""
    return feed_ops.encode_posts(Inputs(spark, tables_dir).feed)


def project_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two fields of every valid post that a relay message carries: text and created_at."""
    return feed_ops.project_posts(Inputs(spark, tables_dir).feed).select("text", "created_at")


def english_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines whose declared language is exactly "en"."""
    return feed_ops.english_posts(Inputs(spark, tables_dir).feed)


def keyword_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts with a tracked keyword as a whole word, and the keywords matched."""
    inp = Inputs(spark, tables_dir)
    return feed_ops.keyword_posts(inp.feed, inp.tracks, inp.tracks_df)


def keyword_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts matched by each distinct track, 0 for tracks matching nothing."""
    inp = Inputs(spark, tables_dir)
    matched = feed_ops.keyword_posts(inp.feed, inp.tracks, inp.tracks_df)
    per_track = (matched.select(F.explode("matched").alias("track"))
                 .groupBy("track").agg(F.count(F.lit(1)).alias("posts")))
    return (distinct_tracks(inp.tracks_df).join(per_track, "track", "left")
            .select("track", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def relay_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay: valid English posts matching a tracked keyword, lines unchanged."""
    inp = Inputs(spark, tables_dir)
    return feed_ops.relay_forward(inp.feed, inp.tracks, inp.tracks_df)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line cut at single spaces."""
    return feed_ops.tokenize_lines(Inputs(spark, tables_dir).feed)


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded text of every valid post cut at single spaces."""
    return feed_ops.tokenize_text(Inputs(spark, tables_dir).feed)


def _valid_lines(feed: DataFrame) -> DataFrame:
    return feed_ops.checked(feed).where(feed_ops.is_post(F.col("doc")))


def hash_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw token containing '#' in valid lines: occurrences and lines."""
    lines = feed_ops.hash_tokens_of_lines(_valid_lines(Inputs(spark, tables_dir).feed))
    # Each line gives one row per spelling, so a single sum by token tells both numbers.
    used = F.transform(F.array_distinct("tokens"), lambda t: F.struct(
        t.alias("token"), F.size(F.filter("tokens", lambda other: other == t)).alias("times")))
    return (lines.select(F.inline(used)).groupBy("token")
            .agg(F.sum("times").alias("occurrences"), F.count(F.lit(1)).alias("lines")))


def classify_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw token of valid lines labelled tracked tag, 'nonTag' or NULL."""
    inp = Inputs(spark, tables_dir)
    lines = feed_ops.once_per_line(_valid_lines(inp.feed).select("line_id", "value"))
    counts = (lines.select(F.explode(space_tokens(F.col("value"))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    if inp.tracks is not None:
        tracked = inp.tracks.tag_filter(F.col("token"))
        counts = counts.withColumn("_tracked", tracked)
    else:
        from tagtally.operators.tracks import tag_frame
        tags = tag_frame(inp.tracks_df).select(F.col("hashtag").alias("token"), F.lit(True).alias("_tracked"))
        counts = counts.join(tags, "token", "left")
    label = (F.when(F.coalesce(F.col("_tracked"), F.lit(False)), F.col("token"))
             .when(is_tag(F.col("token")), F.lit("nonTag")))
    return counts.select("token", label.alias("label"), "occurrences")


def untracked_hashtags_top(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most used '#' tokens of English post text that are not tracked tags."""
    inp = Inputs(spark, tables_dir)
    posts = feed_ops.decoded_posts(inp.feed).where(feed_ops.is_english(F.col("lang")))
    toks = (feed_ops.hash_tokens_of_lines(posts, "text").select(F.explode("tokens").alias("token"))
            .where(F.col("token").startswith("#") & (F.length("token") > 1)))
    if inp.tracks is not None:
        toks = toks.where(~inp.tracks.tag_filter(F.col("token")))
    else:
        from tagtally.operators.tracks import tag_frame
        toks = toks.join(tag_frame(inp.tracks_df).withColumnRenamed("hashtag", "token"), "token", "left_anti")
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(k)
    w = Window.orderBy(F.desc("occurrences"), F.asc("token"))
    return top.select(F.row_number().over(w).alias("rank"), "token", "occurrences")


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per hour of arrival and reason."""
    rejected = feed_ops.rejected_lines(Inputs(spark, tables_dir).feed)
    return (rejected.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts per hour of arrival and declared language (NULL groups the rest)."""
    posts = feed_ops.parse_posts(Inputs(spark, tables_dir).feed)
    return (posts.groupBy(utc_hour(F.col("arrival_ts")).alias("hour"), "lang")
            .agg(F.count(F.lit(1)).alias("posts")))


def feed_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the feed's JSON objects with its types, to notice what the provider adds, drops or changes."""
    return schema_profile(Inputs(spark, tables_dir).feed)
