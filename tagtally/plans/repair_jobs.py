"""Jobs that put right what was landed or counted before: withdrawals, late tracks, doubled counts.

Each job writes its corrected table to a new folder under the shared checkpoint
folder, or to the counter table that the caller names, and returns its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.json_lines import is_post, json_long
from tagtally.functions.payloads import decode_count
from tagtally.functions.tags import batch_of, tag_to_topic
from tagtally.operators import counters as counter_ops
from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.plans.inputs import Inputs
from tagtally.sources.workspace import run_folder, written
from tagtally.streaming.counters import CounterTable


def without_withdrawn(feed: DataFrame) -> DataFrame:
    """Valid lines whose post no delete notice in the feed withdraws, whichever came first."""
    checked = feed_ops.checked(feed)
    withdrawn = (checked.select(json_long(F.col("doc"), "$.delete.status.id").alias("post_id"))
                 .where(F.col("post_id").isNotNull()).distinct())
    posts = (checked.where(is_post(F.col("doc")))
             .select(*feed_ops.LINE_COLUMNS, "user_id", json_long(F.col("doc"), "$.id").alias("post_id")))
    return feed_ops.once_per_line(posts.join(withdrawn, "post_id", "left_anti").drop("post_id"))


def withdraw_deleted_posts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The landed feed without withdrawn posts, written beside the hashtag totals of what remains.

    ``folder`` is a new folder for ``landed`` and ``totals``.
    """
    inp = Inputs(spark, tables_dir)
    folder = folder or run_folder(spark, "withdraw_deleted_posts")
    without_withdrawn(inp.feed).write.parquet(f"{folder}/landed")
    landed = spark.read.parquet(f"{folder}/landed")
    occurrences = tag_ops.occurrences(feed_ops.forwarded(landed, inp.tracks, inp.tracks_df), inp.tracks, inp.tracks_df)
    tag_ops.as_counters(tag_ops.tag_totals(occurrences)).write.parquet(f"{folder}/totals")
    return landed.select(*feed_ops.LINE_COLUMNS)


def missed_counts(inp: Inputs) -> DataFrame:
    """``tags, delta``: occurrences of each track in lines that arrived before the track was added.

    A track with an unknown start was always there and missed nothing.
    """
    starts = (inp.tracks_df.where(F.col("track").isNotNull()).groupBy(F.col("track").alias("tags"))
              .agg(F.min("added_ts").alias("start"), F.bool_or(F.col("added_ts").isNull()).alias("always"))
              .where("NOT always"))
    found = (tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df)
             .groupBy(tag_to_topic(F.col("hashtag")).alias("tags"), "arrival_ts").agg(F.count(F.lit(1)).alias("times")))
    return (found.join(starts, "tags").where(F.col("arrival_ts") < F.col("start"))
            .groupBy("tags").agg(F.sum("times").alias("delta")))


def backfill_new_tracks(spark: SparkSession, tables_dir: str, counter_table: str | None = None) -> DataFrame:
    """Counters after adding what later tracks missed, with the missed count of each.

    ``counter_table`` names the folder of a counter table to update; without it,
    a new one starts from the stored counters.  All tracks are added in one
    commit, which notes each track, so that another run adds none of them again.
    """
    inp = Inputs(spark, tables_dir)
    table = CounterTable(counter_table or run_folder(spark, "backfill_new_tracks"))
    if not table.versions(spark):
        table.load(spark, inp.counters)
    missed = missed_counts(inp).checkpoint()
    table.commit(spark, missed.select(F.concat(F.lit("backfill:"), "tags").alias("source"), F.lit(0).alias("partition"),
                                      F.lit(0).alias("offset"), "tags", "delta"))
    return (table.read(spark).join(missed, "tags", "left")
            .select("tags", F.coalesce("delta", F.lit(0)).cast("bigint").alias("missed"), "count"))


def clean_counts(messages: DataFrame) -> DataFrame:
    """One count per topic and batch from the records of overlapping and restarted producers.

    A batch is published right after it closes.  Producers that cover the same
    batch count the same feed, and one that started midway saw less of it, so
    the largest count is the full one.  Copies and retries cannot change it.
    """
    return (messages.select((batch_of(F.col("published_ts")) - 1).alias("batch_id"), "topic",
                            decode_count(F.col("value")).alias("delta"))
            .where(F.col("delta").between(0, counter_ops.INT32_MAX))
            .groupBy("batch_id", "topic").agg(F.max("delta").alias("hashtag_count")))


def reconcile_producer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean count log of all producers, written to a new folder."""
    return written(clean_counts(Inputs(spark, tables_dir).messages), "reconcile_producer_runs")
