"""Jobs about arrival timing, feed health and redelivered posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.tags import batch_of, batch_start
from tagtally.functions.times import parse_created_at, seconds_between
from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators.redelivery import kept_first_deliveries
from tagtally.plans.inputs import Inputs


def _posts_with_lag(inp: Inputs) -> DataFrame:
    posts = feed_ops.decoded_posts(inp.feed).select("line_id", "arrival_ts", "post_id", "created_at")
    created = parse_created_at(F.col("created_at"))
    return feed_ops.once_per_line(posts).select(
        "line_id", "arrival_ts", "post_id", batch_of(F.col("arrival_ts")).alias("batch_id"),
        created.alias("created_ts"), seconds_between(F.col("arrival_ts"), created).alias("lag_s"))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: valid posts, unparsable creation times, late (>60 s) and ahead posts, max lag."""
    posts = _posts_with_lag(Inputs(spark, tables_dir))
    return posts.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("created_ts").isNull(), 1)).alias("unparsed"),
        F.count(F.when(F.col("lag_s") > 60, 1)).alias("late"),
        F.count(F.when(F.col("lag_s") < 0, 1)).alias("ahead"),
        F.max("lag_s").alias("max_lag"))


def late_post_report(spark: SparkSession, tables_dir: str, threshold_s: float = 600.0) -> DataFrame:
    """Posts that arrived more than ``threshold_s`` seconds after they were created."""
    posts = _posts_with_lag(Inputs(spark, tables_dir))
    return (posts.where(F.col("lag_s") > threshold_s)
            .select("line_id", "post_id", "created_ts", "arrival_ts", "lag_s"))


def _lines_per_batch(inp: Inputs) -> DataFrame:
    """Distinct lines per batch over the whole span, empty batches with 0."""
    per = (inp.feed.select("line_id", batch_of(F.col("arrival_ts")).alias("batch_id"))
           .groupBy("batch_id").agg(F.count_distinct("line_id").alias("lines")))
    return (inp.all_batches().join(per, "batch_id", "left")
            .select("batch_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive batches in which no line arrived.

    The window runs over the per-batch table, whose size is set by the time
    span (one row per 20 s), not by the number of lines.
    """
    idle = _lines_per_batch(Inputs(spark, tables_dir)).where(F.col("lines") == 0)
    run = F.col("batch_id") - F.row_number().over(Window.orderBy("batch_id"))
    runs = (idle.withColumn("_run", run).groupBy("_run")
            .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")))
    return runs.select("first_batch", "last_batch",
                       (F.col("last_batch") - F.col("first_batch") + 1).alias("batches"),
                       batch_start(F.col("first_batch")).alias("gap_start"))


def batch_volume_anomalies(spark: SparkSession, tables_dir: str, lookback: int = 30,
                           sigmas: float = 3.0) -> DataFrame:
    """Batches whose line count is more than ``sigmas`` standard deviations from
    the mean of the previous ``lookback`` batches (population deviation)."""
    per = _lines_per_batch(Inputs(spark, tables_dir))
    w = Window.orderBy("batch_id").rowsBetween(-lookback, -1)
    stats = per.select("batch_id", "lines", F.count(F.lit(1)).over(w).alias("_n"),
                       F.avg("lines").over(w).alias("mean"), F.stddev_pop("lines").over(w).alias("sd"))
    return (stats.where((F.col("_n") == lookback) & (F.col("sd") > 0)
                        & (F.abs(F.col("lines") - F.col("mean")) > F.lit(sigmas) * F.col("sd")))
            .select("batch_id", "lines", F.col("mean").cast("double"), F.col("sd").cast("double")))


def duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts delivered under two or more distinct line ids."""
    posts = (feed_ops.decoded_posts(Inputs(spark, tables_dir).feed)
             .where(F.col("post_id").isNotNull()).select("post_id", "line_id", "arrival_ts"))
    return (posts.groupBy("post_id").agg(F.count_distinct("line_id").alias("deliveries"),
                                         F.min("arrival_ts").alias("first_arrival"),
                                         F.max("arrival_ts").alias("last_arrival"))
            .where(F.col("deliveries") >= 2))


def deduplicated_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag totals over forwarded lines, each post counted at its kept deliveries only."""
    inp = Inputs(spark, tables_dir)
    kept = kept_first_deliveries(feed_ops.decoded_posts(inp.feed)
                                 .select("line_id", "post_id", "arrival_ts"))
    # The tags of a line are found first, so that the join moves them and not the whole lines.
    used = tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df)
    return tag_ops.as_counters(tag_ops.tag_totals(used.join(kept.select("line_id"), "line_id", "left_semi")))
