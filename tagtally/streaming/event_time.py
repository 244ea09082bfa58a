"""Tracked-tag counts per minute of post creation time, with a watermark.

Arrival batches are processed in order.  The watermark of a batch is the
largest creation time among forwarded posts of all earlier batches minus
the allowed lateness (10 minutes); occurrences of a post created before
it are dropped.  Micro-batches need not line up with arrival batches: counts
stay pending until later input shows that their arrival batch is complete,
so only truly earlier batches set its watermark.  A window is emitted once
the watermark passes its end, after which no post can change it.
``EventTimeCountJob.finish`` takes in what is pending and emits the windows
still open when the input is known to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.tags import batch_of
from tagtally.functions.times import parse_created_at
from tagtally.operators import tags as tag_ops
from tagtally.operators.feed import forwarded
from tagtally.operators.tracks import TrackSet
from tagtally.streaming import snapshots

LATENESS_SECONDS = 600
WINDOW_SECONDS = 60

STATE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
])

_PENDING = ["batch_id", "event_ts", "hashtag", "hashtag_count"]

OUT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
])


def timed_posts(lines: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None) -> DataFrame:
    """Forwarded lines with a parsable creation time, event_ts, and only the columns that counting needs."""
    # The one-row inline makes sure that each time is parsed once, not in the filter and for the output again.
    parsed = F.struct(parse_created_at(F.col("created_at")).alias("event_ts"))
    return (forwarded(lines, tracks, tracks_df)
            .select("line_id", "arrival_ts", "batch_id", "value", F.inline(F.array(parsed)))
            .where(F.col("event_ts").isNotNull()))


def timed_counts(posts: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None) -> DataFrame:
    """Occurrences per arrival batch, creation time and tag; a row without a tag has the batch's latest creation time."""
    occ = tag_ops.occurrences(posts, tracks, tracks_df, keep=("event_ts",))
    counts = occ.groupBy("batch_id", "event_ts", "hashtag").agg(F.count(F.lit(1)).cast("bigint").alias("hashtag_count"))
    latest = posts.groupBy("batch_id").agg(F.max("event_ts").alias("event_ts")).select(
        "batch_id", "event_ts", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("bigint").alias("hashtag_count"))
    return counts.unionByName(latest)


def watermarked_counts(timed: DataFrame, prior_max=None, lateness_s: int = LATENESS_SECONDS) -> DataFrame:
    """Counts per (window_start, hashtag) of ``timed_counts`` rows that pass each batch's watermark.

    The rows hold whole arrival batches, and ``prior_max`` is the largest creation
    time before them.  The per-batch maxima form a table with one row per arrival
    batch, so the running maximum over it is bounded by the time span, not by the feed.
    """
    per_batch = timed.groupBy("batch_id").agg(F.max("event_ts").alias("bmax"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("bmax").over(earlier)
    if prior_max is not None:
        seen = F.greatest(seen, F.lit(prior_max).cast("timestamp"))
    marks = per_batch.select("batch_id", (seen - F.make_interval(secs=F.lit(lateness_s))).alias("wm"))
    kept = timed.where(F.col("hashtag").isNotNull()).join(marks, "batch_id").where(
        F.col("wm").isNull() | (F.col("event_ts") >= F.col("wm")))
    start = F.window("event_ts", f"{WINDOW_SECONDS} seconds").start
    return (kept.groupBy(start.alias("window_start"), "hashtag")
            .agg(F.sum("hashtag_count").cast("bigint").alias("hashtag_count")))


class EventTimeCountJob:
    """foreachBatch body of the event-time counts, with its folders.

    ``root`` holds ``windows/`` (emitted counts), ``state/`` (snapshots) and
    ``late/`` (lines for arrival batches that were already taken as complete).
    """

    def __init__(self, root: str, tracks: TrackSet | None, tracks_df: DataFrame | None = None,
                 lateness_s: int = LATENESS_SECONDS, hold: bool = False):
        """With ``hold`` no batch is taken as complete before ``finish``, so input may come in any order."""
        self.root = root
        self.tracks = tracks
        self.tracks_df = tracks_df
        self.lateness_s = lateness_s
        self.hold = hold

    @property
    def out_root(self) -> str:
        return f"{self.root}/windows"

    @property
    def state_root(self) -> str:
        return f"{self.root}/state"

    @property
    def late_root(self) -> str:
        return f"{self.root}/late"

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        self.process(lines, int(epoch_id))

    def process(self, lines: DataFrame, epoch: int, final: bool = False) -> None:
        spark = lines.sparkSession
        if not final and lines.isEmpty():
            return
        prev = snapshots.read_before(spark, self.state_root, epoch, STATE_SCHEMA)
        if prev is None:
            prev = spark.createDataFrame([], STATE_SCHEMA)
        prev = prev.persist()
        prior_max = prev.where(F.col("kind") == "max").agg(F.max("window_start")).first()[0]
        through = prev.where(F.col("kind") == "mark").agg(F.max("batch_id")).first()[0]
        lines = lines.withColumn("batch_id", batch_of(F.col("arrival_ts")))
        if through is not None:
            late = lines.where(F.col("batch_id") <= F.lit(through))
            snapshots.write(late.select("line_id", "arrival_ts", "batch_id", "value"), self.late_root, epoch)
            lines = lines.where(F.col("batch_id") > F.lit(through))
        posts = timed_posts(lines, self.tracks, self.tracks_df).persist()
        pending = (prev.where(F.col("kind") == "pending").withColumnRenamed("window_start", "event_ts").select(*_PENDING)
                   .unionByName(timed_counts(posts, self.tracks, self.tracks_df))
                   .groupBy("batch_id", "event_ts", "hashtag")
                   .agg(F.sum("hashtag_count").cast("bigint").alias("hashtag_count"))).persist()
        try:
            newest = pending.agg(F.max("batch_id")).first()[0]
            cutoff = newest if final else None if newest is None or self.hold else newest - 1
            complete = F.col("batch_id") <= F.lit(cutoff) if cutoff is not None else F.lit(False)
            ready = pending.where(complete)
            new = watermarked_counts(ready, prior_max, self.lateness_s)
            open_ = (prev.where(F.col("kind") == "open").select("window_start", "hashtag", "hashtag_count")
                     .unionByName(new).groupBy("window_start", "hashtag")
                     .agg(F.sum("hashtag_count").cast("bigint").alias("hashtag_count"))).persist()
            batch_max = ready.agg(F.max("event_ts")).first()[0]
            maxes = [m for m in (prior_max, batch_max) if m is not None]
            top = max(maxes) if maxes else None
            if final:
                done = F.lit(True)
            elif top is None:
                done = F.lit(False)
            else:
                wm = F.lit(top).cast("timestamp") - F.make_interval(secs=F.lit(self.lateness_s))
                done = (F.col("window_start") + F.make_interval(secs=F.lit(WINDOW_SECONDS))) <= wm
            snapshots.write(open_.where(done), self.out_root, epoch)
            state = open_.where(~done).select(F.lit("open").alias("kind"), F.lit(None).cast("bigint").alias("batch_id"),
                                              "window_start", "hashtag", "hashtag_count")
            state = state.unionByName(pending.where(~complete).select(
                F.lit("pending").alias("kind"), "batch_id", F.col("event_ts").alias("window_start"), "hashtag", "hashtag_count"))
            marks = [("max", None, top, None, None)] if top is not None else []
            if cutoff is not None or through is not None:
                marks.append(("mark", max(b for b in (cutoff, through) if b is not None), None, None, None))
            snapshots.write(state.unionByName(spark.createDataFrame(marks, STATE_SCHEMA)), self.state_root, epoch)
            open_.unpersist()
        finally:
            pending.unpersist()
            posts.unpersist()
            prev.unpersist()

    def finish(self, spark: SparkSession) -> None:
        epochs = snapshots.committed_epochs(spark, self.state_root)
        empty = spark.createDataFrame([], "line_id bigint, arrival_ts timestamp, user_id bigint, value string")
        self.process(empty, (epochs[-1] + 1) if epochs else 0, final=True)

    def windows(self, spark: SparkSession) -> DataFrame:
        return snapshots.read_all(spark, self.out_root, OUT_SCHEMA)
