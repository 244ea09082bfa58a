"""The counting job: tracked-hashtag counts per 20-second arrival batch.

For every arrival batch with input it publishes one message per tag seen
so far (zeros included), topic = tag without '#', value = the count as
UTF-8 decimal text.  Micro-batches need not line up with arrival batches:
the newest arrival batch of an epoch stays *pending* in the snapshot until
later input shows it is complete, so every batch is published once, with
its full counts.  ``finish`` publishes what is still pending when the
input is known to be complete (end of a backfill or test run).

State per epoch is a small table (bounded by tags x pending batches):
kind='seen' (hashtag, first batch), kind='pending' (sparse counts of
unpublished batches; hashtag NULL marks that lines arrived) and
kind='mark' (last published batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.payloads import encode_count
from tagtally.functions.tags import batch_of, tag_to_topic
from tagtally.operators import tags as tag_ops
from tagtally.operators.feed import forwarded
from tagtally.operators.tracks import TrackSet
from tagtally.streaming import snapshots
from tagtally.streaming.landing import run_foreach_batch

STATE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
])

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
    T.StructField("value", T.BinaryType()),
])

LATE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("value", T.StringType()),
])


class TagCountJob:
    """foreachBatch body of the counting job, with its folders.

    ``root`` holds ``published/`` (the message log, one folder per epoch),
    ``state/`` (snapshots) and ``late/`` (lines for batches already
    published, which are quarantined rather than published twice).
    """

    def __init__(self, root: str, tracks: TrackSet | None, tracks_df: DataFrame | None = None,
                 preview: bool = True, preview_rows: int = 20, hold: bool = False):
        """With ``hold`` nothing is published before ``finish``, so input may come in any order."""
        self.root = root
        self.tracks = tracks
        self.tracks_df = tracks_df
        self.preview = preview
        self.preview_rows = preview_rows
        self.hold = hold

    @property
    def published_root(self) -> str:
        return f"{self.root}/published"

    @property
    def state_root(self) -> str:
        return f"{self.root}/state"

    @property
    def late_root(self) -> str:
        return f"{self.root}/late"

    def _previous(self, spark: SparkSession, epoch: int) -> DataFrame:
        prev = snapshots.read_before(spark, self.state_root, epoch, STATE_SCHEMA)
        return prev if prev is not None else spark.createDataFrame([], STATE_SCHEMA)

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        self.process(lines, int(epoch_id))

    def process(self, lines: DataFrame, epoch: int, final: bool = False) -> None:
        spark = lines.sparkSession
        if not final and lines.isEmpty():
            # No input (e.g. a micro-batch Spark runs only to move the
            # watermark): nothing can change, and the next epoch reads the
            # newest snapshot before it, so no snapshot is written.
            return
        source = lines.persist()  # has no effect, and takes no more memory, on lines that are persisted already
        prev = self._previous(spark, epoch).persist()
        through = prev.where(F.col("kind") == "mark").agg(F.max("batch_id")).first()[0]
        lines = lines.withColumn("batch_id", batch_of(F.col("arrival_ts")))
        if through is not None:
            late = lines.where(F.col("batch_id") <= F.lit(through))
            snapshots.write(late.select("line_id", "arrival_ts", "batch_id", "value"), self.late_root, epoch)
            lines = lines.where(F.col("batch_id") > F.lit(through))

        fwd = forwarded(lines, self.tracks, self.tracks_df)
        sparse_new = tag_ops.batch_tag_counts(tag_ops.occurrences(fwd, self.tracks, self.tracks_df))
        markers = lines.select("batch_id").distinct().select(
            "batch_id", F.lit(None).cast("string").alias("hashtag"), F.lit(0).cast("bigint").alias("hashtag_count"))
        pending = (prev.where(F.col("kind") == "pending").select("batch_id", "hashtag", "hashtag_count")
                   .unionByName(sparse_new.select("batch_id", "hashtag", F.col("hashtag_count").cast("bigint")))
                   .unionByName(markers)
                   .groupBy("batch_id", "hashtag").agg(F.sum("hashtag_count").cast("bigint").alias("hashtag_count"))
                   ).persist()
        try:
            hi = pending.agg(F.max("batch_id")).first()[0]
            cutoff = hi if final else None if hi is None or self.hold else hi - 1
            ready = pending.where(F.col("batch_id") <= F.lit(cutoff)) if cutoff is not None else pending.limit(0)
            seen = (prev.where(F.col("kind") == "seen").select("hashtag", F.col("batch_id").alias("first_batch"))
                    .unionByName(tag_ops.first_seen(ready.where(F.col("hashtag").isNotNull()))
                                 .select("hashtag", "first_batch"))
                    .groupBy("hashtag").agg(F.min("first_batch").alias("first_batch"))).persist()
            batches = ready.where(F.col("hashtag").isNull()).select("batch_id")
            lo = batches.agg(F.min("batch_id")).first()[0]
            if lo is not None and seen.take(1):
                rows = tag_ops.zero_filled(ready.where(F.col("hashtag").isNotNull()), seen, lo, cutoff)
                rows = rows.join(batches, "batch_id", "left_semi")
                published = rows.select("batch_id", "hashtag", tag_to_topic(F.col("hashtag")).alias("topic"),
                                        "hashtag_count", encode_count(F.col("hashtag_count")).alias("value"))
                snapshots.write(published, self.published_root, epoch)
                if self.preview:
                    self._show(spark, epoch)
            new_through = cutoff if lo is not None else through
            state = (seen.select(F.lit("seen").alias("kind"), F.col("first_batch").alias("batch_id"), "hashtag",
                                 F.lit(None).cast("bigint").alias("hashtag_count"))
                     .unionByName(pending.where(F.col("batch_id") > F.lit(cutoff) if cutoff is not None else F.lit(True))
                                  .select(F.lit("pending").alias("kind"), "batch_id", "hashtag", "hashtag_count")))
            if new_through is not None:
                mark = spark.createDataFrame([("mark", int(new_through), None, None)], STATE_SCHEMA)
                state = state.unionByName(mark)
            snapshots.write(state.coalesce(1), self.state_root, epoch)
        finally:
            pending.unpersist()
            prev.unpersist()
            source.unpersist()

    def _show(self, spark: SparkSession, epoch: int) -> None:
        """Console preview of each batch of the epoch."""
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(snapshots.epoch_path(self.published_root, epoch))
        tag_ops.print_batches(published, self.preview_rows)

    def finish(self, spark: SparkSession) -> None:
        """Publish batches still pending, once the input is known to be complete."""
        epochs = snapshots.committed_epochs(spark, self.state_root)
        nxt = (epochs[-1] + 1) if epochs else 0
        empty = spark.createDataFrame([], "line_id bigint, arrival_ts timestamp, user_id bigint, value string")
        self.process(empty, nxt, final=True)

    def published(self, spark: SparkSession) -> DataFrame:
        return snapshots.read_all(spark, self.published_root, PUBLISHED_SCHEMA)


def count_stream(lines: DataFrame, job: TagCountJob, checkpoint: str, available_now: bool = True,
                 processing_time: str = "20 seconds"):
    """Start the counting job over a stream of feed lines, each of which counts once."""
    return run_foreach_batch(lines, job, checkpoint, available_now, processing_time, lines_once=True)


def running_totals_stream(published: DataFrame) -> DataFrame:
    """Running total per tag over a stream of published rows.

    Run it in ``complete`` output mode: each trigger emits every tag's sum
    so far.  The state is one row per tag, bounded by the track list.
    """
    return published.groupBy("hashtag").agg(F.sum("hashtag_count").cast("bigint").alias("running_count"))
