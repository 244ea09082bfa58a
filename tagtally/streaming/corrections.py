"""Counts per minute of creation, published as minutes close and corrected ever after.

An occurrence is published with the arrival batch in which its minute ends, or
with its own if it comes later.  The output is a change log: each row says what
was published for a minute and tag before, and what holds now.  Whoever adds up
the differences has the right counts at any time, whatever comes late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.tags import BATCH_SECONDS, batch_of, tag_to_topic
from tagtally.functions.times import parse_created_at
from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators.tracks import TrackSet
from tagtally.streaming import snapshots
from tagtally.streaming.counters import CounterTable
from tagtally.streaming.seen_lines import SeenLines

CHANGES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("minute_start", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("old_count", T.LongType()),
    T.StructField("new_count", T.LongType()),
])

# Counts still to be published, and in ``batch_id`` of the row without a tag the last batch that was.
WAITING_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("minute_start", T.TimestampType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("times", T.LongType()),
])

KEYS = ["minute_start", "hashtag"]


def closing_batch(minute_start):
    """The arrival batch in which a minute ends."""
    return F.floor(F.unix_micros(minute_start) / (BATCH_SECONDS * 1_000_000)) + 60 // BATCH_SECONDS - 1


class MinuteChanges:
    """foreachBatch body; ``root`` holds the change log, the counters made from it and the job's progress.

    A batch is published once lines of a later one have come.  ``finish``
    publishes what is left when the input has ended; input that comes after
    that is published as corrections.
    """

    def __init__(self, root: str, tracks: TrackSet | None, tracks_df: DataFrame):
        self.root = root
        self.tracks = tracks
        self.tracks_df = tracks_df
        self.seen = SeenLines(f"{root}/lines")
        self.counters = CounterTable(f"{root}/counters")

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        spark = lines.sparkSession
        found = feed_ops.forwarded(lines, self.tracks, self.tracks_df)
        hits = (tag_ops.line_hits(found, self.tracks, self.tracks_df, keep=("created_at",))
                .withColumn("minute_start", F.date_trunc("minute", parse_created_at(F.col("created_at"))))
                .where("minute_start IS NOT NULL"))
        # Even numbers are micro-batches, odd ones the ends of the input after them.
        step = 2 * epoch
        fresh = self.seen.fresh(hits.select("line_id", "arrival_ts", "batch_id", "minute_start", "hits"), step)
        new = (fresh.select("batch_id", "minute_start", F.explode("hits").alias("hashtag"))
               .groupBy(F.greatest("batch_id", closing_batch(F.col("minute_start"))).alias("batch_id"), *KEYS)
               .agg(F.count(F.lit(1)).alias("times")))
        newest = lines.agg(F.max(batch_of(F.col("arrival_ts")))).first()[0]
        self._publish(spark, step, new, None if newest is None else newest - 1)
        fresh.unpersist()

    def finish(self, spark: SparkSession) -> None:
        steps = snapshots.committed_epochs(spark, f"{self.root}/waiting")
        if steps:
            nothing = spark.createDataFrame([], WAITING_SCHEMA)
            self._publish(spark, steps[-1] | 1, nothing, None, everything=True)

    def _publish(self, spark: SparkSession, step: int, new: DataFrame, through: int | None,
                 everything: bool = False) -> None:
        before = snapshots.read_before(spark, f"{self.root}/waiting", step, WAITING_SCHEMA)
        before = (spark.createDataFrame([], WAITING_SCHEMA) if before is None else before).persist()
        last = before.where("hashtag IS NULL").agg(F.max("batch_id")).first()[0]
        # What belongs to a batch that is out already goes with the next one.
        late = F.greatest("batch_id", F.lit(None if last is None else last + 1).cast("long"))
        waiting = (before.where("hashtag IS NOT NULL").unionByName(new.withColumn("batch_id", late))
                   .groupBy("batch_id", *KEYS).agg(F.sum("times").alias("times"))).persist()
        if everything:
            through = waiting.agg(F.max("batch_id")).first()[0]
        through = max((b for b in (through, last) if b is not None), default=None)
        due = F.col("batch_id") <= F.lit(through).cast("long")
        self._log(spark, step, waiting.where(due))
        mark = spark.createDataFrame([(through, None, None, None)], WAITING_SCHEMA)
        snapshots.write(waiting.where(~F.coalesce(due, F.lit(False))).unionByName(mark), f"{self.root}/waiting", step)
        waiting.unpersist()
        before.unpersist()

    def _log(self, spark: SparkSession, step: int, counts: DataFrame) -> None:
        """Write the changes, in one folder per hour of the minutes they are about, and add them to the counters."""
        hour = F.floor(F.unix_micros("minute_start") / 3_600_000_000)
        hours = [r[0] for r in counts.select(hour).distinct().collect()]
        said = (self._changes(spark, hours).where(F.col("step") < step)
                .groupBy(*KEYS).agg(F.max("new_count").alias("said")))
        so_far = F.sum("times").over(Window.partitionBy(*KEYS).orderBy("batch_id"))
        new_count = F.coalesce("said", F.lit(0)) + F.col("so_far")
        changes = (counts.withColumn("so_far", so_far).join(said, KEYS, "left")
                   .select("batch_id", *KEYS, (new_count - F.col("times")).alias("old_count"), new_count.alias("new_count"),
                           hour.alias("hour"), F.lit(step).cast("long").alias("step"))).persist()
        (changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "step").parquet(f"{self.root}/changes"))
        topic = tag_to_topic(F.col("hashtag")).alias("tags")
        self.counters.commit(spark, changes.groupBy(topic).agg(F.sum(F.col("new_count") - F.col("old_count")).alias("delta"))
                             .select(F.lit("changes").alias("source"), F.lit(0).alias("partition"),
                                     F.lit(step).alias("offset"), "tags", "delta"))
        changes.unpersist()

    def _changes(self, spark: SparkSession, hours: list[int] | None = None) -> DataFrame:
        """The change log with its ``step``; of the given hours only, where hours are given."""
        root = f"{self.root}/changes"
        paths = [root] if hours is None else [f"{root}/hour={h}" for h in hours]
        paths = [p for p in paths if snapshots.exists(spark, p)]
        schema = T.StructType([*CHANGES_SCHEMA.fields, T.StructField("hour", T.LongType()), T.StructField("step", T.LongType())])
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", root).parquet(*paths)

    def changes(self, spark: SparkSession) -> DataFrame:
        return self._changes(spark).select(*CHANGES_SCHEMA.fieldNames())
