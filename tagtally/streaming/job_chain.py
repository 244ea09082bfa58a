"""Relay, counting job and consumer as three separate jobs.

Each job reads a source and writes a sink that the caller names, keeps its
progress in a folder, and goes on from there after a stop.  The jobs know of
one another only what the sinks hold:

* the relay writes forwarded lines (``FEED_LINES_SCHEMA``),
* the counting job writes count messages (``COUNT_MESSAGES_SCHEMA``),
* the consumer writes the counter table.

A sink may get a micro-batch twice when a job dies between writing and noting
it.  The next job then sees the same line ids or offsets again and skips them,
so the chain adds everything once with any sink that can append.

Input may come in any order.  A count is published at once, as an addition to
what the batch's earlier messages said, and a batch or tag that turns up late
gets the messages it should have had, zeros included.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tagtally.functions.payloads import encode_count
from tagtally.functions.tags import batch_of, batch_start, tag_to_topic
from tagtally.functions.text import space_tokens
from tagtally.operators import feed as feed_ops
from tagtally.operators import intervals
from tagtally.operators.messages import as_increments
from tagtally.operators.tracks import load_tracks, tag_frame
from tagtally.sources import tables
from tagtally.streaming import snapshots
from tagtally.streaming.counters import CounterTable
from tagtally.streaming.seen_lines import SeenLines

TAGS_SCHEMA = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("first_batch", T.LongType()),
    T.StructField("messages", T.LongType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("tags", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batches", T.LongType()),
])


@dataclass(frozen=True)
class Endpoint:
    """A source or sink: a Spark format and its options, such as ``path``."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return spark.readStream.format(self.format).schema(schema).options(**self.options).load()

    def write(self, rows: DataFrame, mode: str = "append") -> None:
        rows.write.format(self.format).options(**self.options).mode(mode).save()


def _start(stream: DataFrame, body: Callable[[DataFrame, int], None], folder: str,
           every: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def relay(spark: SparkSession, source: Endpoint, sink: Endpoint, folder: str, tracks: DataFrame,
          every: str | None = None) -> StreamingQuery:
    """Forward valid English posts with a tracked keyword, unchanged.

    Like the other jobs it reads what there is and stops, or, given ``every``,
    runs on and looks for input at that interval.
    """
    inline = load_tracks(tracks)

    def forward(lines: DataFrame, epoch: int) -> None:
        kept = feed_ops.forwarded(lines, inline, tracks)
        sink.write(kept.select("line_id", "arrival_ts", F.col("relay_user_id").alias("user_id"), "value"))

    return _start(source.stream(spark, tables.FEED_LINES_SCHEMA), forward, folder, every)


class CountReports:
    """Per micro-batch of forwarded lines, the messages that bring all counts up to date.

    A tag is due a message for each batch with a forwarded line from the tag's
    first batch on.  The key of a message is ``first:<batch>`` for the first one
    of its tag and batch, ``more:<batch>`` for an addition.  Messages of a topic
    are numbered from 0, so that a reader can tell repeats.
    """

    def __init__(self, sink: Endpoint, folder: str, tracks: DataFrame):
        self.sink = sink
        self.folder = folder
        self.tracks = tracks
        self.inline = load_tracks(tracks)
        self.seen = SeenLines(f"{folder}/lines")

    def _state(self, spark: SparkSession, name: str, epoch: int, schema: T.StructType) -> DataFrame:
        if epoch == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(snapshots.epoch_path(f"{self.folder}/{name}", epoch - 1))

    def _counts(self, fresh: DataFrame) -> DataFrame:
        tokens = fresh.select("batch_id", F.explode("tokens").alias("hashtag"))
        if self.inline is not None:
            tokens = tokens.where(self.inline.tag_filter(F.col("hashtag")))
        else:
            tokens = tokens.join(tag_frame(self.tracks), "hashtag", "left_semi")
        return tokens.groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("delta"))

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        spark = lines.sparkSession
        tokens = F.filter(space_tokens(F.col("value")), lambda t: t.contains("#"))
        fresh = self.seen.fresh(lines.select("line_id", "arrival_ts", batch_of(F.col("arrival_ts")).alias("batch_id"),
                                             tokens.alias("tokens")), epoch)
        known = self._state(spark, "batches", epoch, intervals.INTERVALS_SCHEMA)
        tags = self._state(spark, "tags", epoch, TAGS_SCHEMA)
        counts = self._counts(fresh).persist()
        opened = intervals.not_in(
            fresh.select(F.lit("batches").alias("source"), F.lit(0).alias("partition"), F.col("batch_id").alias("offset"))
            .distinct(), known).persist()
        now = (tags.join(counts.groupBy("hashtag").agg(F.min("batch_id").alias("found")), "hashtag", "full")
               .select("hashtag", F.col("first_batch").alias("was"), F.least("first_batch", "found").alias("first_batch"),
                       F.coalesce("messages", F.lit(0)).alias("messages"))).persist()
        messages = self._due(counts, now, known, opened).persist()
        self.sink.write(messages.select(
            tag_to_topic(F.col("hashtag")).alias("topic"), F.lit(0).alias("partition"), "offset",
            batch_start(F.col("batch_id") + 1).alias("published_ts"),
            F.encode(F.concat(F.when(F.col("opens"), "first:").otherwise("more:"), F.col("batch_id")), "UTF-8").alias("key"),
            encode_count(F.col("delta")).alias("value")))
        sent = messages.groupBy("hashtag").agg(F.count(F.lit(1)).alias("sent"))
        snapshots.write(intervals.added(known, opened), f"{self.folder}/batches", epoch)
        snapshots.write(now.join(sent, "hashtag", "left").select(
            "hashtag", "first_batch", (F.col("messages") + F.coalesce("sent", F.lit(0))).alias("messages")),
            f"{self.folder}/tags", epoch)
        for table in (fresh, counts, opened, now, messages):
            table.unpersist()

    def _due(self, counts: DataFrame, tags: DataFrame, known: DataFrame, opened: DataFrame) -> DataFrame:
        """Messages to send now, numbered: hashtag, batch_id, delta, opens, offset."""
        new = opened.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).first()
        top = max((r for r in (new["hi"], known.agg(F.max("last")).first()[0]) if r is not None), default=None)
        # An old tag needs the new batches only; one that turns out older than thought, all since its first.
        earlier = F.col("was").isNull() | (F.col("first_batch") < F.col("was"))
        start = F.when(earlier, F.col("first_batch")).otherwise(F.greatest("first_batch", F.lit(new["lo"])))
        spans = (tags.withColumn("start", F.when(earlier | F.lit(new["lo"] is not None), start).cast("long"))
                 .where(F.col("start") <= F.lit(top).cast("long")).persist())
        lowest = spans.agg(F.min("start")).first()[0]
        old = (known.where(F.col("last") >= F.lit(lowest).cast("long"))
               .select(F.explode(F.sequence(F.greatest("first", F.lit(lowest).cast("long")), "last")).alias("batch_id"),
                       F.lit(False).alias("new")))
        batches = old.unionByName(opened.select(F.col("offset").alias("batch_id"), F.lit(True).alias("new")))
        opens = (spans.select("hashtag", "was", F.explode(F.sequence("start", F.lit(top).cast("long"))).alias("batch_id"))
                 .join(batches, "batch_id").where(F.col("new") | F.col("was").isNull() | (F.col("batch_id") < F.col("was")))
                 .select("hashtag", "batch_id", F.lit(True).alias("opens")))
        place = F.row_number().over(Window.partitionBy("hashtag").orderBy("batch_id")) - 1
        return (counts.join(opens, ["hashtag", "batch_id"], "full").join(tags.select("hashtag", "messages"), "hashtag")
                .select("hashtag", "batch_id", F.coalesce("delta", F.lit(0)).alias("delta"),
                        F.coalesce("opens", F.lit(False)).alias("opens"), (F.col("messages") + place).alias("offset")))


def count(spark: SparkSession, source: Endpoint, sink: Endpoint, folder: str, tracks: DataFrame,
          every: str | None = None) -> StreamingQuery:
    """Count tracked hashtags in forwarded lines and send each tag's counts to its topic."""
    return _start(source.stream(spark, tables.FEED_LINES_SCHEMA), CountReports(sink, folder, tracks), folder, every)


def consume(spark: SparkSession, source: Endpoint, sink: Endpoint, folder: str,
            every: str | None = None) -> StreamingQuery:
    """Add each message once to its topic's counter; the sink holds ``tags, count, batches``.

    ``batches`` counts the batches reported for the topic.  The sink is written
    anew after each micro-batch from the counters kept in ``folder``.
    """
    totals, batches = CounterTable(f"{folder}/counts"), CounterTable(f"{folder}/batches")

    def add(messages: DataFrame, epoch: int) -> None:
        messages = messages.persist()
        totals.commit(spark, as_increments(messages))
        first = F.col("key").cast("string").startswith("first:").cast("long")
        batches.commit(spark, as_increments(messages.withColumn("value", encode_count(F.coalesce(first, F.lit(0))))))
        messages.unpersist()
        counted = batches.read(spark).withColumnRenamed("count", "batches")
        sink.write(totals.read(spark).join(counted, "tags").select("tags", "count", "batches"), "overwrite")

    return _start(source.stream(spark, tables.COUNT_MESSAGES_SCHEMA), add, folder, every)
