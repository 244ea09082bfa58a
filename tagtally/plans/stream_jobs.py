"""Jobs that run a Structured Streaming query over the feed or the message log.

Each run works in a fresh folder under the shared checkpoint root, runs
its query with ``availableNow`` (read everything there is, then stop) and
returns what the sink holds, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tagtally.functions.payloads import encode_count
from tagtally.functions.tags import tag_to_topic, topic_is_valid
from tagtally.operators import counters as counter_ops
from tagtally.operators import feed as feed_ops
from tagtally.operators import messages as msg_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators.redelivery import kept_first_deliveries
from tagtally.operators.tracks import tag_frame
from tagtally.plans.inputs import Inputs
from tagtally.plans.message_jobs import consumer_start
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tagtally.streaming import job_chain, snapshots
from tagtally.streaming.consumer import ConsumerJob, chosen_records
from tagtally.streaming.corrections import MinuteChanges
from tagtally.streaming.counters import CounterTable
from tagtally.streaming.counting import PUBLISHED_SCHEMA, TagCountJob, count_stream
from tagtally.streaming.dedup import KEPT_SCHEMA
from tagtally.streaming.event_time import EventTimeCountJob
from tagtally.streaming.guard import isolate_failing_rows
from tagtally.streaming.idle_tags import COUNTS, counts_with_idle_zeros
from tagtally.streaming.landing import LANDED_SCHEMA, LandingJob, RelayJob, run_foreach_batch

# Largest topic listing inlined into the consumer's filter.
MAX_INLINE_TOPICS = 10_000

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("error", T.StringType()),
])


def feed_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table read as a stream, with its explicit schema."""
    return (spark.readStream.schema(tables.FEED_LINES_SCHEMA)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or 1000))
            .parquet(tables.stream_path(tables_dir, "feed_lines")))


def run_count_job(spark: SparkSession, lines: DataFrame, inp: Inputs, root: str,
                  preview: bool = True) -> TagCountJob:
    job = TagCountJob(f"{root}/job", inp.tracks, inp.tracks_df, preview=preview, hold=True)
    count_stream(lines, job, f"{root}/checkpoint").awaitTermination()
    job.finish(spark)
    return job


def hashtag_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting job over the feed: per-batch tag counts with zeros, as published."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "hashtag_count_stream")
    job = run_count_job(spark, feed_stream(spark, tables_dir), inp, root)
    return job.published(spark).select("batch_id", "hashtag", "topic", "hashtag_count")


def feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the feed: valid lines unchanged, partitioned by batch_id; the rest quarantined."""
    root = run_folder(spark, "feed_landing")
    job = LandingJob(f"{root}/landing")
    run_foreach_batch(feed_stream(spark, tables_dir), job, f"{root}/checkpoint", lines_once=True).awaitTermination()
    return job.accepted(spark).select("line_id", "arrival_ts", "batch_id", "value")


def relay_forward_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay as a stream: forwards valid English keyword posts, reports drops."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "relay_forward")
    job = RelayJob(f"{root}/relay", inp.tracks, inp.tracks_df)
    run_foreach_batch(feed_stream(spark, tables_dir), job, f"{root}/checkpoint", lines_once=True).awaitTermination()
    return job.forwarded(spark).select("line_id", "arrival_ts", "value")


def _published_stream(spark: SparkSession, published_root: str) -> DataFrame:
    return (spark.readStream.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1000").parquet(published_root))


def _commit_batches(table: CounterTable):
    def commit(df: DataFrame, epoch_id: int) -> None:
        if df.isEmpty():
            return
        # A tag is published once a batch, so the batches number its messages.
        table.commit(df.sparkSession, df.select(
            F.col("topic").alias("source"), F.lit(0).alias("partition"), F.col("batch_id").alias("offset"),
            F.col("topic").alias("tags"), F.col("hashtag_count").cast("bigint").alias("delta")))
    return commit


def counter_commit_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the counting job's per-batch deltas into the stored counters, then
    replay every batch; the ledger of committed batches and topics makes the replay a no-op."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "counter_commit_replay")
    job = run_count_job(spark, feed_stream(spark, tables_dir), inp, f"{root}/count", preview=False)
    table = CounterTable(f"{root}/counters")
    table.load(spark, inp.counters)
    for attempt in ("first", "replay"):
        run_foreach_batch(_published_stream(spark, job.published_root), _commit_batches(table),
                          f"{root}/commit-{attempt}").awaitTermination()
    return table.read(spark)


def counter_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter table after each batch of the counting job, from the stored counters.

    One snapshot per batch is written, partitioned by batch_id.  Each key's
    running delta is a window sum over its own batches, and the grid of
    keys x batches is bounded by the track list, the counters and the span.
    """
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "counter_snapshots")
    job = run_count_job(spark, feed_stream(spark, tables_dir), inp, f"{root}/count", preview=False)
    published = job.published(spark).select("batch_id", F.col("topic").alias("tags"),
                                            F.col("hashtag_count").alias("delta"))
    snaps = counter_ops.snapshots_after_batches(inp.counters, published)
    snaps.write.mode("overwrite").partitionBy("batch_id").parquet(f"{root}/snapshots")
    return spark.read.parquet(f"{root}/snapshots").select(
        F.col("batch_id").cast("bigint"), "tags", "count")


def counter_consumer(spark: SparkSession, tables_dir: str, start_ts=None) -> DataFrame:
    """Reset the counters, list topics once at start, add every accepted record."""
    inp = Inputs(spark, tables_dir)
    start = start_ts if start_ts is not None else consumer_start(inp)
    listed = msg_ops.list_topics(inp.topics, start).select("topic")
    rows = listed.limit(MAX_INLINE_TOPICS + 1).collect()
    root = run_folder(spark, "counter_consumer")
    table = CounterTable(f"{root}/counters")
    table.reset(spark)
    job = ConsumerJob(table, f"{root}/consumer")
    if len(rows) <= MAX_INLINE_TOPICS:
        records = chosen_records(message_stream(spark, tables_dir), topics=[r["topic"] for r in rows],
                                 start_ts=start)
    else:
        # Too many topics to inline: a stream-static semi-join on the listing.
        records = chosen_records(message_stream(spark, tables_dir), start_ts=start).join(
            listed, "topic", "left_semi")
    run_foreach_batch(records, job, f"{root}/checkpoint").awaitTermination()
    return table.read(spark)


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count-record log read as a stream with its explicit schema."""
    return (spark.readStream.schema(tables.COUNT_MESSAGES_SCHEMA)
            .parquet(tables.stream_path(tables_dir, "count_messages")))


def read_topic_messages_stream(spark: SparkSession, tables_dir: str, topics: list[str] | None = None,
                               pattern: str | None = ".*", start_ts=None) -> DataFrame:
    """Records of topics chosen by list or whole-name pattern, read as one stream."""
    root = run_folder(spark, "read_topic_messages")
    chosen = chosen_records(message_stream(spark, tables_dir), topics,
                            None if topics is not None else pattern, start_ts)
    q = (chosen.writeStream.format("parquet").option("path", f"{root}/records")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return msg_ops.distinct_records(spark.read.schema(tables.COUNT_MESSAGES_SCHEMA).parquet(f"{root}/records"))


def dedup_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts read as a stream, keeping the first delivery of each post per hour.

    The stream lands every post, in whatever order the feed's files come; the
    rule needs the order of arrival, so it follows once the input is complete.
    """
    root = run_folder(spark, "dedup_posts_stream")
    posts = feed_ops.decoded_posts(feed_stream(spark, tables_dir)).select("line_id", "post_id", "arrival_ts")
    q = (posts.writeStream.format("parquet").option("path", f"{root}/landed")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return kept_first_deliveries(spark.read.schema(KEPT_SCHEMA).parquet(f"{root}/landed"))


def event_time_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts by post creation time, dropping posts behind a 10-minute watermark."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "event_time_tag_counts")
    job = EventTimeCountJob(f"{root}/job", inp.tracks, inp.tracks_df, hold=True)
    run_foreach_batch(feed_stream(spark, tables_dir), job, f"{root}/checkpoint", lines_once=True).awaitTermination()
    job.finish(spark)
    return job.windows(spark)


def hashtag_count_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount the feed in one run and write the per-batch message log, zeros
    included for every batch of the span (outages too), partitioned by batch_id
    and topic.  The log is overwritten as a whole, so a rerun over the same
    input leaves exactly one copy of each row."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "hashtag_count_backfill")
    log_path = f"{root}/messages"
    write_message_log(backfill_messages(inp), log_path)
    return read_message_log(spark, log_path)


def write_message_log(messages: DataFrame, path: str) -> None:
    """Overwrite the Parquet message log at ``path``, partitioned by batch_id and topic."""
    (messages.write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("batch_id", "topic").parquet(path))


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log back with the partition columns typed as they were written.

    An empty topic (the tag '#') is stored as Hive's default partition, which
    reads back as NULL; topics are never NULL, so NULL maps back to ''.
    """
    schema = T.StructType([T.StructField("value", T.BinaryType()), T.StructField("batch_id", T.LongType()),
                           T.StructField("topic", T.StringType())])
    return (spark.read.schema(schema).parquet(path)
            .select("batch_id", F.coalesce(F.col("topic"), F.lit("")).alias("topic"), "value"))


def backfill_messages(inp: Inputs) -> DataFrame:
    """Per-batch tag messages for every batch of the span, with zeros."""
    if inp.span is None:
        return inp.spark.createDataFrame([], "batch_id bigint, topic string, value binary")
    sparse = tag_ops.batch_tag_counts(tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df))
    rows = tag_ops.filled_gaps(sparse, inp.span[1])
    # An explicit partition count: the rows are few but fan out into many
    # (batch, topic) files, so the write should use every core, and AQE must
    # not coalesce it into a single task.
    return (rows.select("batch_id", tag_to_topic(F.col("hashtag")).alias("topic"),
                        encode_count(F.col("hashtag_count")).alias("value"))
            .repartition(inp.spark.sparkContext.defaultParallelism, "batch_id"))


def quarantine_failed_batches(spark: SparkSession, tables_dir: str, files_per_batch: int = 1000,
                              folder: str | None = None) -> DataFrame:
    """Publish per-tag counts from landed lines through a broker that refuses some topic names.

    The messages it refuses go to a quarantine table with its error, all others
    of the same micro-batch are published, and the stream carries on.
    Returns the quarantine table; ``folder`` is a new folder for both tables.
    """
    inp = Inputs(spark, tables_dir)
    root = folder or run_folder(spark, "quarantine_failed_batches")
    landing = LandingJob(f"{root}/landing")
    run_foreach_batch(feed_stream(spark, tables_dir), landing, f"{root}/landing-checkpoint",
                      lines_once=True).awaitTermination()
    landed = (spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", str(files_per_batch)).parquet(landing.accepted_root))
    guarded = isolate_failing_rows(CheckedPublisher(f"{root}/published"), f"{root}/quarantine", by="topic")

    def publish(lines: DataFrame, epoch_id: int) -> None:
        fwd = feed_ops.forwarded(lines.drop("batch_id"), inp.tracks, inp.tracks_df)
        counts = tag_ops.batch_tag_counts(tag_ops.occurrences(fwd, inp.tracks, inp.tracks_df))
        messages = counts.select("batch_id", tag_to_topic(F.col("hashtag")).alias("topic"),
                                 encode_count(F.col("hashtag_count")).alias("value")).persist()
        guarded(messages, epoch_id)
        messages.unpersist()

    run_foreach_batch(landed, publish, f"{root}/publish-checkpoint").awaitTermination()
    return snapshots.read_all(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


class CheckedPublisher:
    """Publishes messages as a broker takes them: one refused topic name refuses them all
    (names have letters, digits, '.', '_' and '-'; 1 to 249 characters)."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, messages: DataFrame, epoch_id: int) -> None:
        refused = messages.where(~topic_is_valid(F.col("topic"))).agg(F.min("topic")).first()[0]
        if refused is not None:
            raise ValueError(f"broker refused topic {refused!r}")
        snapshots.write(messages, self.root, int(epoch_id))


def feed_to_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from an empty counter table: the relay stream forwards lines,
    the counting stream publishes per-batch counts, and the consumer stage adds
    every published count to its topic's counter (once per batch)."""
    inp = Inputs(spark, tables_dir)
    root = run_folder(spark, "feed_to_counters")
    relay = RelayJob(f"{root}/relay", inp.tracks, inp.tracks_df)
    run_foreach_batch(feed_stream(spark, tables_dir), relay, f"{root}/relay-checkpoint", lines_once=True).awaitTermination()
    forwarded = (spark.readStream.schema(tables.FEED_LINES_SCHEMA).option("recursiveFileLookup", "true")
                 .parquet(relay.forwarded_root))
    job = run_count_job(spark, forwarded, inp, f"{root}/count", preview=False)
    table = CounterTable(f"{root}/counters")
    table.reset(spark)
    run_foreach_batch(_published_stream(spark, job.published_root), _commit_batches(table),
                      f"{root}/consume-checkpoint").awaitTermination()
    return table.read(spark)


def idle_tag_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Counts per closed batch in which every idle tag reports 0 by a timer of its own, as a live feed needs it.

    A batch closes when a later forwarded line comes, so the newest one is
    missing.  ``folder`` keeps output and progress; a later call with it goes on.
    """
    folder = folder or run_folder(spark, "idle_tag_counts")
    session = spark.newSession()  # timers need another state store, which is a setting of the session
    session.conf.set("spark.sql.streaming.stateStore.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Each partition of each stateful step opens a store with files of its own, so more than one a core only cost space.
    partitions = min(int(session.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    inp = Inputs(session, tables_dir)
    lines = feed_ops.forwarded(feed_stream(session, tables_dir), inp.tracks, inp.tracks_df)
    counts = counts_with_idle_zeros(lines.select("line_id", "arrival_ts", "value"), tag_frame(inp.tracks_df))
    (counts.writeStream.format("parquet").option("path", f"{folder}/counts")
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts")


def live_count_corrections(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Change log of tag counts per minute of creation: published as minutes close, corrected when posts come late.

    ``folder`` keeps the log, the counters made from it and the job's progress;
    a later call with the same folder takes up what is new in the feed.
    """
    inp = Inputs(spark, tables_dir)
    folder = folder or run_folder(spark, "live_count_corrections")
    job = MinuteChanges(folder, inp.tracks, inp.tracks_df)
    run_foreach_batch(feed_stream(spark, tables_dir), job, f"{folder}/checkpoint").awaitTermination()
    job.finish(spark)
    return job.changes(spark)


def resumable_job_chain(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Relay, counting job and consumer one after the other, linked by the files that each writes.

    ``folder`` holds their sinks and their progress; a later call with the same
    folder goes on where the last one stopped.  Returns the counter table:
    each reported topic with its total and its number of reported batches.
    """
    folder = folder or run_folder(spark, "job_chain")
    tracks = tables.tracks(spark, tables_dir)
    feed = job_chain.Endpoint("parquet", {"path": tables.stream_path(tables_dir, "feed_lines")})
    lines, messages, counters = (job_chain.Endpoint("parquet", {"path": f"{folder}/{name}"})
                                 for name in ("lines", "messages", "counters"))
    for sink, schema in ((lines, tables.FEED_LINES_SCHEMA), (messages, tables.COUNT_MESSAGES_SCHEMA)):
        sink.write(spark.createDataFrame([], schema))  # a source must exist before its first row does
    job_chain.relay(spark, feed, lines, f"{folder}/relay", tracks).awaitTermination()
    job_chain.count(spark, lines, messages, f"{folder}/count", tracks).awaitTermination()
    job_chain.consume(spark, messages, counters, f"{folder}/consume").awaitTermination()
    return spark.read.schema(job_chain.TOTALS_SCHEMA).parquet(counters.options["path"])
