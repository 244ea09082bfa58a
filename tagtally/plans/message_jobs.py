"""Jobs over the count-record log, the broker topic list and the counter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import counters as counter_ops
from tagtally.operators import messages as msg_ops
from tagtally.plans.inputs import Inputs
from tagtally.plans.tag_jobs import feed_totals
from tagtally.sources.workspace import run_folder, written
from tagtally.streaming.counters import CounterTable


def consumer_start(inp: Inputs):
    """Default consumer start: the broker time of the earliest record."""
    return inp.messages.agg(F.min("published_ts")).first()[0]


def message_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted count record as an increment of the counter named by its topic."""
    return msg_ops.message_deltas(Inputs(spark, tables_dir).messages)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records whose payload is not a usable count, with the reason, written to a quarantine table."""
    return written(msg_ops.rejected_messages(Inputs(spark, tables_dir).messages), "rejected_messages")


def total_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net effect of every count record: accepted increments summed per topic."""
    return msg_ops.total_counts(msg_ops.message_deltas(Inputs(spark, tables_dir).messages))


def keyed_message_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-topic totals adding each keyed record once, with the retries skipped."""
    return msg_ops.keyed_totals(Inputs(spark, tables_dir).messages)


def list_topics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Topics existing at ``as_of`` (default: when the first record was published)."""
    inp = Inputs(spark, tables_dir)
    return msg_ops.list_topics(inp.topics, as_of if as_of is not None else consumer_start(inp))


def read_topic_messages(spark: SparkSession, tables_dir: str, topics: list[str] | None = None,
                        pattern: str | None = ".*", start_ts=None) -> DataFrame:
    """Distinct records of the chosen topics from ``start_ts`` on (batch form)."""
    inp = Inputs(spark, tables_dir)
    chosen = msg_ops.select_records(inp.messages, topics, None if topics is not None else pattern, start_ts)
    return msg_ops.distinct_records(chosen)


def unrelated_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records on topics that no tracked keyword produces (topic of track t is t)."""
    inp = Inputs(spark, tables_dir)
    recs = msg_ops.with_delta(inp.messages)
    if inp.tracks is not None:
        recs = recs.where(~F.col("topic").isin(list(inp.tracks.tracks)))
    else:
        recs = recs.join(inp.tracks_df.select(F.col("track").alias("topic")).distinct(), "topic", "left_anti")
    return (recs.groupBy("topic").agg(F.count(F.lit(1)).alias("records"),
                                      F.count("delta").alias("accepted"))
            .select("topic", "records", "accepted", (F.col("records") - F.col("accepted")).alias("rejected")))


def topics_missed_by_consumer(spark: SparkSession, tables_dir: str, start_ts=None) -> DataFrame:
    """Topics created after the consumer listed them, with their unread totals."""
    inp = Inputs(spark, tables_dir)
    start = start_ts if start_ts is not None else consumer_start(inp)
    late = inp.topics.where(F.col("created_ts") > F.lit(start).cast("timestamp")).select("topic", "created_ts")
    recs = (msg_ops.with_delta(inp.messages).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("delta").cast("bigint").alias("missed_total")))
    return (late.join(recs, "topic")
            .select("topic", "created_ts", "records",
                    F.coalesce("missed_total", F.lit(0)).cast("bigint").alias("missed_total")))


def count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals recounted from the feed against totals carried by the count records."""
    inp = Inputs(spark, tables_dir)
    feed = feed_totals(inp).withColumnRenamed("count", "from_feed")
    msgs = msg_ops.total_counts(msg_ops.message_deltas(inp.messages)).withColumnRenamed("count", "from_messages")
    both = feed.join(msgs, "tags", "full")
    ff = F.coalesce("from_feed", F.lit(0)).cast("bigint")
    fm = F.coalesce("from_messages", F.lit(0)).cast("bigint")
    return both.select("tags", ff.alias("from_feed"), fm.alias("from_messages"), (fm - ff).alias("difference"))


def read_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counter table with counts widened to 64 bits."""
    return counter_ops.widen(Inputs(spark, tables_dir).counters)


def probe_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted record with whether its counter already exists."""
    inp = Inputs(spark, tables_dir)
    return counter_ops.probe(msg_ops.message_deltas(inp.messages), inp.counters)


def merged_counters(inp: Inputs) -> DataFrame:
    deltas = counter_ops.sum_deltas(msg_ops.message_deltas(inp.messages))
    return counter_ops.merge(inp.counters, deltas)


def upsert_counters(spark: SparkSession, tables_dir: str, counter_table: str | None = None) -> DataFrame:
    """Add every accepted record to the counter table in one commit: update, insert, keep the rest.

    ``counter_table`` names the folder of a counter table to update, which takes
    each record once; without it, a new one starts from the stored counters.
    """
    inp = Inputs(spark, tables_dir)
    table = CounterTable(counter_table or run_folder(spark, "upsert_counters"))
    if not table.versions(spark):
        table.load(spark, inp.counters)
    table.commit(spark, msg_ops.as_increments(inp.messages))
    return table.read(spark)


def counter_overflow_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged counters that no longer fit the original 32-bit column."""
    return counter_ops.overflowing(merged_counters(Inputs(spark, tables_dir)))
