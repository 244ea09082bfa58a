"""Operators over the broker log of per-tag count records.

A record is identified by (topic, partition, offset); rows equal in those
are landing copies and count once, while producer retries (same payload
at a new offset) are distinct records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.payloads import decode_count, payload_problem

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(RECORD_KEY)


def with_delta(messages: DataFrame) -> DataFrame:
    """Distinct records with ``delta`` (NULL when the payload is not a usable count)."""
    return distinct_records(messages).withColumn("delta", decode_count(F.col("value")))


def message_deltas(messages: DataFrame) -> DataFrame:
    """Accepted records as counter increments: (tags, partition, offset, delta)."""
    return (with_delta(messages).where(F.col("delta").isNotNull())
            .select(F.col("topic").alias("tags"), "partition", "offset", "delta"))


def as_increments(messages: DataFrame) -> DataFrame:
    """Every record as a counter table takes it; ``delta`` is NULL when the payload is not a usable count."""
    return messages.select(F.col("topic").alias("source"), "partition", "offset", F.col("topic").alias("tags"),
                           decode_count(F.col("value")).alias("delta"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Records whose payload is not a usable count, with the reason."""
    problem = payload_problem(F.col("value"))
    return (distinct_records(messages).select(*RECORD_KEY, "value", problem.alias("reason"))
            .where(F.col("reason").isNotNull()))


def total_counts(deltas: DataFrame) -> DataFrame:
    """Sum of accepted increments per counter: (tags, count)."""
    return deltas.groupBy("tags").agg(F.sum("delta").cast("bigint").alias("count"))


def keyed_totals(messages: DataFrame) -> DataFrame:
    """Totals that add a keyed record once per (topic, key): the earliest one.

    Keyed records collapse with an aggregate (not a window), so a key with
    many retries is combined map-side like any other group.
    """
    acc = with_delta(messages).where(F.col("delta").isNotNull())
    order = F.struct("published_ts", "partition", "offset")
    keyed = (acc.where(F.col("key").isNotNull()).groupBy("topic", "key")
             .agg(F.min_by("delta", order).alias("delta"),
                  (F.count(F.lit(1)) - 1).alias("retried")))
    unkeyed = acc.where(F.col("key").isNull()).select("topic", "delta", F.lit(0).cast("bigint").alias("retried"))
    both = keyed.select("topic", "delta", "retried").unionByName(unkeyed)
    return both.groupBy(F.col("topic").alias("tags")).agg(
        F.sum("delta").cast("bigint").alias("count"), F.sum("retried").cast("bigint").alias("retried"))


def list_topics(broker_topics: DataFrame, as_of) -> DataFrame:
    """Topics that exist at ``as_of``, whatever their name or content."""
    return (broker_topics.where(F.col("created_ts") <= F.lit(as_of).cast("timestamp"))
            .select("topic", "partitions"))


def select_records(messages: DataFrame, topics: list[str] | None = None, pattern: str | None = None,
                   start_ts=None) -> DataFrame:
    """Records of the chosen topics (a list or a whole-name regex) from ``start_ts`` on."""
    df = messages
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)) if topics else F.lit(False))
    if pattern is not None:
        df = df.where(F.col("topic").rlike(f"^(?:{pattern})\\z"))
    if start_ts is not None:
        df = df.where(F.col("published_ts") >= F.lit(start_ts).cast("timestamp"))
    return df
