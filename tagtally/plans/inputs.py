"""Loads the input tables of one folder and the derived values jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.tags import batch_of
from tagtally.operators import feed as feed_ops
from tagtally.operators.tracks import TrackSet, load_tracks
from tagtally.sources import tables


class Inputs:
    """The tables of one folder, read lazily with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def feed(self) -> DataFrame:
        return tables.feed_lines(self.spark, self.tables_dir)

    @cached_property
    def tracks_df(self) -> DataFrame:
        return tables.tracks(self.spark, self.tables_dir)

    @cached_property
    def tracks(self) -> TrackSet | None:
        """Inlined track list, or None when it is too large to inline."""
        return load_tracks(self.tracks_df)

    @cached_property
    def messages(self) -> DataFrame:
        return tables.count_messages(self.spark, self.tables_dir)

    @cached_property
    def topics(self) -> DataFrame:
        return tables.broker_topics(self.spark, self.tables_dir)

    @cached_property
    def counters(self) -> DataFrame:
        return tables.counters(self.spark, self.tables_dir)

    @cached_property
    def span(self) -> tuple[int, int] | None:
        """(first, last) batch in which any line arrived; None for an empty feed."""
        row = self.feed.select(batch_of(F.col("arrival_ts")).alias("b")) \
            .agg(F.min("b").alias("lo"), F.max("b").alias("hi")).first()
        if row is None or row["lo"] is None:
            return None
        return int(row["lo"]), int(row["hi"])

    def forwarded(self) -> DataFrame:
        return feed_ops.forwarded(self.feed, self.tracks, self.tracks_df)

    def all_batches(self) -> DataFrame:
        """Every batch id from the first to the last arrival, as ``batch_id``."""
        if self.span is None:
            return self.spark.range(0).select(F.col("id").alias("batch_id"))
        lo, hi = self.span
        return self.spark.range(lo, hi + 1).select(F.col("id").alias("batch_id"))
