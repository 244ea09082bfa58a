"""Landing and relaying the raw feed as streams.

Landing validates every line and writes accepted lines unchanged to a
folder partitioned by batch_id and rejected lines, with their reason, to
a quarantine folder.  The relay forwards valid English posts that match a
tracked keyword, unchanged, and reports what it dropped.  Both write one
folder per epoch, overwritten on retry, so a restart from the checkpoint
neither loses nor repeats a line.  Copies of a line are left out by comparing
each micro-batch with what was taken of the same hours before (``seen_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.json_lines import is_post, rejection_reason, with_doc
from tagtally.functions.tags import batch_of
from tagtally.operators import feed as feed_ops
from tagtally.operators.tracks import TrackSet
from tagtally.streaming import snapshots
from tagtally.streaming.seen_lines import each_line_once

LANDED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class LandingJob:
    """foreachBatch body: split lines into accepted/ and rejected/ under ``root``."""

    def __init__(self, root: str):
        self.root = root

    @property
    def accepted_root(self) -> str:
        return f"{self.root}/accepted"

    @property
    def rejected_root(self) -> str:
        return f"{self.root}/rejected"

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        checked = with_doc(lines).persist()
        try:
            if checked.isEmpty():
                return
            ok = is_post(F.col("doc"))
            accepted = checked.where(ok).select("line_id", "arrival_ts", "user_id", "value",
                                                batch_of(F.col("arrival_ts")).alias("batch_id"))
            rejected = checked.where(~ok).select("line_id", "arrival_ts", "value",
                                                 rejection_reason(F.col("doc")).alias("reason"))
            # One file per batch; rebalancing would do nothing here, as streams run without adaptive planning.
            snapshots.write(accepted.repartition("batch_id"), self.accepted_root, int(epoch_id),
                            partition_by=["batch_id"])
            snapshots.write(rejected, self.rejected_root, int(epoch_id))
        finally:
            checked.unpersist()

    def accepted(self, spark) -> DataFrame:
        return snapshots.read_all(spark, self.accepted_root, LANDED_SCHEMA)

    def rejected(self, spark) -> DataFrame:
        return snapshots.read_all(spark, self.rejected_root, REJECTED_SCHEMA)


class RelayJob:
    """foreachBatch body: forward matching lines to forwarded/, report drops in dropped/."""

    def __init__(self, root: str, tracks: TrackSet | None, tracks_df: DataFrame | None = None):
        self.root = root
        self.tracks = tracks
        self.tracks_df = tracks_df

    @property
    def forwarded_root(self) -> str:
        return f"{self.root}/forwarded"

    @property
    def dropped_root(self) -> str:
        return f"{self.root}/dropped"

    def __call__(self, lines: DataFrame, epoch_id: int) -> None:
        lines = lines.persist()
        try:
            if lines.isEmpty():
                return
            fwd = feed_ops.forwarded(lines, self.tracks, self.tracks_df).select(
                "line_id", "arrival_ts", F.col("relay_user_id").alias("user_id"), "value")
            snapshots.write(fwd, self.forwarded_root, int(epoch_id))
            invalid = feed_ops.rejected_lines(lines)
            snapshots.write(invalid, self.dropped_root, int(epoch_id))
            # Counted from what was written, as counting ``invalid`` would parse all lines again.
            dropped = (lines.sparkSession.read.schema(REJECTED_SCHEMA)
                       .parquet(snapshots.epoch_path(self.dropped_root, int(epoch_id))).count())
            if dropped:
                print(f"relay: epoch {epoch_id} dropped {dropped} invalid lines")
        finally:
            lines.unpersist()

    def forwarded(self, spark) -> DataFrame:
        from tagtally.sources.tables import FEED_LINES_SCHEMA
        return snapshots.read_all(spark, self.forwarded_root, FEED_LINES_SCHEMA)


def run_foreach_batch(stream: DataFrame, fn, checkpoint: str, available_now: bool = True,
                      processing_time: str = "20 seconds", lines_once: bool = False):
    """Start ``fn`` for each micro-batch; with ``lines_once`` it gets no copy of a line, however late it comes."""
    if lines_once:
        fn = each_line_once(fn, f"{checkpoint}-lines")
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
