"""Take each line once, without streaming state that grows with the feed.

Copies of a line share its arrival time.  The ids taken by each micro-batch are
therefore kept in one folder per hour of arrival, and a micro-batch is compared
with the hours it holds lines of, nothing else.  The first micro-batch has
nothing to be compared with, so its input is read only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.streaming import snapshots

HOUR_MICROS = 3_600_000_000


class SeenLines:
    def __init__(self, root: str):
        self.root = root

    def fresh(self, lines: DataFrame, epoch: int) -> DataFrame:
        """Lines (``line_id``, ``arrival_ts`` and more) that no earlier micro-batch took, one row each.

        The result is persisted; the caller releases it.  A retried micro-batch
        finds the same lines again.
        """
        spark = lines.sparkSession
        hour = F.floor(F.unix_micros("arrival_ts") / HOUR_MICROS).alias("hour")
        known = []
        if snapshots.exists(spark, self.root):
            hours = [r["hour"] for r in lines.select(hour).distinct().collect()]
            known = [p for p in (f"{self.root}/hour={h}" for h in hours) if snapshots.exists(spark, p)]
        lines = lines.dropDuplicates(["line_id"])
        if known:
            earlier = (spark.read.schema("line_id long, hour long, epoch long").option("basePath", self.root)
                       .parquet(*known).where(F.col("epoch") < epoch).select("line_id"))
            lines = lines.join(earlier, "line_id", "left_anti").select(*lines.columns)
        lines = lines.persist()
        (lines.select("line_id", hour, F.lit(epoch).cast("long").alias("epoch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("hour", "epoch").parquet(self.root))
        return lines


def each_line_once(body: Callable[[DataFrame, int], None], root: str) -> Callable[[DataFrame, int], None]:
    """``body`` for a stream of lines, without the copies that this or earlier micro-batches hold."""
    seen = SeenLines(root)

    def run(lines: DataFrame, epoch: int) -> None:
        fresh = seen.fresh(lines, int(epoch))
        try:
            body(fresh, int(epoch))
        finally:
            fresh.unpersist()

    return run
