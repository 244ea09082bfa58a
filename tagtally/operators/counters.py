"""The counter table: tags STRING (unique), count BIGINT.

Counts are widened to 64 bits on read.  Merges follow SQL addition, so a
stored NULL count stays NULL; keys match exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COUNTERS_SCHEMA = T.StructType([
    T.StructField("tags", T.StringType()),
    T.StructField("count", T.LongType()),
])

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def widen(counters: DataFrame) -> DataFrame:
    return counters.select("tags", F.col("count").cast("bigint").alias("count"))


def probe(deltas: DataFrame, counters: DataFrame) -> DataFrame:
    """Each delta with ``present``: whether its counter already exists."""
    keys = counters.select("tags").distinct().withColumn("present", F.lit(True))
    return (deltas.join(keys, "tags", "left")
            .select("tags", "partition", "offset", "delta",
                    F.coalesce("present", F.lit(False)).alias("present")))


def merge(counters: DataFrame, summed: DataFrame) -> DataFrame:
    """Adds per-tag sums (tags, delta) to counters: update, insert, keep the rest."""
    stored = widen(counters).withColumn("_stored", F.lit(True))
    both = stored.join(summed, "tags", "full")
    count = (F.when(F.col("_stored").isNull(), F.col("delta"))
             .when(F.col("delta").isNull(), F.col("count"))
             .otherwise(F.col("count") + F.col("delta")))
    return both.select("tags", count.cast("bigint").alias("count"))


def sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("tags").agg(F.sum("delta").cast("bigint").alias("delta"))


def overflowing(counters: DataFrame) -> DataFrame:
    """Counters that no longer fit a 32-bit integer column."""
    return counters.where(F.col("count").isNotNull()
                          & ((F.col("count") > INT32_MAX) | (F.col("count") < INT32_MIN)))


def snapshots_after_batches(counters: DataFrame, deltas: DataFrame) -> DataFrame:
    """State of the counter table after each batch: (batch_id, tags, count).

    ``deltas`` has batch_id, tags, delta (one row per batch and tag at most).
    Stored counters exist from the first batch on; a new tag from the batch
    of its first delta.  count = stored + running delta (NULL stays NULL).
    """
    batches = deltas.select("batch_id").distinct()
    span = deltas.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if span is None or span["lo"] is None:
        return counters.sparkSession.createDataFrame([], "batch_id bigint, tags string, count bigint")
    lo, hi = int(span["lo"]), int(span["hi"])
    stored = widen(counters).withColumn("_stored", F.lit(True))
    firsts = (deltas.groupBy("tags").agg(F.min("batch_id").alias("first"))
              .join(stored.select("tags", "_stored"), "tags", "full")
              .select("tags", F.when(F.col("_stored"), F.lit(lo)).otherwise(F.col("first")).alias("first")))
    grid = (firsts.select("tags", F.explode(F.sequence(F.col("first").cast("bigint"), F.lit(hi).cast("bigint")))
                          .alias("batch_id"))
            .join(batches, "batch_id", "left_semi"))
    from pyspark.sql import Window
    w = Window.partitionBy("tags").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = (grid.join(deltas, ["batch_id", "tags"], "left")
               .withColumn("run", F.sum(F.coalesce("delta", F.lit(0))).over(w)))
    out = running.join(stored, "tags", "left")
    count = F.when(F.col("_stored"), F.col("count") + F.col("run")).otherwise(F.col("run"))
    return out.select(F.col("batch_id").cast("bigint"), "tags", count.cast("bigint").alias("count"))
