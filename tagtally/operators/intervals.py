"""Which records were taken already, as intervals of offsets.

A log numbers the records of each source and partition.  What has been read is
kept as ``source, partition, first, last`` with neighbouring intervals merged,
so the ledger grows with the gaps in what was read, not with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERVALS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])

# Neighbouring offsets are merged in blocks of this size first, so that one
# busy partition is worked on by many tasks.
BLOCK = 1 << 16


def _joined(intervals: DataFrame, *keys: str) -> DataFrame:
    """Intervals of equal keys that overlap or touch become one."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (intervals.withColumn("_opens", opens).withColumn("_group", F.sum("_opens").over(order))
            .groupBy(*keys, "_group").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_group"))


def merged(intervals: DataFrame) -> DataFrame:
    """The same offsets in as few intervals as possible."""
    blocks = _joined(intervals.withColumn("_block", F.floor(F.col("first") / BLOCK)), "source", "partition", "_block")
    return _joined(blocks.drop("_block"), "source", "partition").select(*INTERVALS_SCHEMA.fieldNames())


def added(intervals: DataFrame, records: DataFrame) -> DataFrame:
    """The intervals after taking ``records`` (source, partition, offset) too."""
    single = records.select("source", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    return merged(intervals.unionByName(single))


def not_in(records: DataFrame, intervals: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the intervals."""
    seen = intervals.select(F.col("source").alias("_source"), F.col("partition").alias("_partition"), "first", "last")
    return records.join(seen, (F.col("source") == F.col("_source")) & (F.col("partition") == F.col("_partition"))
                        & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
