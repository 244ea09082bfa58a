"""The consumer: add every published count to its topic's counter, once.

Records are read as a stream with an explicit schema.  The counter table knows
the offsets it has taken, so neither copies of a record (same topic, partition,
offset) nor a retried micro-batch add anything twice, and the stream itself
keeps no state.  Rejected payloads go to ``rejected/epoch=<n>`` with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.payloads import payload_problem
from tagtally.operators.messages import as_increments
from tagtally.streaming import snapshots
from tagtally.streaming.counters import CounterTable

REJECTED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])


def chosen_records(records: DataFrame, topics: list[str] | None = None, pattern: str | None = None,
                   start_ts=None) -> DataFrame:
    """Stream of the records of the chosen topics from ``start_ts`` on, copies included."""
    if topics is not None:
        records = records.where(F.col("topic").isin(list(topics)) if topics else F.lit(False))
    if pattern is not None:
        records = records.where(F.col("topic").rlike(f"^(?:{pattern})\\z"))
    if start_ts is not None:
        records = records.where(F.col("published_ts") >= F.lit(start_ts).cast("timestamp"))
    return records


class ConsumerJob:
    def __init__(self, table: CounterTable, root: str):
        self.table = table
        self.root = root

    @property
    def rejected_root(self) -> str:
        return f"{self.root}/rejected"

    def __call__(self, records: DataFrame, epoch_id: int) -> None:
        spark = records.sparkSession
        records = records.persist()
        try:
            if records.isEmpty():
                return
            problem = payload_problem(F.col("value"))
            rejected = records.select("topic", "partition", "offset", "value", problem.alias("reason")) \
                .where(F.col("reason").isNotNull())
            snapshots.write(rejected, self.rejected_root, int(epoch_id))
            self.table.commit(spark, as_increments(records))
        finally:
            records.unpersist()

    def rejected(self, spark) -> DataFrame:
        return snapshots.read_all(spark, self.rejected_root, REJECTED_SCHEMA).distinct()
