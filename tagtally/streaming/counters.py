"""A counter table that takes increments exactly once.

The table lives as numbered versions ``<root>/v=<k>/`` holding ``counters``
(tags, count) and ``ledger`` (the offsets of all records taken so far, as
merged intervals).  A commit reads the newest complete version, drops records
already in its ledger, merges the rest and writes version k+1; the
``_SUCCESS`` marker of ``ledger`` written last is the commit point.  A replayed
or retried record therefore changes nothing, and a crash mid-commit leaves the
previous version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import counters as counter_ops
from tagtally.operators import intervals
from tagtally.streaming import snapshots


class CounterTable:
    def __init__(self, root: str):
        self.root = root

    def _fs(self, spark: SparkSession):
        return snapshots._fs(spark, self.root)

    def versions(self, spark: SparkSession) -> list[int]:
        if not snapshots.exists(spark, self.root):
            return []
        fs, p = self._fs(spark)
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and snapshots.complete(spark, f"{self.root}/{name}/ledger"):
                out.append(int(name[2:]))
        return sorted(out)

    def _path(self, k: int) -> str:
        return f"{self.root}/v={k}"

    def _next_version(self, spark: SparkSession) -> int:
        """One past every version folder present, complete or not, so a new
        version never lands on (and never replaces) an existing folder."""
        if not snapshots.exists(spark, self.root):
            return 0
        fs, p = self._fs(spark)
        seen = [int(st.getPath().getName()[2:]) for st in fs.listStatus(p)
                if st.getPath().getName().startswith("v=")]
        return (max(seen) + 1) if seen else 0

    def reset(self, spark: SparkSession) -> None:
        """Replace the table with an empty one (a missing table is fine).

        The empty table is a new version; earlier versions stay on disk."""
        k = self._next_version(spark)
        empty = spark.createDataFrame([], counter_ops.COUNTERS_SCHEMA)
        empty.write.mode("overwrite").parquet(f"{self._path(k)}/counters")
        spark.createDataFrame([], intervals.INTERVALS_SCHEMA).write.mode("overwrite").parquet(f"{self._path(k)}/ledger")

    def load(self, spark: SparkSession, counters: DataFrame) -> None:
        """Start the table from existing counters (widened to 64 bits), empty ledger."""
        k = self._next_version(spark)
        counter_ops.widen(counters).write.mode("overwrite").parquet(f"{self._path(k)}/counters")
        spark.createDataFrame([], intervals.INTERVALS_SCHEMA).write.mode("overwrite").parquet(f"{self._path(k)}/ledger")

    def read(self, spark: SparkSession) -> DataFrame:
        vs = self.versions(spark)
        if not vs:
            return spark.createDataFrame([], counter_ops.COUNTERS_SCHEMA)
        return spark.read.schema(counter_ops.COUNTERS_SCHEMA).parquet(f"{self._path(vs[-1])}/counters")

    def ledger(self, spark: SparkSession) -> DataFrame:
        vs = self.versions(spark)
        if not vs:
            return spark.createDataFrame([], intervals.INTERVALS_SCHEMA)
        return spark.read.schema(intervals.INTERVALS_SCHEMA).parquet(f"{self._path(vs[-1])}/ledger")

    def commit(self, spark: SparkSession, records: DataFrame) -> int:
        """Adds ``delta`` to the counter ``tags`` for each record not yet taken.

        A record is known by ``source``, ``partition`` and ``offset``; rows that
        agree in these and in ``tags`` are copies.  A record without a delta is
        taken, but adds nothing.  Returns the version written.
        """
        ledger = self.ledger(spark)
        fresh = (intervals.not_in(records, ledger)
                 .dropDuplicates(["source", "partition", "offset", "tags"]).persist())
        try:
            summed = counter_ops.sum_deltas(fresh.where(F.col("delta").isNotNull()).select("tags", "delta"))
            merged = counter_ops.merge(self.read(spark), summed)
            nxt = self._next_version(spark)
            merged.write.mode("overwrite").parquet(f"{self._path(nxt)}/counters")
            (intervals.added(ledger, fresh.select("source", "partition", F.col("offset").cast("bigint").alias("offset")))
             .write.mode("overwrite").parquet(f"{self._path(nxt)}/ledger"))
            return nxt
        finally:
            fresh.unpersist()
