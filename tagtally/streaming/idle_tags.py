"""Per-batch tag counts in which idle tags report their zeros by themselves.

Spark counts each tag per arrival batch and hands a count on once the watermark
has passed its batch.  A small state machine per tag then fills the gaps: it
remembers the last batch it reported and sets a timer for the next one.  If the
timer runs out before a count comes, the tag was idle and reports 0.  The state
is one number per tag.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tagtally.functions.shipping import ship_with_tasks
from tagtally.functions.text import space_tokens

ship_with_tasks(__name__)

BATCH_MS = 20_000
COUNTS = "batch_id bigint, hashtag string, hashtag_count bigint"


class IdleZeros(StatefulProcessor):
    """Turns the counts of one tag into counts with a 0 for every batch without any, from its first on."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "batch_id bigint")

    def _report(self, tag: str, counts: dict[int, int], through: int) -> pd.DataFrame:
        """Rows from the batch after the last reported one to ``through``; sets the timer for the next."""
        first = self.last.get()[0] + 1 if self.last.exists() else min(counts)
        batches = range(first, through + 1)
        if batches:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.last.update((through,))
            self.handle.registerTimer((through + 2) * BATCH_MS)
        return pd.DataFrame({"batch_id": list(batches), "hashtag": tag,
                             "hashtag_count": [counts.get(b, 0) for b in batches]})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts = {int(b): int(n) for part in rows for b, n in zip(part["batch_id"], part["hashtag_count"])}
        yield self._report(key[0], counts, max(counts))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._report(key[0], {}, timerValues.getCurrentWatermarkInMs() // BATCH_MS - 1)

    def close(self) -> None:
        pass


def counts_with_idle_zeros(lines: DataFrame, tags: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Stream of counts per batch and tag from a stream of ``line_id, arrival_ts, value`` and a table of ``hashtag``.

    A batch closes when a line comes that arrived ``delay`` after its end.
    Lines for closed batches and copies of a line are left out.  The session
    must use the RocksDB state store, which timers need.
    """
    once = lines.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(["line_id"])
    tokens = F.filter(space_tokens(F.col("value")), lambda t: t.contains("#"))
    # Lines without a tracked tag keep a null: they count for nothing, but move the time on.
    uses = (once.select("arrival_ts", F.explode_outer(tokens).alias("token"))
            .join(tags.select("hashtag", F.col("hashtag").alias("token")), "token", "left"))
    counts = (uses.groupBy(F.window("arrival_ts", "20 seconds"), "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
              .select(F.window_time("window").alias("closed"), "hashtag", "hashtag_count",
                      F.floor(F.unix_micros("window.start") / (BATCH_MS * 1000)).alias("batch_id")))
    # Rows without a tag go last: a filter further up would be moved before the watermark, which they drive.
    return counts.groupBy("hashtag").transformWithStateInPandas(
        IdleZeros(), outputStructType=COUNTS, outputMode="Append", timeMode="EventTime").where("hashtag IS NOT NULL")
