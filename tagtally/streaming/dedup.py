"""Streaming de-duplication of redelivered posts.

Keyed by post id, ``applyInPandasWithState`` keeps the arrival time of the
last kept delivery; a delivery within the window after it is dropped.  The
state times out (event time) one window after the last kept delivery, so
state stays bounded by the posts of the last hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tagtally.functions.shipping import ship_with_tasks
from tagtally.operators.redelivery import WINDOW_MICROS, keep_scan

ship_with_tasks(__name__)

KEPT_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])
_STATE_SCHEMA = T.StructType([T.StructField("last_kept_us", T.LongType())])


def _keep_first(window_us: int):
    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(["_us", "line_id"], kind="mergesort")
        last = int(state.get[0]) if state.exists else None
        mask = keep_scan(pdf["_us"].to_numpy(), window_us, last)
        kept = pdf.loc[mask]
        if len(kept):
            last = int(kept["_us"].iloc[-1])
        if last is not None:
            state.update((last,))
            state.setTimeoutTimestamp(last // 1000 + window_us // 1000 + 1)
        yield kept[["line_id", "post_id", "arrival_ts"]]
    return step


def keep_first_deliveries(posts: DataFrame, delay: str, window_micros: int = WINDOW_MICROS) -> DataFrame:
    """Streaming (line_id, post_id, arrival_ts) of kept deliveries.

    ``posts`` is a stream of valid posts with line_id, post_id, arrival_ts;
    lines without a post id are always kept.  Lines that come later than
    ``delay`` are dropped; to keep them all, land the stream and apply
    ``operators.redelivery.kept_first_deliveries`` to the whole.
    """
    base = (posts.select("line_id", "post_id", "arrival_ts")
            .withWatermark("arrival_ts", delay)
            .dropDuplicates(["line_id", "arrival_ts"]))
    no_id = base.where(F.col("post_id").isNull())
    keyed = (base.where(F.col("post_id").isNotNull())
             .withColumn("_us", F.unix_micros("arrival_ts"))
             .groupBy("post_id")
             .applyInPandasWithState(_keep_first(window_micros), KEPT_SCHEMA, _STATE_SCHEMA,
                                     "append", GroupStateTimeout.EventTimeTimeout))
    return no_id.unionByName(keyed)
