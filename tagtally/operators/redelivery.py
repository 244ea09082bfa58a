"""Redelivered posts: the same post id under a new line id.

A delivery is a redelivery when a *kept* delivery of the same post arrived
at most ``window`` before it; lines are taken in order of arrival time,
then line id.  Which delivery is kept depends on the ones kept before it,
so the rule is a scan in that order.  Spark brings the deliveries of each post
together and sorts them; every task then reads its rows once, many posts at a
time, and remembers no more than the last row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

# Redelivery window, in microseconds (one hour).
WINDOW_MICROS = 3600 * 1_000_000

def keep_scan(times_us, window_us: int, last_kept: int | None = None) -> np.ndarray:
    """Kept mask for arrival times sorted in processing order.

    Each kept delivery jumps straight to the first time beyond its window,
    so the cost is one binary search per kept delivery.
    """
    times = np.asarray(times_us, dtype=np.int64)
    keep = np.zeros(len(times), dtype=bool)
    i = 0 if last_kept is None else int(np.searchsorted(times, last_kept + window_us, side="right"))
    while i < len(times):
        keep[i] = True
        i = int(np.searchsorted(times, times[i] + window_us, side="right"))
    return keep


def _scan(window_us: int):
    """Leaves out redeliveries and copies from rows sorted by post, arrival time and line."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_post = last_line = last_kept = None
        for batch in batches:
            keep = []
            for post, us, line in zip(*(batch.column(c).to_pylist() for c in ("post_id", "_us", "line_id"))):
                if post is None:
                    kept = line != last_line
                else:
                    kept = post != last_post or (us is not None and us > last_kept + window_us)
                if kept:
                    last_kept = us
                last_post, last_line = post, line
                keep.append(kept)
            yield batch.filter(pa.array(keep, pa.bool_()))
    return scan


def kept_first_deliveries(posts: DataFrame, window_micros: int = WINDOW_MICROS) -> DataFrame:
    """Deliveries kept by the redelivery rule: (line_id, post_id, arrival_ts).

    ``posts`` has line_id, post_id (may be NULL) and arrival_ts; of copies of a
    line one counts.  Lines without a post id are all kept, and spread by their
    own id.
    """
    lines = posts.select("line_id", "post_id", "arrival_ts", F.unix_micros("arrival_ts").alias("_us"))
    ordered = (lines.repartition(F.coalesce("post_id", "line_id"))
               .sortWithinPartitions("post_id", F.asc_nulls_last("_us"), "line_id"))
    return ordered.mapInArrow(_scan(window_micros), ordered.schema).drop("_us")
