"""Frequent items with a mergeable Misra-Gries summary.

Each task folds its tokens, one Arrow batch at a time, into a summary of
at most ``k`` counters; when it overflows, the (k+1)-th largest counter is
subtracted from all and non-positive ones are dropped.  Every estimate
then satisfies  f - n/(k+1) <= f_hat <= f  for the task's n items, and
summing the per-task summaries by token keeps the bound for the total N.
Memory per task is O(k) whatever the data size; the per-token sums run as
an ordinary Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("est", T.LongType()),
])


def shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest and drop <= 0."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    out = counts - cut
    return out[out > 0]


def summarize(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """One task's summary, plus a row with token NULL holding its item count."""
    summary = pd.Series(dtype="int64")
    n = 0
    for pdf in batches:
        if pdf.empty:
            continue
        n += len(pdf)
        batch = pdf["token"].value_counts()
        summary = shrink(summary.add(batch, fill_value=0).astype("int64"), k)
    tokens = list(summary.index.astype(object)) + [None]
    yield pd.DataFrame({"token": tokens, "est": list(summary.to_numpy(dtype="int64")) + [n]})


def misra_gries(tokens: DataFrame, k: int) -> DataFrame:
    """(token, est): summed per-task summaries of ``token``; token NULL holds N."""
    parts = tokens.select("token").mapInPandas(lambda it: summarize(it, k), _SUMMARY_SCHEMA)
    return parts.groupBy("token").agg(F.sum("est").cast("bigint").alias("est"))
