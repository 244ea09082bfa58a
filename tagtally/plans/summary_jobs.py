"""Jobs that keep small, mergeable summaries of the feed and answer from those alone.

Each micro-batch of the feed adds its own summaries to a folder.  ``folder``
names it, and the job's progress is kept beside them: a later call with the same
folder reads only what is new in the feed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagtally.operators import feed as feed_ops
from tagtally.operators import periods as period_ops
from tagtally.operators import sprees as spree_ops
from tagtally.operators import tags as tag_ops
from tagtally.plans.inputs import Inputs
from tagtally.plans.stream_jobs import feed_stream
from tagtally.sources.workspace import run_folder
from tagtally.streaming import snapshots
from tagtally.streaming.landing import run_foreach_batch


def summarised(spark: SparkSession, tables_dir: str, folder: str, schema: T.StructType,
               summarise: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """All summaries in ``folder``, after those of new lines were added.

    ``summarise`` gets the new lines, and those with tracked tags together with
    their author and ``hits``.
    """
    inp = Inputs(spark, tables_dir)

    def add(lines: DataFrame, epoch: int) -> None:
        found = feed_ops.forwarded(lines, inp.tracks, inp.tracks_df)
        hits = tag_ops.line_hits(found, inp.tracks, inp.tracks_df, keep=("user_id",))
        snapshots.write(summarise(lines, hits), f"{folder}/summaries", epoch)

    run_foreach_batch(feed_stream(spark, tables_dir), add, f"{folder}/checkpoint", lines_once=True).awaitTermination()
    return snapshots.read_all(spark, f"{folder}/summaries", schema)


def tag_period_report(spark: SparkSession, tables_dir: str, periods: DataFrame | None = None,
                      folder: str | None = None) -> DataFrame:
    """Tags used in each period, how often and by about how many authors.

    ``periods`` has ``from_ts, to_ts`` on full ten minutes; without it, every
    period between two slots with input is reported.
    """
    summaries = summarised(spark, tables_dir, folder or run_folder(spark, "tag_period_report"),
                           period_ops.SUMMARY_SCHEMA, period_ops.span_summaries)
    return period_ops.period_report(summaries, period_ops.every_period(summaries) if periods is None else periods)


def tag_sprees(spark: SparkSession, tables_dir: str, pause_seconds: int = 600, folder: str | None = None) -> DataFrame:
    """Sprees of each author with each tracked tag; one ends when the next use comes more than the pause later.

    A folder belongs to one length of pause.
    """
    parts = summarised(spark, tables_dir, folder or run_folder(spark, "tag_sprees"), spree_ops.PARTS_SCHEMA,
                       lambda lines, hits: spree_ops.spree_parts(hits, pause_seconds))
    return spree_ops.sprees(parts, pause_seconds)
