"""Idle tags report zeros by timer, also after a restart."""

import datetime as dt
from collections import Counter

from tagtally.plans import stream_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tests.compare import norm
from tests.model import Model, batch

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def counts(df):
    return Counter({(r["batch_id"], r["hashtag"]): r["hashtag_count"] for r in df.collect()})


def test_every_closed_batch_has_all_tags_seen(spark, sf001):
    m = Model(sf001)
    last = batch(max(norm(p["arrival_ts"]) for p in m.forwarded.values()))
    got = stream_jobs.idle_tag_counts(spark, sf001)
    assert got.count() == len(counts(got))
    assert dict(counts(got)) == {(b, tag): n for (b, tag), n in m.zeros.items() if b < last}


def test_zeros_come_without_posts_of_the_tag_and_across_restarts(spark):
    root = run_folder(spark, "test-idle")
    spark.createDataFrame([("a",), ("b",)], "track string").withColumn("added_ts", stream_jobs.F.lit(None).cast("timestamp")) \
        .write.parquet(f"{root}/tracks.parquet")
    # Made-up posts for the test; each file comes in a run of its own.
    days = [[(1, 1, "#a #a"), (2, 25, "#b")], [(3, 45, "-"), (4, 65, "#b"), (2, 25, "#b")], [(5, 130, "-")]]
    sizes = []
    for rows in days:
        lines = [(i, T0 + dt.timedelta(seconds=s), None, '{"created_at":"now","lang":"en","text":"a x ' + tags + ' y"}')
                 for i, s, tags in rows]
        spark.createDataFrame(lines, tables.FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed_lines.parquet")
        got = stream_jobs.idle_tag_counts(spark, root, f"{root}/job")
        sizes.append(got.count())
    b0 = batch(T0)
    assert dict(counts(got)) == {(b0 + b, "#" + t): {(0, "a"): 2, (1, "b"): 1, (3, "b"): 1}.get((b, t), 0)
                                 for t, first in (("a", 0), ("b", 1)) for b in range(first, 6)}
    assert sizes == [1, 5, 11]
