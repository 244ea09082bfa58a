"""Counts by creation time keep only what they need: few columns of a post, one mark per arrival batch."""

import datetime as dt
import json

from tagtally.operators.tracks import load_tracks
from tagtally.sources import tables
from tagtally.streaming.event_time import timed_counts, timed_posts

NOON = dt.datetime(2024, 5, 6, 12)


def posts_of(spark, *posts):
    """Made-up posts of one arrival batch: (line_id, text, created_at)."""
    tracks = load_tracks(spark.createDataFrame([("a",)], "track string"))
    lines = spark.createDataFrame([(n, NOON, None, json.dumps({"text": text, "created_at": at, "lang": "en"}))
                                   for n, text, at in posts], tables.FEED_LINES_SCHEMA)
    return timed_posts(lines, tracks, None), tracks


def test_a_batch_has_one_mark_with_its_latest_creation_time(spark):
    posts, tracks = posts_of(spark, (1, "a #a b", "Mon May 06 11:58:00 +0000 2024"), (2, "a", "Mon May 06 11:59:00 +0000 2024"),
                             (2, "a", "Mon May 06 11:59:00 +0000 2024"), (None, "a", "Mon May 06 11:57:00 +0000 2024"),
                             (3, "a #a b", None), (4, "a #a b", "yesterday"))
    rows = timed_counts(posts, tracks, None).select("event_ts", "hashtag", "hashtag_count").collect()
    assert sorted(map(tuple, rows)) == [(NOON - dt.timedelta(minutes=2), "#a", 1), (NOON - dt.timedelta(minutes=1), None, 0)]


def test_times_are_parsed_once_and_only_needed_columns_are_kept(spark):
    posts, _ = posts_of(spark, (1, "a", ""))
    assert set(posts.columns) == {"line_id", "arrival_ts", "batch_id", "value", "event_ts"}
    plan = posts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MMM dd HH:mm:ss Z yyyy") == 1
