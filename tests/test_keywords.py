"""Keyword matching cuts each text into words once, however many keywords are tracked."""

import json

from tagtally.operators.feed import keyword_posts
from tagtally.operators.tracks import load_tracks
from tagtally.sources import tables


def matches(spark, texts, tracks):
    lines = [(i, None, None, json.dumps({"text": t, "created_at": "x"})) for i, t in enumerate(texts)]
    return keyword_posts(spark.createDataFrame(lines, tables.FEED_LINES_SCHEMA),
                         load_tracks(spark.createDataFrame([(t,) for t in tracks], "track string")))


def test_all_spellings_of_a_matched_keyword_are_listed(spark):
    found = matches(spark, ["At the METRO, metro or Park", "parks", "a b", ""], ["metro", "Metro", "park", "park", "a b", ""])
    assert {r["line_id"]: r["matched"] for r in found.collect()} == {0: ["Metro", "metro", "park"]}


def test_words_are_cut_once(spark):
    plan = matches(spark, ["x"], ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
