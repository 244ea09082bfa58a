"""Raw lines and decoded texts are compared in one pass over the feed."""

import datetime as dt
import json

import pytest

from tagtally.operators import tracks as track_ops
from tagtally.plans import tag_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder


@pytest.fixture(scope="module")
def tables_dir(spark):
    """Made-up posts: a tag may stand alone in the raw line, in the text, in both or in neither."""
    folder = run_folder(spark, "test-scopes")
    values = [json.dumps({"text": text, "created_at": "", "lang": "en", "more": more}) for text, more in
              (("#a a", ""), ("a #a #a x", ""), ("a #b b", "x #b x"), ("a", "x #c x"), (None, "x #c x"))]
    lines = [(i, dt.datetime(2024, 5, 6), None, v) for i, v in enumerate(values)]
    no_id = (None, dt.datetime(2024, 5, 6), None, values[3])
    spark.createDataFrame([*lines, lines[1], no_id, no_id, (9, dt.datetime(2024, 5, 6), None, "none")],
                          tables.FEED_LINES_SCHEMA).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame([(t, None) for t in ("a", "b", "c", "d", "a")], tables.TRACKS_SCHEMA).write.parquet(f"{folder}/tracks.parquet")
    return folder


@pytest.mark.parametrize("most_inline", [10, 0])
def test_each_scope_counts_on_its_own(spark, tables_dir, monkeypatch, most_inline):
    monkeypatch.setattr(track_ops, "MAX_INLINE_TRACKS", most_inline)
    assert {tuple(r) for r in tag_jobs.tag_counts_text_scope(spark, tables_dir).collect()} == {("#a", 3), ("#b", 1)}
    found = {tuple(r) for r in tag_jobs.scope_comparison(spark, tables_dir).collect()}
    missing_id = 1 if most_inline else 0  # joins on line_id leave out lines without one
    assert found == {("#a", 2, 3, -1), ("#b", 2, 1, 1), ("#c", 1 + missing_id, 0, 1 + missing_id)}


def test_the_feed_is_read_once(spark, tables_dir):
    plan = tag_jobs.scope_comparison(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
