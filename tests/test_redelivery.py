"""Redelivered posts are left out in one pass over sorted rows."""

import datetime as dt
import json

from tagtally.operators.redelivery import kept_first_deliveries
from tagtally.plans import stream_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder

NOON = dt.datetime(2024, 5, 6, 12)


def deliveries(spark, *rows):
    """A table of (line_id, post_id, minutes after noon)."""
    return spark.createDataFrame([(line, post, NOON + dt.timedelta(minutes=m)) for line, post, m in rows],
                                 "line_id bigint, post_id bigint, arrival_ts timestamp")


def test_a_post_is_kept_again_after_an_hour_without_a_kept_delivery(spark):
    posts = deliveries(spark, (1, 7, 0), (2, 7, 60), (3, 7, 61), (4, 7, 120), (5, 7, 122), (5, 7, 122),
                       (6, 8, 0), (7, None, 0), (7, None, 0), (8, None, 0), (10, 9, 5), (9, 9, 5))
    kept = kept_first_deliveries(posts)
    assert kept.columns == ["line_id", "post_id", "arrival_ts"]
    assert sorted(r["line_id"] for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 9]


def test_python_is_not_called_for_each_post(spark):
    plan = kept_first_deliveries(deliveries(spark, (1, 7, 0), (2, 7, 1)))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_a_stream_of_posts_is_scanned_once(spark):
    tables_dir = run_folder(spark, "test-redelivery")
    value = json.dumps({"id": 7, "text": "", "created_at": ""})
    spark.createDataFrame([(line, NOON + dt.timedelta(minutes=m), None, value) for line, m in ((1, 0), (2, 9), (3, 70))],
                          tables.FEED_LINES_SCHEMA).write.parquet(f"{tables_dir}/feed_lines.parquet")
    kept = stream_jobs.dedup_posts_stream(spark, tables_dir)
    assert sorted(r["line_id"] for r in kept.collect()) == [1, 3]
    assert "FlatMapGroups" not in kept._jdf.queryExecution().executedPlan().toString()
