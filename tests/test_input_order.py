"""Streams give the same rows from one file, a folder of parts, and files that come out of order."""

import os

import pytest
from pyspark.sql import functions as F

from tagtally.functions.json_lines import is_post, json_string, with_doc
from tagtally.functions.times import parse_created_at, utc_hour
from tagtally.plans import stream_jobs


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def parted(spark, sf001, tmp_path_factory):
    """The feed as a folder of hourly parts, the newest written first and so read first."""
    folder = str(tmp_path_factory.mktemp("parted"))
    feed = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    for hour in (14, 12, 13):
        feed.where(F.hour("arrival_ts") == hour).coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    for name in ("tracks", "broker_topics", "counters", "count_messages"):
        os.symlink(f"{sf001}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["feed_landing", "hashtag_count_stream", "relay_forward_stream"])
def test_parts_out_of_order_lose_nothing(spark, sf001, parted, monkeypatch, job):
    want = rows(getattr(stream_jobs, job)(spark, sf001))
    whole = stream_jobs.feed_stream
    monkeypatch.setattr(stream_jobs, "feed_stream", lambda s, d: whole(s, d, max_files_per_trigger=1))
    assert want and rows(getattr(stream_jobs, job)(spark, parted)) == want


def test_times_do_not_depend_on_the_session(spark):
    moment = spark.createDataFrame([("Mon May 06 13:17:16 +0000 2024",)], "t string")
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        at = parse_created_at(F.col("t"))
        found.append(tuple(moment.select(F.unix_seconds(at), F.unix_seconds(utc_hour(at))).first()))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(1715001436, 1715000400)] * 3


def test_last_value_of_a_repeated_key_counts(spark):
    line = spark.createDataFrame([('{"text":"a","created_at":"x","text":"b"}',)], "value string")
    assert with_doc(line).select(is_post(F.col("doc")), json_string(F.col("doc"), "$.text")).first()[:] == (True, "b")
