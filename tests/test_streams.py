"""Streaming jobs: results equal the table rules, across restarts and replays."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtally.operators.tracks import load_tracks
from tagtally.plans import stream_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tagtally.streaming.counting import TagCountJob, count_stream
from tagtally.streaming.event_time import EventTimeCountJob
from tagtally.streaming.landing import run_foreach_batch
from tests.compare import norm
from tests.model import Model, batch, event_time_counts, merge_counters


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, Model(tables_dir)


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def stream_rows(m: Model) -> dict:
    return m.with_zeros(sorted(m.arrival_batches))


def test_count_stream_publishes_zero_filled_batches(spark, case):
    d, m = case
    got = rows(stream_jobs.hashtag_count_stream(spark, d))
    assert got == Counter((b, t, t[1:], n) for (b, t), n in stream_rows(m).items())


def test_backfill_covers_every_batch_of_the_span(spark, case):
    d, m = case
    got = rows(stream_jobs.hashtag_count_backfill(spark, d))
    assert got == Counter((b, t[1:], str(n).encode()) for (b, t), n in m.zeros.items())


def test_feed_to_counters_end_to_end(spark, case):
    d, m = case
    assert rows(stream_jobs.feed_to_counters(spark, d)) == Counter((t[1:], n) for t, n in m.totals.items())


def test_commit_replay_and_snapshots(spark, case):
    d, m = case
    sums = Counter()
    for (b, t), n in stream_rows(m).items():
        sums[t[1:]] += n
    final = merge_counters(m.counters, sums)
    assert rows(stream_jobs.counter_commit_replay(spark, d)) == Counter(final.items())
    snaps = stream_jobs.counter_snapshots(spark, d)
    last = snaps.agg(F.max("batch_id")).first()[0]
    assert rows(snaps.where(F.col("batch_id") == last).select("tags", "count")) == Counter(final.items())
    state, want = dict(m.counters), Counter()
    by_batch = {}
    for (b, t), n in stream_rows(m).items():
        by_batch.setdefault(b, Counter())[t[1:]] += n
    for b in sorted(by_batch):
        state = merge_counters(state, by_batch[b])
        want.update((b, k, v) for k, v in state.items())
    assert rows(snaps) == want


def test_counter_consumer(spark, case):
    d, m = case
    start = m.consumer_start()
    topics = {t for t, p, c in m.topics if c <= start}
    want = Counter()
    for k, delta in m.accepted.items():
        if k[0] in topics and m.records[k][3] >= start:
            want[k[0]] += delta
    assert rows(stream_jobs.counter_consumer(spark, d)) == Counter(want.items())


def test_read_topic_messages_stream(spark, case):
    d, m = case
    got = rows(stream_jobs.read_topic_messages_stream(spark, d))
    assert got == Counter(m.records.values())
    only = rows(stream_jobs.read_topic_messages_stream(spark, d, topics=["metroline"]))
    assert only == Counter(r for r in m.records.values() if r[0] == "metroline")


def test_feed_landing(spark, case):
    d, m = case
    got = rows(stream_jobs.feed_landing(spark, d))
    want = Counter((lid, p["arrival_ts"], batch(p["arrival_ts"]), p["value"]) for lid, p in m.posts.items())
    assert got == want


def test_dedup_posts_stream(spark, case):
    d, m = case
    kept = m.kept_deliveries()
    got = rows(stream_jobs.dedup_posts_stream(spark, d))
    assert got == Counter((lid, m.posts[lid]["post_id"], m.posts[lid]["arrival_ts"]) for lid in kept)


def test_event_time_counts(spark, case):
    d, m = case
    got = rows(stream_jobs.event_time_tag_counts(spark, d))
    assert got == Counter((w, t, n) for (w, t), n in event_time_counts(m).items())


def test_relay_stream_equals_rule(spark, case):
    d, m = case
    got = rows(stream_jobs.relay_forward_stream(spark, d))
    assert got == Counter((lid, p["arrival_ts"], p["value"]) for lid, p in m.forwarded.items())


# --- state across micro-batches, built row by row -------------------------

def post(text):
    # A made-up post for the test: English, with the given text.
    return '{"created_at":"Mon May 06 12:00:00 +0000 2024","text":"' + text + '","lang":"en"}'


T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def write_batches(spark, folder, batches):
    """One file per 20-second batch, written in order (increasing mtimes)."""
    line = 0
    for i, texts in enumerate(batches):
        rows_ = []
        for text in texts:
            line += 1
            rows_.append((line, T0 + dt.timedelta(seconds=20 * i + 1), None, post(text) if text else "none"))
        df = spark.createDataFrame(rows_, tables.FEED_LINES_SCHEMA) if rows_ else None
        if df is not None:
            df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:03d}"))
    return folder


def feed_files(spark, folder):
    return (spark.readStream.schema(tables.FEED_LINES_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(folder))


def run_job(spark, folder, root, tracks, crash_epoch=None):
    job = TagCountJob(f"{root}/job", tracks, preview=False)

    def crashing(df, epoch_id):
        job(df, epoch_id)
        if epoch_id == crash_epoch:
            raise RuntimeError("stop after this epoch")

    if crash_epoch is not None:
        with pytest.raises(Exception):
            count_stream(feed_files(spark, folder), crashing, f"{root}/checkpoint").awaitTermination()
    count_stream(feed_files(spark, folder), job, f"{root}/checkpoint").awaitTermination()
    job.finish(spark)
    return job


def test_zeros_follow_the_first_occurrence_and_survive_restart(spark):
    tracks = load_tracks(spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "track string"))
    root = run_folder(spark, "test-state")
    folder = write_batches(spark, f"{root}/feed", [
        ["none"], ["x #a #a #b y a b"], ["x #b y b"], ["none"], ["x #a #c y a c"]])
    b0 = batch(T0)
    want = Counter({(b0 + 1, "#a", 2): 1, (b0 + 1, "#b", 1): 1,
                    (b0 + 2, "#a", 0): 1, (b0 + 2, "#b", 1): 1,
                    (b0 + 3, "#a", 0): 1, (b0 + 3, "#b", 0): 1,
                    (b0 + 4, "#a", 1): 1, (b0 + 4, "#b", 0): 1, (b0 + 4, "#c", 1): 1})
    plain = run_job(spark, folder, f"{root}/plain", tracks)
    got = rows(plain.published(spark).select("batch_id", "hashtag", "hashtag_count"))
    assert got == want
    for crash in (0, 1, 2, 3):
        again = run_job(spark, folder, f"{root}/crash{crash}", tracks, crash_epoch=crash)
        assert rows(again.published(spark).select("batch_id", "hashtag", "hashtag_count")) == want


def test_one_arrival_batch_split_over_micro_batches_is_published_once(spark):
    tracks = load_tracks(spark.createDataFrame([("a",)], "track string"))
    root = run_folder(spark, "test-split")
    rows_a = [(1, T0 + dt.timedelta(seconds=2), None, post("x #a y a"))]
    rows_b = [(2, T0 + dt.timedelta(seconds=9), None, post("x #a #a y a"))]
    for i, r in enumerate((rows_a, rows_b)):
        spark.createDataFrame(r, tables.FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/part-{i}")
    job = run_job(spark, f"{root}/feed", f"{root}/run", tracks)
    assert rows(job.published(spark).select("batch_id", "hashtag", "hashtag_count")) == Counter(
        {(batch(T0), "#a", 3): 1})


def test_counter_consumer_with_a_huge_topic_listing(spark, sf001, monkeypatch):
    m = Model(sf001)
    inline = rows(stream_jobs.counter_consumer(spark, sf001))
    monkeypatch.setattr(stream_jobs, "MAX_INLINE_TOPICS", 0)
    assert rows(stream_jobs.counter_consumer(spark, sf001)) == inline
    assert inline
    assert m.records


def test_running_totals_stream_in_complete_mode(spark, sf001):
    from tagtally.plans.inputs import Inputs
    from tagtally.streaming.counting import PUBLISHED_SCHEMA, running_totals_stream
    m = Model(sf001)
    root = run_folder(spark, "test-running")
    job = stream_jobs.run_count_job(spark, stream_jobs.feed_stream(spark, sf001), Inputs(spark, sf001),
                                    f"{root}/count", preview=False)
    published = (spark.readStream.schema(PUBLISHED_SCHEMA).option("recursiveFileLookup", "true")
                 .parquet(job.published_root))
    q = (running_totals_stream(published).writeStream.outputMode("complete").format("memory")
         .queryName("running_totals_check").option("checkpointLocation", f"{root}/ck").start())
    q.processAllAvailable()
    got = rows(spark.table("running_totals_check"))
    q.stop()
    assert got == Counter(m.totals.items())


def feed_out_of_order(spark, monkeypatch, name, files):
    """A feed folder whose files come one per micro-batch, in the given order."""
    root = run_folder(spark, name)
    for i, lines in enumerate(files):
        spark.createDataFrame(lines, tables.FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/part-{i}")
    monkeypatch.setattr(stream_jobs, "feed_stream", lambda session, _: feed_files(session, f"{root}/feed"))
    return root


def test_posts_far_behind_earlier_files_are_kept(spark, monkeypatch):
    # Made-up posts for the test: the last file is five hours older than the first.
    def line(number, hours, post_id):
        value = post("x").replace("{", '{"id":' + str(post_id) + ",", 1) if post_id else post("x")
        return number, T0 + dt.timedelta(hours=hours), None, value

    root = feed_out_of_order(spark, monkeypatch, "test-late-posts", [
        [line(1, 5, 7)], [line(2, 5.5, 7)], [line(3, 0.5, 7), line(4, 0, None)], [line(5, 0, 7)]])
    assert {r["line_id"] for r in stream_jobs.dedup_posts_stream(spark, root).collect()} == {1, 4, 5}


def test_event_time_watermark_comes_from_earlier_arrival_batches_only(spark):
    tracks = load_tracks(spark.createDataFrame([("a",)], "track string"))
    root = run_folder(spark, "test-event-time")

    def line(number, seconds, created):
        # Made-up posts for the test.
        return number, T0 + dt.timedelta(seconds=seconds), None, post("x #a y a").replace("12:00:00", created)

    # One arrival batch over two files, then an older one.
    for i, lines in enumerate([[line(1, 41, "12:30:00")], [line(2, 42, "12:00:00")], [line(3, 1, "12:01:00")]]):
        spark.createDataFrame(lines, tables.FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/part-{i}")
    job = EventTimeCountJob(f"{root}/job", tracks, hold=True)
    run_foreach_batch(feed_files(spark, f"{root}/feed"), job, f"{root}/checkpoint").awaitTermination()
    job.finish(spark)
    want = {(T0 + dt.timedelta(minutes=m), "#a", 1) for m in (0, 1, 30)}
    assert {tuple(r) for r in job.windows(spark).collect()} == want
