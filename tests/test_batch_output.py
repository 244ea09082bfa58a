"""What is done with each batch's counts: SQL, JSON, and publishing what the broker takes."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtally.plans import feed_jobs, stream_jobs, tag_jobs
from tagtally.sources.workspace import run_folder
from tagtally.streaming import guard, snapshots
from tests.compare import norm
from tests.model import Model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, Model(tables_dir)


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_sql_sees_one_batch_at_a_time(spark, case):
    tables_dir, m = case
    counts = m.with_zeros(sorted(m.arrival_batches))
    by_batch = {}
    for (b, tag), n in counts.items():
        by_batch.setdefault(b, []).append((-n, tag))
    top = Counter((b, tag, -n) for b, tags in by_batch.items() for n, tag in sorted(tags)[:10])
    assert rows(tag_jobs.query_counts(spark, tables_dir)) == top
    number = "WITH used AS (SELECT * FROM hashtags) SELECT count(*) AS n FROM used -- all of them"
    assert rows(tag_jobs.query_counts(spark, tables_dir, number)) == Counter((b, len(t)) for b, t in by_batch.items())


def test_statements_that_run_batch_by_batch(spark):
    counts = spark.createDataFrame([(1, "#a", 3), (1, "#b", 5), (2, "#a", 1)], "batch_id long, hashtag string, hashtag_count long")
    most = "SELECT hashtag FROM hashtags WHERE hashtag_count = (SELECT max(hashtag_count) FROM hashtags)"
    assert rows(tag_jobs.tag_ops.query_each_batch(counts, most)) == Counter([(1, "#b"), (2, "#a")])
    with pytest.raises(Exception, match="nothing"):
        tag_jobs.tag_ops.query_each_batch(counts, "SELECT nothing FROM hashtags")


def test_counts_as_json_and_projected_posts(spark, case):
    tables_dir, m = case
    got = tag_jobs.counts_to_json(spark, tables_dir).collect()
    assert all(json.loads(r["value"])["_1"] == r["hashtag"] and len(json.loads(r["value"])) == 2 for r in got)
    assert Counter({(r["batch_id"], r["hashtag"]): json.loads(r["value"])["_2"] for r in got}) == m.with_zeros(sorted(m.arrival_batches))
    assert rows(feed_jobs.project_posts(spark, tables_dir)) == Counter((p["text"], p["created_at"]) for p in m.posts.values())


def test_only_refused_messages_are_quarantined(spark, case):
    tables_dir, m = case
    folder = run_folder(spark, "test-quarantine")
    bad = stream_jobs.quarantine_failed_batches(spark, tables_dir, folder=folder)
    good = snapshots.read_all(spark, f"{folder}/published", stream_jobs.QUARANTINE_SCHEMA)
    want = {True: Counter(), False: Counter()}
    for (b, tag), n in m.sparse.items():
        want[re.fullmatch("[A-Za-z0-9._-]{1,249}", tag[1:]) is not None][b, tag[1:]] += n
    # A batch whose lines come in several micro-batches gets a message from each.
    for table, right in ((good, True), (bad, False)):
        found = Counter()
        for r in table.collect():
            found[r["batch_id"], r["topic"]] += int(r["value"])
        assert found == want[right]
    assert want[True]


@pytest.mark.parametrize("most", [500, 3])
def test_rows_at_fault_are_found_by_halving(spark, monkeypatch, most):
    monkeypatch.setattr(guard, "MOST_TRIALS", most)
    root = run_folder(spark, "test-guard")
    calls = []

    def put_out(df, epoch):
        calls.append(epoch)
        if df.where("n IN (7, 70)").count():
            raise ValueError("made up for the test")
        snapshots.write(df, f"{root}/out", epoch)

    numbers = spark.range(100).select(F.col("id").alias("n"))
    guard.isolate_failing_rows(put_out, f"{root}/bad", by="n")(numbers, 0)
    out, bad = ({r["n"] for r in spark.read.parquet(f"{root}/{name}").collect()} for name in ("out", "bad"))
    assert out | bad == set(range(100)) and not out & bad and {7, 70} <= bad
    assert bad == {7, 70} or most == 3
    assert len(calls) < 60
    with pytest.raises(ValueError, match="made up"):
        guard.isolate_failing_rows(put_out, f"{root}/bad", by="n", on_error="fail")(numbers, 1)
