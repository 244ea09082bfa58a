"""Three linked jobs: right totals for any split, order, stop and crash."""

import datetime as dt
import itertools
import random

import pytest

from tagtally.plans import stream_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tagtally.streaming import job_chain, snapshots
from tagtally.streaming.job_chain import Endpoint
from tests.model import Model, batch

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def expected(lines):
    """Totals and number of reported batches by hand, from (batch, tags) of each forwarded line."""
    totals, first = {}, {}
    for b, tags in lines:
        for tag in tags:
            totals[tag] = totals.get(tag, 0) + 1
            first[tag] = min(first.get(tag, b), b)
    return {(t, n, len({b for b, _ in lines if b >= first[t]})) for t, n in totals.items()}


@pytest.mark.parametrize("case", ["sf001", "odd"])
def test_chain_totals(spark, request, case):
    tables_dir = request.getfixturevalue(case)
    m = Model(tables_dir)
    tags = {}
    for line_id, _, _, tag in m.occurrences:
        tags.setdefault(line_id, []).append(tag[1:])
    want = expected([(batch(p["arrival_ts"]), tags.get(lid, [])) for lid, p in m.forwarded.items()])
    folder = run_folder(spark, "test-chain")
    assert {tuple(r) for r in stream_jobs.resumable_job_chain(spark, tables_dir, folder).collect()} == want
    assert {tuple(r) for r in stream_jobs.resumable_job_chain(spark, tables_dir, folder).collect()} == want


class Stopped(RuntimeError):
    pass


def until_done(start, crashes):
    """Start the job again until it ends by itself; it must have been stopped ``crashes`` times."""
    stops = 0
    while True:
        try:
            start().awaitTermination()
            break
        except Exception as error:
            assert "Stopped" in str(error), error
            stops += 1
    assert stops == crashes


def test_jobs_resume_and_take_files_in_any_order(spark, monkeypatch):
    draw = random.Random(4)
    lines = [(draw.randrange(12), draw.choices("abc", k=draw.randrange(3))) for _ in range(30)]
    want = expected([(batch(T0) + b, tags) for b, tags in lines])
    # Made-up posts for the test, each written to two of the files, which hold lines of all times.
    posts = [(i, T0 + dt.timedelta(seconds=20 * b + 1), None,
              '{"created_at":"now","lang":"en","text":"a x ' + "".join(f"#{t} " for t in tags) + 'y"}')
             for i, (b, tags) in enumerate(lines)]
    root = run_folder(spark, "test-resume")
    for part in range(3):
        rows = [p for p in posts if p[0] % 3 == part or (p[0] + 1) % 3 == part]
        spark.createDataFrame(rows, tables.FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed")
    tracks = spark.createDataFrame([("a",), ("b",), ("c",)], "track string")
    one = {"maxFilesPerTrigger": "1"}
    feed = Endpoint("parquet", {"path": f"{root}/feed", **one})
    kept, messages, counters = (Endpoint("parquet", {"path": f"{root}/{n}", **one}) for n in ("kept", "messages", "counters"))

    # Each job dies right after its second and its fourth write, before it can note that.
    def dying(write):
        calls = itertools.count(1)

        def run(*args, **options):
            write(*args, **options)
            if next(calls) in (2, 4):
                raise Stopped("Stopped")
        return run

    with monkeypatch.context() as patch:
        patch.setattr(Endpoint, "write", dying(Endpoint.write))
        until_done(lambda: job_chain.relay(spark, feed, kept, f"{root}/relay", tracks), 2)
    with monkeypatch.context() as patch:
        patch.setattr(snapshots, "write", dying(snapshots.write))
        until_done(lambda: job_chain.count(spark, kept, messages, f"{root}/count", tracks), 2)
    with monkeypatch.context() as patch:
        patch.setattr(job_chain.CounterTable, "commit", dying(job_chain.CounterTable.commit))
        until_done(lambda: job_chain.consume(spark, messages, counters, f"{root}/consume"), 2)
    assert {tuple(r) for r in spark.read.parquet(f"{root}/counters").collect()} == want
