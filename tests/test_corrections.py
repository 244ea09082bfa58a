"""The change log of minute counts, against the rule and for late files and crashes."""

import datetime as dt
from collections import Counter

import pytest

from tagtally.operators.tracks import load_tracks
from tagtally.plans import stream_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tagtally.streaming import corrections
from tagtally.streaming.landing import run_foreach_batch
from tests.compare import norm
from tests.model import Model, batch, parse_created

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)


def changes_by_hand(uses):
    """Rows for (arrival batch, minute, tag) of each occurrence, read in order of arrival."""
    out, said = [], Counter()
    due = Counter((max(b, batch(minute) + 2), minute, tag) for b, minute, tag in uses)
    for (b, minute, tag), n in sorted(due.items()):
        out.append((b, minute, tag, said[minute, tag], said[minute, tag] + n))
        said[minute, tag] += n
    return set(out)


@pytest.mark.parametrize("case", ["sf001", "odd"])
def test_changes_follow_the_rule(spark, request, case):
    tables_dir = request.getfixturevalue(case)
    m = Model(tables_dir)
    made = {i: parse_created(p["created_at"]) for i, p in m.forwarded.items()}
    uses = [(b, made[i].replace(second=0), tag) for i, _, b, tag in m.occurrences if made[i]]
    folder = run_folder(spark, "test-corrections")
    got = [tuple(norm(v) for v in r) for r in stream_jobs.live_count_corrections(spark, tables_dir, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == changes_by_hand(uses)
    again = stream_jobs.live_count_corrections(spark, tables_dir, folder).collect()
    assert sorted(tuple(norm(v) for v in r) for r in again) == sorted(got)


def line(number, arrival, created):
    # A made-up post for the test: it arrives so many seconds after T0 and was created so many before or after.
    stamp = (T0 + dt.timedelta(seconds=created)).strftime("%a %b %d %H:%M:%S +0000 %Y")
    value = '{"created_at":"' + stamp + '","lang":"en","text":"a x #a y"}'
    return number, T0 + dt.timedelta(seconds=arrival), None, value


def test_minutes_are_published_early_and_late_posts_correct_them(spark, monkeypatch):
    files = [[line(1, 5, 1), line(2, 50, 45)], [line(3, 130, 50)], [line(4, 10, 9), line(1, 5, 1)], [line(5, 260, 250)]]
    root = run_folder(spark, "test-early")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, tables.FEED_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/feed/part-{i}")
    feed = (spark.readStream.schema(tables.FEED_LINES_SCHEMA).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", "1").parquet(f"{root}/feed"))
    tracks = spark.createDataFrame([("a",)], "track string")
    job = corrections.MinuteChanges(f"{root}/job", load_tracks(tracks), tracks)
    seen = []

    def stopping(lines, epoch):
        job(lines, epoch)
        seen.append({tuple(norm(v) for v in r) for r in job.changes(spark).collect()})
        if len(seen) in (2, 3):
            raise RuntimeError("stopped before the micro-batch was noted")

    while True:
        try:
            run_foreach_batch(feed, stopping, f"{root}/checkpoint").awaitTermination()
            break
        except Exception as error:
            assert "stopped before" in str(error), error
    b0 = batch(T0)
    # The first minute is out before the input ends, and what is out never changes.
    assert seen[0] == set() and (b0 + 2, T0, "#a", 0, 2) in seen[1]
    assert all(a <= b for a, b in zip(seen, seen[1:]))
    job.finish(spark)
    rows = [tuple(norm(v) for v in r) for r in job.changes(spark).collect()]
    totals = Counter()
    for _, minute, _, old, new in rows:
        totals[minute] += new - old
    assert totals == {T0: 4, T0 + dt.timedelta(minutes=4): 1}
    assert [tuple(r) for r in job.counters.read(spark).collect()] == [("a", 5)]
