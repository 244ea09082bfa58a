"""Stream jobs read their input once and judge each line once."""

import datetime as dt
import json

from tagtally.operators import feed as feed_ops
from tagtally.operators.tracks import load_tracks
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tagtally.streaming.landing import RelayJob
from tagtally.streaming.seen_lines import SeenLines

NOON = dt.datetime(2024, 5, 6, 12)


def feed(spark, *numbers):
    """Made-up lines: posts, except for those with even numbers."""
    rows = [(n, NOON + dt.timedelta(minutes=n or 0), None,
             json.dumps({"text": "a", "created_at": "", "lang": "en"}) if n is None or n % 2 else "none") for n in numbers]
    return spark.createDataFrame(rows, tables.FEED_LINES_SCHEMA)


def counted(table, passed):
    """The same table, which adds each row that is computed to ``passed``."""
    def add(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    return table.mapInArrow(add, table.schema)


def test_the_first_micro_batch_is_read_once(spark):
    passed = spark.sparkContext.accumulator(0)
    fresh = SeenLines(run_folder(spark, "test-seen")).fresh(counted(feed(spark, 1, 2, 2, 3), passed), 0)
    assert sorted(r["line_id"] for r in fresh.collect()) == [1, 2, 3]
    assert passed.value == 4
    fresh.unpersist()


def test_later_micro_batches_leave_out_lines_taken_before(spark):
    seen = SeenLines(run_folder(spark, "test-seen"))
    for epoch, numbers, want in ((0, (), []), (1, (1, 2, None, None), [None, 1, 2]), (2, (2, 3, 200), [3, 200]),
                                 (2, (2, 3, 200), [3, 200]), (3, (1, 200, 4), [4])):
        fresh = seen.fresh(feed(spark, *numbers), epoch)
        assert sorted((r["line_id"] for r in fresh.collect()), key=lambda n: n or 0) == want
        fresh.unpersist()


def test_dropped_lines_are_judged_once_and_counted(spark, monkeypatch, capsys):
    passed = spark.sparkContext.accumulator(0)
    rejected_lines = feed_ops.rejected_lines
    monkeypatch.setattr(feed_ops, "rejected_lines", lambda lines: counted(rejected_lines(lines), passed))
    job = RelayJob(run_folder(spark, "test-relay"), load_tracks(spark.createDataFrame([("a",)], "track string")))
    job(feed(spark, 1, 2, 3, 4, 6), 0)
    assert "epoch 0 dropped 3 invalid lines" in capsys.readouterr().out
    assert passed.value == 3
    assert sorted(r["line_id"] for r in job.forwarded(spark).collect()) == [1, 3]
