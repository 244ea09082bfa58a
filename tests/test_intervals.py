"""Offset intervals against plain sets."""

import random

import pytest

from tagtally.operators import intervals
from tagtally.sources.workspace import run_folder
from tagtally.streaming.counters import CounterTable


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_intervals_hold_exactly_the_offsets_read(spark, monkeypatch, block):
    monkeypatch.setattr(intervals, "BLOCK", block)
    draw = random.Random(block)
    known, ledger = set(), spark.createDataFrame([], intervals.INTERVALS_SCHEMA)
    for _ in range(3):
        records = [(draw.choice("ab"), draw.randrange(2), draw.randrange(-5, 25)) for _ in range(20)]
        table = spark.createDataFrame(records, "source string, partition int, offset long")
        assert {tuple(r) for r in intervals.not_in(table, ledger).collect()} == set(records) - known
        known |= set(records)
        ledger = spark.createDataFrame(intervals.added(ledger, table).collect(), intervals.INTERVALS_SCHEMA)
        rows = ledger.collect()
        assert sorted((r["source"], r["partition"], i) for r in rows for i in range(r["first"], r["last"] + 1)) == sorted(known)
        # As few as possible: one for each offset whose predecessor is missing.
        assert len(rows) == sum((s, p, o - 1) not in known for s, p, o in known)


def test_counters_take_each_record_once_and_keep_a_short_ledger(spark):
    table = CounterTable(f"{run_folder(spark, 'test-ledger')}/counters")
    schema = "source string, partition int, offset long, tags string, delta long"

    def take(*offsets):
        rows = [("a", 0, o, "a", None if o == 3 else 1) for o in offsets]
        table.commit(spark, spark.createDataFrame(rows + rows[:1], schema))
        return table.read(spark).collect()[0]["count"], table.ledger(spark).count()

    assert take(*range(5)) == (4, 1)
    assert take(*range(2, 9)) == (8, 1)
    assert take(20, 21) == (10, 2)
    assert take(*range(30)) == (29, 1)
