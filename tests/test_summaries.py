"""Period reports and posting sprees, against plain loops over all lines."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtally.operators import periods, sprees
from tagtally.plans import summary_jobs
from tagtally.sources import tables
from tagtally.sources.workspace import run_folder
from tests.compare import norm
from tests.model import EPOCH, Model, micros

SLOT = 600_000_000


def uses_of(m: Model) -> list[tuple]:
    """(arrival, author, tag) of each occurrence."""
    return [(norm(m.forwarded[i]["arrival_ts"]), m.forwarded[i]["user_id"], tag, i) for i, _, _, tag in m.occurrences]


def plain_report(m: Model) -> dict:
    slots = sorted({micros(norm(r[1])) // SLOT for r in m.feed.values()})
    count, authors = Counter(), defaultdict(set)
    for at, author, tag, _ in uses_of(m):
        slot = micros(at) // SLOT
        for a in (s for s in slots if s <= slot):
            for b in (s for s in slots if s >= slot):
                count[a, b, tag] += 1
                authors[a, b, tag] |= {author} - {None}
    edge = lambda s: EPOCH + dt.timedelta(microseconds=s * SLOT)
    return {(edge(a), edge(b + 1), tag): (n, len(authors[a, b, tag])) for (a, b, tag), n in count.items()}


def plain_sprees(uses: list[tuple], pause: float) -> set[tuple]:
    """Uses are (arrival, author, tag, line)."""
    lines = defaultdict(Counter)
    for at, author, tag, line in uses:
        if author is not None:
            lines[author, tag][at, line] += 1
    found = set()
    for (author, tag), times in lines.items():
        group = []
        for (at, _), n in [*sorted(times.items()), ((dt.datetime.max, 0), 0)]:
            if group and (at - group[-1][0]).total_seconds() > pause:
                found.add((author, tag, group[0][0], group[-1][0], len(group), sum(n for _, n in group)))
                group = []
            group.append((at, n))
    return found


def rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


@pytest.mark.parametrize("case", ["sf01", "odd"])
def test_reports_equal_plain_loops(spark, request, case):
    tables_dir = request.getfixturevalue(case)
    m = Model(tables_dir)
    want = plain_report(m)
    got = {r[:3]: r[3:] for r in rows(summary_jobs.tag_period_report(spark, tables_dir))}
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in want.items()}
    assert all(abs(got[k][1] - exact) <= 0.05 * exact for k, (_, exact) in want.items())
    found = rows(summary_jobs.tag_sprees(spark, tables_dir))
    assert len(found) == len(set(found)) and set(found) == plain_sprees(uses_of(m), 600)


def test_any_period_needs_few_spans(spark):
    draw = random.Random(0)
    pairs = [(a, a + draw.randrange(1, 2 ** draw.randrange(1, 14))) for a in (draw.randrange(3_000_000) for _ in range(300))]
    table = spark.createDataFrame([*pairs, (7, 7)], "a long, b long")
    for a, b, spans in table.select("a", "b", periods.covering_spans(F.col("a"), F.col("b"))).collect():
        slots = [s for level, span in spans for s in range(span << level, span + 1 << level)]
        assert sorted(slots) == list(range(a, b))
        assert len(spans) <= 2 * periods.LONGEST + (b - a >> periods.LONGEST)


def test_later_lines_are_added_without_reading_old_ones(spark):
    t0 = dt.datetime(2024, 5, 6, 12, 0, 0)
    root = run_folder(spark, "test-summaries")
    spark.createDataFrame([("a",)], "track string").withColumn("added_ts", F.lit(None).cast("timestamp")) \
        .write.parquet(f"{root}/tracks.parquet")

    def post(number, minute, author, tags="#a"):  # made-up posts for the test
        value = '{"created_at":"now","lang":"en","user":{"id":%s},"text":"a x %s y"}' % (author, tags)
        return number, t0 + dt.timedelta(minutes=minute), None, value

    # The second file brings a copy of a line, and a late use that joins two sprees.
    files = [[post(1, 1, 5), post(2, 21, 5, "#a #a"), post(3, 2, 6), post(4, 3, "null")], [post(1, 1, 5), post(5, 11, 5), post(6, 45, 7)]]
    reports, found = [], []
    for lines in files:
        spark.createDataFrame(lines, tables.FEED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/feed_lines.parquet")
        asked = spark.createDataFrame([(t0, t0 + dt.timedelta(minutes=m)) for m in (10, 30, 50)], "from_ts timestamp, to_ts timestamp")
        reports.append([r[1:] for r in sorted(rows(summary_jobs.tag_period_report(spark, root, asked, f"{root}/periods")))])
        found.append(sorted((r[0], *r[4:]) for r in rows(summary_jobs.tag_sprees(spark, root, folder=f"{root}/sprees"))))
    ends = [t0 + dt.timedelta(minutes=m) for m in (10, 30, 50)]
    assert reports[0] == [(ends[0], "#a", 3, 2), (ends[1], "#a", 5, 2), (ends[2], "#a", 5, 2)]
    assert reports[1] == [(ends[0], "#a", 3, 2), (ends[1], "#a", 6, 2), (ends[2], "#a", 7, 3)]
    assert found == [[(5, 1, 1), (5, 1, 2), (6, 1, 1)], [(5, 3, 4), (6, 1, 1), (7, 1, 1)]]
    with pytest.raises(Exception, match="full ten minutes"):
        summary_jobs.tag_period_report(spark, root, asked.select("from_ts", F.expr("to_ts + INTERVAL 1 SECOND").alias("to_ts")),
                                       f"{root}/periods").collect()


def test_sprees_end_after_the_pause_and_not_before(spark):
    t0 = dt.datetime(2024, 5, 6, 12, 0, 0)
    draw = random.Random(1)
    uses = [(t0 + dt.timedelta(microseconds=draw.choice([0, 1, 10 ** 7]) + 10 ** 7 * draw.randrange(400)), draw.randrange(3), "#a", i)
            for i in range(150)]
    hits = spark.createDataFrame([(at, author, [tag]) for at, author, tag, _ in uses],
                                 "arrival_ts timestamp, user_id long, hits array<string>")
    got = rows(sprees.sprees(sprees.spree_parts(hits, 60), 60))
    assert set(got) == plain_sprees(uses, 60) and len(got) == len(set(got)) > 20
