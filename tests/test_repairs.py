"""Threads of quoting posts, and jobs that correct earlier output."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagtally.plans import graph_jobs, message_jobs, repair_jobs, tag_jobs
from tagtally.plans.inputs import Inputs
from tests.compare import spark_rows
from tests.model import Model, as_long


def threads_by_hand(m: Model) -> set:
    group = {}
    for p in m.posts.values():
        quoted = p["obj"].get("quoted")
        other = as_long(quoted.get("id")) if isinstance(quoted, dict) else None
        if p["post_id"] is None or other is None or other == p["post_id"]:
            continue
        joined = group.get(p["post_id"], {p["post_id"]}) | group.get(other, {other})
        for node in joined:
            group[node] = joined
    tags = defaultdict(set)
    for line_id, _, _, tag in m.occurrences:
        tags[line_id].add(tag)
    out = set()
    for members in {frozenset(g) for g in group.values()}:
        lines = [p for p in m.posts.values() if p["post_id"] in members]
        out.add((min(members), len(members), len({p["user_id"] for p in lines} - {None}),
                 min(p["arrival_ts"] for p in lines), max(p["arrival_ts"] for p in lines),
                 tuple(sorted(set().union(*(tags[p["line_id"]] for p in lines))))))
    return out


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_threads_join_quoting_posts(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert set(spark_rows(graph_jobs.quote_threads(spark, tables_dir))) == threads_by_hand(Model(tables_dir))


def test_withdrawn_posts_go_whatever_the_order(spark):
    # Made-up posts and delete notices.
    def post(number):
        return json.dumps({"id": number, "text": "t", "created_at": "c", "quoted": {"id": 7}})
    values = [post(7), '{"delete":{"status":{"id":7}}}', post(7), post(8), '{"delete":{"status":{"id":"8"}}}',
              '{"delete":[7]}', None, post(None)]
    feed = spark.createDataFrame(list(enumerate(values)), "line_id long, value string").withColumns(
        {"arrival_ts": F.lit("2024-01-01").cast("timestamp"), "user_id": F.lit(1)})
    assert {r["line_id"] for r in repair_jobs.without_withdrawn(feed).collect()} == {3, 7}


def test_totals_of_the_remaining_feed_are_written(spark, sf001, tmp_path):
    repair_jobs.withdraw_deleted_posts(spark, sf001, f"{tmp_path}/run")
    totals = {r["tags"]: r["count"] for r in spark.read.parquet(f"{tmp_path}/run/totals").collect()}
    before = {r["tags"]: r["count"] for r in tag_jobs.feed_totals(Inputs(spark, sf001)).collect()}
    assert totals and all(before[t] >= n for t, n in totals.items())


def test_missed_counts_are_added_once(spark, sf001, tmp_path):
    first = spark_rows(repair_jobs.backfill_new_tracks(spark, sf001, f"{tmp_path}/table"))
    assert spark_rows(repair_jobs.backfill_new_tracks(spark, sf001, f"{tmp_path}/table")) == first


def test_records_are_added_to_a_counter_table_once(spark, sf001, tmp_path):
    first = spark_rows(message_jobs.upsert_counters(spark, sf001, f"{tmp_path}/table"))
    assert spark_rows(message_jobs.upsert_counters(spark, sf001, f"{tmp_path}/table")) == first


def test_preview_prints_every_batch(spark, sf001, capsys):
    rows = tag_jobs.preview_batch_counts(spark, sf001).collect()
    printed = capsys.readouterr().out
    assert printed.count("- batch ") == len({r["batch_id"] for r in rows})
    assert printed.count("\t") == len(rows)
