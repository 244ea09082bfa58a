"""Each job equals its reference SQL, row for row, on two table sets."""

import pytest

from tagtally.plans import author_jobs, feed_jobs, message_jobs, repair_jobs, tag_jobs, timing_jobs
from tagtally.plans.oracles import oracle_queries
from tests.compare import diff, duck_rows, spark_rows

JOBS = {
    "valid_feed_lines": feed_jobs.valid_feed_lines,
    "rejected_feed_lines": feed_jobs.rejected_feed_lines,
    "english_posts": feed_jobs.english_posts,
    "relay_forward": feed_jobs.relay_forward,
    "tracked_tokens": tag_jobs.tracked_tokens,
    "batch_tag_counts": tag_jobs.batch_tag_counts,
    "batch_counts_with_zeros": tag_jobs.batch_counts_with_zeros,
    "running_tag_totals": tag_jobs.running_tag_totals,
    "top_tags_per_batch": tag_jobs.top_tags_per_batch,
    "top_tags_overall": tag_jobs.top_tags_overall,
    "preview_batch_counts": tag_jobs.preview_batch_counts,
    "tag_counts_per_minute": tag_jobs.tag_counts_per_minute,
    "tag_first_last_seen": tag_jobs.tag_first_last_seen,
    "feed_to_counters": lambda s, d: tag_jobs.feed_totals(tag_jobs.Inputs(s, d)),
    "batch_line_stats": tag_jobs.batch_line_stats,
    "tag_cooccurrence": tag_jobs.tag_cooccurrence,
    "top_authors_per_tag": author_jobs.top_authors_per_tag,
    "distinct_authors_per_tag": author_jobs.distinct_authors_per_tag,
    "hash_token_counts": feed_jobs.hash_token_counts,
    "track_tag_topics": tag_jobs.track_tag_topics,
    "language_mix": feed_jobs.language_mix,
    "duplicate_posts": timing_jobs.duplicate_posts,
    "message_deltas": message_jobs.message_deltas,
    "total_counts": message_jobs.total_counts,
    "read_counters": message_jobs.read_counters,
    "probe_counters": message_jobs.probe_counters,
    "upsert_counters": message_jobs.upsert_counters,
    "counter_overflow_check": message_jobs.counter_overflow_check,
    "reconcile_producer_runs": repair_jobs.reconcile_producer_runs,
    "withdraw_deleted_posts": repair_jobs.withdraw_deleted_posts,
    "backfill_new_tracks": repair_jobs.backfill_new_tracks,
}


def test_every_reference_query_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    df = JOBS[name](spark, tables_dir)
    got = spark_rows(df)
    want = duck_rows(tables_dir, oracle_queries()[name], df.columns)
    assert got == want, diff(got, want)
