"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The input tables are views named after the tables.  Each constant is a
complete query whose rows must equal the job of the same name; the shared
CTEs restate the rules (validity, relay filter, tokens, batches) directly,
independently of the Spark plans, so tests compare two formulations.
"""

from __future__ import annotations

# Lines once per line_id; validity; decoded top-level fields; 20 s batches.
FEED_CTES = r"""
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, arrival_ts, user_id, value FROM feed_lines
), checked AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM lines
), posts AS (
  SELECT line_id, arrival_ts, user_id AS relay_user_id, value,
         CAST(floor(epoch_us(arrival_ts) / 20000000) AS BIGINT) AS batch_id,
         CASE WHEN json_type(js, '$.text') = 'VARCHAR' THEN json_extract_string(js, '$.text') END AS text,
         CASE WHEN json_type(js, '$.lang') = 'VARCHAR' THEN json_extract_string(js, '$.lang') END AS lang,
         CASE WHEN json_type(js, '$.created_at') = 'VARCHAR' THEN json_extract_string(js, '$.created_at') END AS created_at,
         CASE WHEN json_type(js, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN json_type(js, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(js, '$.user.id') AS BIGINT) END AS user_id
  FROM checked
  WHERE json_type(js) = 'OBJECT' AND json_exists(js, '$.text') AND json_exists(js, '$.created_at')
), tr AS (
  SELECT DISTINCT track FROM tracks WHERE track IS NOT NULL
), tags AS (
  SELECT '#' || track AS hashtag FROM tr
), fwd AS (
  SELECT p.* FROM posts p
  WHERE p.lang = 'en' AND p.text IS NOT NULL AND EXISTS (
    SELECT 1 FROM tr WHERE list_contains(
      list_transform(list_filter(regexp_split_to_array(p.text, '[^\p{L}\p{Nd}_]+'), lambda w: w <> ''), lambda w: lower(w)),
      lower(tr.track)))
), fwd_tokens AS (
  SELECT line_id, batch_id, arrival_ts, user_id, unnest(string_split(value, ' ')) AS token,
         generate_subscripts(string_split(value, ' '), 1) - 1 AS pos
  FROM fwd
), occ AS (
  SELECT line_id, batch_id, arrival_ts, user_id, pos, token AS hashtag
  FROM fwd_tokens WHERE token IN (SELECT hashtag FROM tags)
), sparse AS (
  SELECT batch_id, hashtag, count(*) AS hashtag_count FROM occ GROUP BY batch_id, hashtag
), span AS (
  SELECT min(CAST(floor(epoch_us(arrival_ts) / 20000000) AS BIGINT)) AS lo,
         max(CAST(floor(epoch_us(arrival_ts) / 20000000) AS BIGINT)) AS hi FROM feed_lines
), zeros AS (
  SELECT g.batch_id, f.hashtag, CAST(coalesce(s.hashtag_count, 0) AS BIGINT) AS hashtag_count
  FROM (SELECT hashtag, min(batch_id) AS first_batch FROM sparse GROUP BY hashtag) f
  JOIN (SELECT unnest(range(lo, hi + 1)) AS batch_id FROM span) g ON g.batch_id >= f.first_batch
  LEFT JOIN sparse s ON s.batch_id = g.batch_id AND s.hashtag = f.hashtag
)
"""

# Count records once per (topic, partition, offset), with the decoded delta.
MESSAGE_CTES = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", published_ts, key, value
  FROM count_messages
), decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL ELSE TRY(trim(decode(value), ' ' || chr(9) || chr(13) || chr(10))) END AS txt
  FROM recs
), deltas AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?[0-9]+') THEN TRY_CAST(txt AS BIGINT) END AS delta FROM decoded
)
"""

VALID_FEED_LINES_SQL = FEED_CTES + "SELECT line_id, arrival_ts, value FROM posts"

ENGLISH_POSTS_SQL = FEED_CTES + "SELECT line_id, arrival_ts, value FROM posts WHERE lang = 'en'"

RELAY_FORWARD_SQL = FEED_CTES + "SELECT line_id, arrival_ts, value FROM fwd"

REJECTED_FEED_LINES_SQL = FEED_CTES + """
SELECT line_id, arrival_ts, value,
       CASE WHEN js IS NULL THEN 'not_json' WHEN json_type(js) <> 'OBJECT' THEN 'not_object' ELSE 'missing_keys' END AS reason
FROM checked WHERE line_id NOT IN (SELECT line_id FROM posts)"""

TRACKED_TOKENS_SQL = FEED_CTES + "SELECT line_id, CAST(pos AS INTEGER) AS pos, batch_id, hashtag FROM occ"

BATCH_TAG_COUNTS_SQL = FEED_CTES + "SELECT batch_id, hashtag, hashtag_count FROM sparse"

BATCH_COUNTS_WITH_ZEROS_SQL = FEED_CTES + "SELECT batch_id, hashtag, hashtag_count FROM zeros"

RUNNING_TAG_TOTALS_SQL = FEED_CTES + """
SELECT batch_id, hashtag, hashtag_count,
       CAST(sum(hashtag_count) OVER (PARTITION BY hashtag ORDER BY batch_id) AS BIGINT) AS running_count
FROM zeros"""

TOP_TAGS_PER_BATCH_SQL = FEED_CTES + """
SELECT batch_id, CAST(rank AS INTEGER) AS rank, hashtag, hashtag_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY hashtag_count DESC, hashtag) AS rank FROM zeros)
WHERE rank <= 10"""

TOP_TAGS_OVERALL_SQL = FEED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank, hashtag, hashtag_count
FROM (SELECT hashtag, count(*) AS hashtag_count FROM occ GROUP BY hashtag)
ORDER BY hashtag_count DESC, hashtag LIMIT 10"""

PREVIEW_BATCH_COUNTS_SQL = FEED_CTES + """
SELECT batch_id, hashtag, hashtag_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY hashtag) AS r FROM zeros) WHERE r <= 20"""

TAG_COUNTS_PER_MINUTE_SQL = FEED_CTES + """
SELECT date_trunc('minute', arrival_ts) AS minute, hashtag, count(*) AS hashtag_count FROM occ GROUP BY 1, 2"""

TAG_FIRST_LAST_SEEN_SQL = FEED_CTES + """
SELECT hashtag, min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS active_batches,
       CAST(sum(hashtag_count) AS BIGINT) AS total
FROM sparse GROUP BY hashtag"""

FEED_TO_COUNTERS_SQL = FEED_CTES + """
SELECT substring(hashtag, 2) AS tags, count(*) AS count FROM occ GROUP BY hashtag"""

BATCH_LINE_STATS_SQL = FEED_CTES + """
, per AS (
  SELECT CAST(floor(epoch_us(arrival_ts) / 20000000) AS BIGINT) AS batch_id, count(*) AS lines,
         count(*) FILTER (WHERE line_id IN (SELECT line_id FROM posts)) AS valid,
         count(*) FILTER (WHERE line_id IN (SELECT line_id FROM posts WHERE lang = 'en')) AS english,
         count(*) FILTER (WHERE line_id IN (SELECT line_id FROM fwd)) AS forwarded
  FROM lines GROUP BY 1
), o AS (SELECT batch_id, count(*) AS occurrences FROM occ GROUP BY 1)
SELECT g.batch_id, coalesce(lines, 0) AS lines, coalesce(valid, 0) AS valid, coalesce(english, 0) AS english,
       coalesce(forwarded, 0) AS forwarded, coalesce(occurrences, 0) AS occurrences
FROM (SELECT unnest(range(lo, hi + 1)) AS batch_id FROM span) g
LEFT JOIN per USING (batch_id) LEFT JOIN o USING (batch_id)"""

TAG_COOCCURRENCE_SQL = FEED_CTES + """
, d AS (SELECT DISTINCT line_id, hashtag FROM occ)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS lines
FROM d a JOIN d b ON a.line_id = b.line_id AND a.hashtag < b.hashtag GROUP BY 1, 2"""

TOP_AUTHORS_PER_TAG_SQL = FEED_CTES + """
SELECT hashtag, CAST(rank AS INTEGER) AS rank, user_id, occurrences FROM (
  SELECT hashtag, user_id, count(*) AS occurrences,
         row_number() OVER (PARTITION BY hashtag ORDER BY count(*) DESC, user_id) AS rank
  FROM occ WHERE user_id IS NOT NULL GROUP BY hashtag, user_id) WHERE rank <= 5"""

DISTINCT_AUTHORS_PER_TAG_SQL = FEED_CTES + """
SELECT hashtag, count(DISTINCT user_id) AS authors, count(DISTINCT line_id) AS lines FROM occ GROUP BY hashtag"""

HASH_TOKEN_COUNTS_SQL = FEED_CTES + """
, t AS (SELECT line_id, unnest(string_split(value, ' ')) AS token FROM posts)
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM t WHERE contains(token, '#') GROUP BY token"""

TRACK_TAG_TOPICS_SQL = r"""
SELECT track, '#' || track AS hashtag, track AS topic,
       coalesce(regexp_full_match(track, '[A-Za-z0-9._-]{1,249}'), false) AS topic_valid
FROM (SELECT DISTINCT track FROM tracks WHERE track IS NOT NULL)"""

LANGUAGE_MIX_SQL = FEED_CTES + """
SELECT date_trunc('hour', arrival_ts) AS hour, lang, count(*) AS posts FROM posts GROUP BY 1, 2"""

DUPLICATE_POSTS_SQL = FEED_CTES + """
SELECT post_id, count(DISTINCT line_id) AS deliveries, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM posts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(DISTINCT line_id) >= 2"""

MESSAGE_DELTAS_SQL = MESSAGE_CTES + """
SELECT topic AS tags, "partition", "offset", delta FROM deltas WHERE delta IS NOT NULL"""

TOTAL_COUNTS_SQL = MESSAGE_CTES + """
SELECT topic AS tags, CAST(sum(delta) AS BIGINT) AS count FROM deltas WHERE delta IS NOT NULL GROUP BY topic"""

READ_COUNTERS_SQL = "SELECT tags, CAST(count AS BIGINT) AS count FROM counters"

PROBE_COUNTERS_SQL = MESSAGE_CTES + """
SELECT topic AS tags, "partition", "offset", delta, topic IN (SELECT tags FROM counters) AS present
FROM deltas WHERE delta IS NOT NULL"""

UPSERT_COUNTERS_SQL = MESSAGE_CTES + """
, s AS (SELECT topic AS tags, CAST(sum(delta) AS BIGINT) AS d FROM deltas WHERE delta IS NOT NULL GROUP BY topic)
SELECT coalesce(c.tags, s.tags) AS tags,
       CASE WHEN c.tags IS NULL THEN s.d WHEN s.tags IS NULL THEN CAST(c.count AS BIGINT)
            ELSE CAST(c.count AS BIGINT) + s.d END AS count
FROM counters c FULL JOIN s ON c.tags = s.tags"""

COUNTER_OVERFLOW_CHECK_SQL = "SELECT * FROM (" + UPSERT_COUNTERS_SQL + """
) WHERE count IS NOT NULL AND (count > 2147483647 OR count < -2147483648)"""

RECONCILE_PRODUCER_RUNS_SQL = MESSAGE_CTES + """
SELECT CAST(floor(epoch_us(published_ts) / 20000000) AS BIGINT) - 1 AS batch_id, topic, max(delta) AS hashtag_count
FROM deltas WHERE delta BETWEEN 0 AND 2147483647 GROUP BY ALL"""

WITHDRAW_DELETED_POSTS_SQL = FEED_CTES + """
SELECT line_id, arrival_ts, value FROM posts WHERE post_id IS NULL OR post_id NOT IN (
  SELECT TRY_CAST(json_extract(js, '$.delete.status.id') AS BIGINT) FROM checked
  WHERE json_type(js, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(js, '$.delete.status.id') AS BIGINT) IS NOT NULL)"""

BACKFILL_NEW_TRACKS_SQL = FEED_CTES + """
, starts AS (
  SELECT track AS tags, min(added_ts) AS start FROM tracks WHERE track IS NOT NULL
  GROUP BY track HAVING count(*) = count(added_ts)
), missed AS (
  SELECT s.tags, count(*) AS n FROM occ JOIN lines USING (line_id) JOIN starts s ON occ.hashtag = '#' || s.tags
  WHERE lines.arrival_ts < s.start GROUP BY s.tags
)
SELECT coalesce(c.tags, m.tags) AS tags, coalesce(n, 0) AS missed,
       CASE WHEN c.tags IS NULL THEN n ELSE CAST(c.count AS BIGINT) + coalesce(n, 0) END AS count
FROM counters c FULL JOIN missed m ON c.tags = m.tags"""


def oracle_queries() -> dict[str, str]:
    return {
        "valid_feed_lines": VALID_FEED_LINES_SQL,
        "rejected_feed_lines": REJECTED_FEED_LINES_SQL,
        "english_posts": ENGLISH_POSTS_SQL,
        "relay_forward": RELAY_FORWARD_SQL,
        "tracked_tokens": TRACKED_TOKENS_SQL,
        "batch_tag_counts": BATCH_TAG_COUNTS_SQL,
        "batch_counts_with_zeros": BATCH_COUNTS_WITH_ZEROS_SQL,
        "running_tag_totals": RUNNING_TAG_TOTALS_SQL,
        "top_tags_per_batch": TOP_TAGS_PER_BATCH_SQL,
        "top_tags_overall": TOP_TAGS_OVERALL_SQL,
        "preview_batch_counts": PREVIEW_BATCH_COUNTS_SQL,
        "tag_counts_per_minute": TAG_COUNTS_PER_MINUTE_SQL,
        "tag_first_last_seen": TAG_FIRST_LAST_SEEN_SQL,
        "feed_to_counters": FEED_TO_COUNTERS_SQL,
        "batch_line_stats": BATCH_LINE_STATS_SQL,
        "tag_cooccurrence": TAG_COOCCURRENCE_SQL,
        "top_authors_per_tag": TOP_AUTHORS_PER_TAG_SQL,
        "distinct_authors_per_tag": DISTINCT_AUTHORS_PER_TAG_SQL,
        "hash_token_counts": HASH_TOKEN_COUNTS_SQL,
        "track_tag_topics": TRACK_TAG_TOPICS_SQL,
        "language_mix": LANGUAGE_MIX_SQL,
        "duplicate_posts": DUPLICATE_POSTS_SQL,
        "message_deltas": MESSAGE_DELTAS_SQL,
        "total_counts": TOTAL_COUNTS_SQL,
        "read_counters": READ_COUNTERS_SQL,
        "probe_counters": PROBE_COUNTERS_SQL,
        "upsert_counters": UPSERT_COUNTERS_SQL,
        "counter_overflow_check": COUNTER_OVERFLOW_CHECK_SQL,
        "reconcile_producer_runs": RECONCILE_PRODUCER_RUNS_SQL,
        "withdraw_deleted_posts": WITHDRAW_DELETED_POSTS_SQL,
        "backfill_new_tracks": BACKFILL_NEW_TRACKS_SQL,
    }
