"""Jobs without reference SQL, checked against the plain-Python model."""

import json
from collections import Counter, defaultdict

import pytest

from tagtally.plans import (author_jobs, feed_jobs, graph_jobs, message_jobs, sketch_jobs, tag_jobs,
                            timing_jobs)
from tests.compare import norm
from tests.model import Model, batch, micros, parse_created, payload, rank_ok

TABLE_SETS = ["sf01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def case(request):
    tables_dir = request.getfixturevalue(request.param)
    return tables_dir, Model(tables_dir)


def rows(df):
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def test_parse_posts(spark, case):
    d, m = case
    got = rows(feed_jobs.parse_posts(spark, d))
    want = Counter((p["line_id"], p["arrival_ts"], p["post_id"], p["created_at"], p["text"], p["lang"],
                    p["source"], p["user_id"], p["handle"], p["quoted_text"]) for p in m.posts.values())
    assert got == want


def test_rejected_reasons_partition_the_input(spark, case):
    d, m = case
    got = rows(feed_jobs.rejected_feed_lines(spark, d).select("line_id", "reason"))
    want = Counter((lid, kind) for lid, (kind, _) in m.checked.items() if kind != "ok")
    assert got == want
    valid = {r[0] for r in feed_jobs.valid_feed_lines(spark, d).select("line_id").collect()}
    assert valid | {k[0] for k in got} == set(m.feed)
    assert not valid & {k[0] for k in got}


def test_encode_posts_round_trip(spark, case):
    d, m = case
    out = {r["line_id"]: r["value"] for r in feed_jobs.encode_posts(spark, d).collect()}
    assert set(out) == set(m.posts)
    for lid, p in m.posts.items():
        assert json.loads(out[lid]) == {"text": p["obj"]["text"], "created_at": p["obj"]["created_at"]}


def test_keyword_posts_and_counts(spark, case):
    d, m = case
    got = {r["line_id"]: list(r["matched"]) for r in feed_jobs.keyword_posts(spark, d).collect()}
    want = {lid: m.matched(p["text"]) for lid, p in m.posts.items() if m.matched(p["text"])}
    assert got == want
    counts = Counter(t for ts in want.values() for t in ts)
    got_counts = {r["track"]: r["posts"] for r in feed_jobs.keyword_match_counts(spark, d).collect()}
    assert got_counts == {t: counts.get(t, 0) for t in m.tracks}


def test_tokenize_lines_rebuilds_values(spark, case):
    d, m = case
    df = feed_jobs.tokenize_lines(spark, d)
    by_line = defaultdict(list)
    for r in df.collect():
        by_line[r["line_id"]].append((r["pos"], r["token"]))
    assert set(by_line) == set(m.feed)
    for lid, toks in by_line.items():
        toks.sort()
        assert [p for p, _ in toks] == list(range(len(toks)))
        assert " ".join(t for _, t in toks) == m.feed[lid][3]


def test_tokenize_text(spark, case):
    d, m = case
    got = rows(feed_jobs.tokenize_text(spark, d))
    want = Counter((lid, pos, tok) for lid, p in m.posts.items() if p["text"] is not None
                   for pos, tok in enumerate(p["text"].split(" ")))
    assert got == want


def test_classify_tokens(spark, case):
    d, m = case
    got = rows(feed_jobs.classify_tokens(spark, d))
    occ = Counter(tok for lid in m.posts for tok in m.feed[lid][3].split(" "))
    want = Counter()
    for tok, n in occ.items():
        label = tok if tok in m.tags else ("nonTag" if tok.startswith("#") else None)
        want[(tok, label, n)] += 1
    assert got == want


def test_untracked_hashtags_top(spark, case):
    d, m = case
    occ = Counter(tok for p in m.posts.values() if p["lang"] == "en" and p["text"] is not None
                  for tok in p["text"].split(" ") if tok.startswith("#") and len(tok) > 1 and tok not in m.tags)
    top = sorted(occ.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    want = [(i + 1, t, n) for i, (t, n) in enumerate(top)]
    got = sorted(tuple(r) for r in feed_jobs.untracked_hashtags_top(spark, d).collect())
    assert got == want


def test_validation_report_and_language_mix(spark, case):
    d, m = case
    got = rows(feed_jobs.validation_report(spark, d))
    want = Counter()
    for lid, (kind, _) in m.checked.items():
        if kind != "ok":
            want[(m.feed[lid][1].replace(minute=0, second=0, microsecond=0), kind)] += 1
    assert got == Counter((h, k, n) for (h, k), n in want.items())


def test_text_scope_and_scope_comparison(spark, case):
    d, m = case
    text = m.text_totals()
    assert rows(tag_jobs.tag_counts_text_scope(spark, d)) == Counter((t, n) for t, n in text.items())
    raw = m.totals
    want = Counter((t, raw.get(t, 0), text.get(t, 0), raw.get(t, 0) - text.get(t, 0)) for t in set(raw) | set(text))
    assert rows(tag_jobs.scope_comparison(spark, d)) == want


def test_sliding_and_trending(spark, case):
    d, m = case
    want = Counter()
    for lid, pos, b, tag in m.occurrences:
        for k in (b - 2, b - 1, b):
            want[(k, tag)] += 1
    got = Counter()
    for r in tag_jobs.sliding_tag_counts(spark, d).collect():
        got[(micros(norm(r["window_start"])) // 20_000_000, r["hashtag"])] += r["hashtag_count"]
    assert got == want
    z = m.zeros
    trend = set()
    for (b, tag), n in z.items():
        prev = [z.get((k, tag)) for k in range(b - 15, b)]
        if all(v is not None for v in prev):
            base = sum(prev) / 15
            if n >= 5 and n >= 3 * base:
                trend.add((b, tag, n, round(base, 6)))
    assert {(r[0], r[1], r[2], round(r[3], 6)) for r in tag_jobs.trending_tags(spark, d).collect()} == trend


def test_batch_json_messages(spark, case):
    d, m = case
    per = defaultdict(list)
    for (b, tag), n in m.zeros.items():
        per[b].append({"_1": tag, "_2": n})
    got = {r["batch_id"]: json.loads(r["value"]) for r in tag_jobs.batch_json_messages(spark, d).collect()}
    assert got == {b: sorted(v, key=lambda o: o["_1"]) for b, v in per.items()}


def test_timing_reports(spark, case):
    d, m = case
    per = defaultdict(lambda: [0, 0, 0, 0, None])
    late = set()
    for lid, p in m.posts.items():
        b = batch(p["arrival_ts"])
        c = parse_created(p["created_at"])
        s = per[b]
        s[0] += 1
        if c is None:
            s[1] += 1
            continue
        lag = (micros(p["arrival_ts"]) - micros(c)) / 1e6
        s[2] += lag > 60
        s[3] += lag < 0
        s[4] = lag if s[4] is None else max(s[4], lag)
        if lag > 600:
            late.add((lid, p["post_id"], c, p["arrival_ts"], round(lag, 6)))
    got = {r[0]: (r[1], r[2], r[3], r[4], None if r[5] is None else round(r[5], 6))
           for r in timing_jobs.arrival_lag_stats(spark, d).collect()}
    assert got == {b: (s[0], s[1], s[2], s[3], None if s[4] is None else round(s[4], 6)) for b, s in per.items()}
    assert set(rows(timing_jobs.late_post_report(spark, d))) == late


def test_idle_gaps_and_volume_anomalies(spark, case):
    d, m = case
    lo, hi = m.span
    lines = Counter(batch(r[1]) for r in m.feed.values())
    series = [(b, lines.get(b, 0)) for b in range(lo, hi + 1)]
    runs, start = [], None
    for b, n in series + [(hi + 1, 1)]:
        if n == 0 and start is None:
            start = b
        if n != 0 and start is not None:
            runs.append((start, b - 1))
            start = None
    got = {(r[0], r[1], r[2]) for r in timing_jobs.idle_gaps(spark, d).collect()}
    assert got == {(a, z, z - a + 1) for a, z in runs}
    want = set()
    for i in range(30, len(series)):
        prev = [n for _, n in series[i - 30:i]]
        mean = sum(prev) / 30
        sd = (sum((x - mean) ** 2 for x in prev) / 30) ** 0.5
        if sd > 0 and abs(series[i][1] - mean) > 3 * sd:
            want.add((series[i][0], series[i][1]))
    assert {(r[0], r[1]) for r in timing_jobs.batch_volume_anomalies(spark, d).collect()} == want


def test_deduplicated_tag_totals(spark, case):
    d, m = case
    kept = m.kept_deliveries()
    want = Counter(tag[1:] for lid, _, _, tag in m.occurrences if lid in kept)
    assert rows(timing_jobs.deduplicated_tag_totals(spark, d)) == Counter(want.items())


def test_author_activity(spark, case):
    d, m = case
    per = defaultdict(lambda: [set(), set(), 0, None, None])
    for lid, p in m.posts.items():
        if p["user_id"] is None:
            continue
        s = per[p["user_id"]]
        s[0].add(lid)
        if p["post_id"] is not None:
            s[1].add(p["post_id"])
        s[3] = p["arrival_ts"] if s[3] is None else min(s[3], p["arrival_ts"])
        s[4] = p["arrival_ts"] if s[4] is None else max(s[4], p["arrival_ts"])
    for lid, _, _, _ in m.occurrences:
        uid = m.posts[lid]["user_id"]
        if uid is not None:
            per[uid][2] += 1
    want = Counter((u, len(s[0]), len(s[1]), s[2], s[3], s[4]) for u, s in per.items())
    assert rows(author_jobs.author_activity(spark, d)) == want


def test_approx_jobs_within_bounds(spark, case):
    d, m = case
    authors = defaultdict(set)
    for lid, _, _, tag in m.occurrences:
        authors[tag].add(m.posts[lid]["user_id"])
    est = {r[0]: r[1] for r in author_jobs.approx_distinct_authors_per_tag(spark, d).collect()}
    assert set(est) == set(authors)
    for tag, ids in authors.items():
        exact = len(ids - {None})
        assert abs(est[tag] - exact) <= 0.05 * exact
    occ = Counter(tok for lid in m.posts for tok in m.feed[lid][3].split(" ") if "#" in tok)
    n = sum(occ.values())
    hh = {r[0]: r[1] for r in sketch_jobs.approx_heavy_hitter_tags(spark, d).collect()}
    assert {t for t, c in occ.items() if c >= 0.01 * n} <= set(hh)
    for t, e in hh.items():
        assert occ[t] >= 0.009 * n and abs(e - occ[t]) <= 0.001 * n
    series = defaultdict(list)
    for (b, tag), c in m.zeros.items():
        series[tag].append(c)
    q = {r[0]: (r[1], r[2]) for r in sketch_jobs.approx_count_quantiles(spark, d).collect()}
    assert set(q) == set(series)
    for tag, vals in series.items():
        assert rank_ok(vals, q[tag][0], 0.5) and rank_ok(vals, q[tag][1], 0.95)


def test_communities(spark, case):
    d, m = case
    lines = defaultdict(set)
    for lid, _, _, tag in m.occurrences:
        lines[lid].add(tag)
    pairs = Counter((a, b) for ts in lines.values() for a in ts for b in ts if a < b)
    parent = {t: t for t in m.totals}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for (a, b), n in pairs.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    comp = {t: find(t) for t in parent}
    size = Counter(comp.values())
    want = Counter((t, c, size[c]) for t, c in comp.items())
    assert rows(graph_jobs.tag_cooccurrence_communities(spark, d)) == want


def test_message_jobs(spark, case):
    d, m = case
    rej = Counter()
    for k, (topic, part, off, ts, key, value) in m.records.items():
        delta, reason = payload(value)
        if reason:
            rej[(topic, part, off, value, reason)] += 1
    assert rows(message_jobs.rejected_messages(spark, d)) == rej
    keyed = defaultdict(list)
    total, retried = Counter(), Counter()
    for k, delta in m.accepted.items():
        topic, part, off, ts, key, _ = m.records[k]
        if key is None:
            total[topic] += delta
            retried[topic] += 0
        else:
            keyed[(topic, key)].append(((ts, part, off), delta))
    for (topic, _), items in keyed.items():
        items.sort()
        total[topic] += items[0][1]
        retried[topic] += len(items) - 1
    assert rows(message_jobs.keyed_message_totals(spark, d)) == Counter(
        (t, total[t], retried[t]) for t in total)
    related = set(m.tracks)
    per = defaultdict(lambda: [0, 0])
    for k, rec in m.records.items():
        if rec[0] not in related:
            per[rec[0]][0] += 1
            per[rec[0]][1] += k in m.accepted
    assert rows(message_jobs.unrelated_topic_records(spark, d)) == Counter(
        (t, a, b, a - b) for t, (a, b) in per.items())
    start = m.consumer_start()
    assert rows(message_jobs.list_topics(spark, d)) == Counter((t, p) for t, p, c in m.topics if c <= start)
    missed = Counter()
    for t, p, c in m.topics:
        recs = [k for k in m.records if k[0] == t]
        if c > start and recs:
            missed[(t, c, len(recs), sum(m.accepted.get(k, 0) for k in recs))] += 1
    assert rows(message_jobs.topics_missed_by_consumer(spark, d)) == missed
    msg_tot = Counter()
    for k, delta in m.accepted.items():
        msg_tot[k[0]] += delta
    feed_tot = Counter({t[1:]: n for t, n in m.totals.items()})
    keys = set(msg_tot) | set(feed_tot)
    assert rows(message_jobs.count_audit(spark, d)) == Counter(
        (k, feed_tot.get(k, 0), msg_tot.get(k, 0), msg_tot.get(k, 0) - feed_tot.get(k, 0)) for k in keys)


def test_tag_spelling_variants(spark, case):
    import regex
    d, m = case
    named = regex.compile(r"#([\p{L}\p{Nd}_]+)")
    lower_tracks = {}
    for t in m.tracks:
        lower_tracks.setdefault(t.lower(), []).append("#" + t)
    occ, lines = Counter(), defaultdict(set)
    for lid, p in m.forwarded.items():
        for tok in p["value"].split(" "):
            if "#" not in tok or tok in m.tags:
                continue
            for tag in {tg for w in {w.lower() for w in named.findall(tok)} for tg in lower_tracks.get(w, [])}:
                occ[(tag, tok)] += 1
                lines[(tag, tok)].add(lid)
    want = Counter((t, tok, n, len(lines[(t, tok)])) for (t, tok), n in occ.items())
    assert rows(tag_jobs.tag_spelling_variants(spark, d)) == want
