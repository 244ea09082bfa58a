"""Hand-written cases for each rule, and the join path for huge track lists."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtally.functions.payloads import decode_count, encode_count, payload_problem
from tagtally.functions.tags import tag_to_topic, track_to_tag
from tagtally.operators import counters as counter_ops
from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators import tracks as track_ops
from tagtally.plans import feed_jobs, message_jobs, model_jobs, tag_jobs
from tagtally.plans.inputs import Inputs
from tagtally.plans.oracles import oracle_queries
from tagtally.sources import tables
from tests.compare import duck_rows, spark_rows

T0 = dt.datetime(2024, 5, 6, 12, 0, 0)

# Made-up feed lines for the test: (line, valid, raw-scope tags, text-scope tags).
LINES = [
    ('{"created_at":"t","text":"x #a y"}', True, ["#a"], ["#a"]),
    ('{"created_at":"t","text":"#a x #b"}', True, [], ["#a", "#b"]),
    ('{"created_at":"t","text":"x #a  #a y"}', True, ["#a", "#a"], ["#a", "#a"]),
    ('{"created_at":"t","text":"x #A #a, #a#b z#a #ab y"}', True, [], []),
    ('{"created_at":"t","text":"x\\n#a y"}', True, [], []),
    ('{"created_at":"t","text":"x #a y","quoted":{"text":"x #a #b y"}}', True, ["#a", "#a", "#b"], ["#a"]),
    ('{"created_at":"t","text":null,"bio":"x #b y"}', True, ["#b"], []),
    ('{"text":"x #a y"}', False, [], []),
    ('{"limit":{"track":5}}', False, [], []),
    ('{"created_at":"t","text":"x #a y', False, [], []),
    ("{'created_at':'t','text':'x #a y'}", False, [], []),
    ('{"created_at":"t","text":"x #a y"} z', False, [], []),
    ('["text","created_at"]', False, [], []),
    ('{"created_at":"t","text":"x"}] junk [1', False, [], []),
    ('  {"created_at":"t","text":"x"}  ', True, [], []),
    ('', False, [], []),
    ('null', False, [], []),
]


@pytest.fixture()
def feed(spark):
    rows = [(i, T0, None, v) for i, (v, *_rest) in enumerate(LINES)]
    return spark.createDataFrame(rows + rows[:3], tables.FEED_LINES_SCHEMA)


def test_validity_and_reasons(spark, feed):
    valid = {r["line_id"] for r in feed_ops.valid_lines(feed).collect()}
    assert valid == {i for i, (_, ok, *_r) in enumerate(LINES) if ok}
    reasons = {r["line_id"]: r["reason"] for r in feed_ops.rejected_lines(feed).collect()}
    assert reasons[7] == reasons[8] == "missing_keys"
    assert reasons[12] == reasons[16] == "not_object"
    assert all(reasons[i] == "not_json" for i in (9, 10, 11, 13, 15))


def test_raw_and_text_scope_tokens(spark, feed):
    tracks = track_ops.load_tracks(spark.createDataFrame([("a",), ("b",)], "track string"))
    lines = feed_ops.checked(feed).where(feed_ops.is_post(F.col("doc"))).select(
        "line_id", F.lit(0).cast("bigint").alias("batch_id"), "arrival_ts", "value",
        feed_ops.json_string(F.col("doc"), "$.text").alias("text"))
    raw = Counter(tag_ops.occurrences(lines, tracks).select("line_id", "hashtag").collect())
    text = Counter(tag_ops.occurrences(lines.where(F.col("text").isNotNull()), tracks, source="text")
                   .select("line_id", "hashtag").collect())
    want_raw = Counter((i, t) for i, (_, ok, r, _x) in enumerate(LINES) if ok for t in r)
    want_text = Counter((i, t) for i, (_, ok, _r, x) in enumerate(LINES) if ok for t in x)
    assert Counter(tuple(r) for r in raw.elements()) == want_raw
    assert Counter(tuple(r) for r in text.elements()) == want_text


def test_small_operators(spark):
    df = spark.createDataFrame([("a",), ("#a",), ("",)], "track string")
    got = [tuple(r) for r in df.select(track_to_tag(F.col("track")), tag_to_topic(track_to_tag(F.col("track")))).collect()]
    assert got == [("#a", "a"), ("##a", "#a"), ("#", "")]
    tr = track_ops.load_tracks(spark.createDataFrame([("a",), ("a",)], "track string"))
    assert tr.tags == ["#a"]
    vals = spark.createDataFrame([(0,), (12,)], "n bigint").select(encode_count(F.col("n")).alias("v"))
    assert [bytes(r["v"]) for r in vals.collect()] == [b"0", b"12"]


def test_payloads(spark):
    # Made-up record payloads, including malformed ones.
    cases = [(b"3", 3, None), (b"0", 0, None), (b"abc", None, "not_integer"), (b"1.5", None, "not_integer"),
             (b"\xff", None, "not_utf8"), (b"-4", -4, None), (b"007", 7, None), (b"+5", 5, None),
             (b" 12", 12, None), (b"12\n", 12, None), (b"1e3", None, "not_integer"), (b"null", None, "not_integer"),
             (b'"7"', None, "not_integer"), (b"", None, "not_integer"), (None, None, "null_value"),
             (b"99999999999999999999", None, "out_of_range"), (b"4294967296", 4294967296, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "value binary")
    got = [(r[0], r[1]) for r in df.select(decode_count(F.col("value")), payload_problem(F.col("value"))).collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_probe_upsert_and_overflow(spark):
    counters = spark.createDataFrame([("a", 5), ("b", 1), ("n", None), ("big", 2147483647)], "tags string, count int")
    deltas = spark.createDataFrame([("a", 0, 1, 2), ("a", 0, 2, 3), ("c", 0, 1, 0), ("n", 0, 1, 4), ("big", 0, 1, 1)],
                                   "tags string, partition int, offset bigint, delta bigint")
    present = {r["tags"]: r["present"] for r in counter_ops.probe(deltas, counters).collect()}
    assert present == {"a": True, "c": False, "n": True, "big": True}
    merged = dict(counter_ops.merge(counters, counter_ops.sum_deltas(deltas)).collect())
    assert merged == {"a": 10, "b": 1, "c": 0, "n": None, "big": 2147483648}


def test_top_k_ties_break_by_tag(spark):
    rows = spark.createDataFrame([(1, f"#t{i:02d}", 1) for i in range(12)], "batch_id bigint, hashtag string, hashtag_count bigint")
    got = [r["hashtag"] for r in tag_ops.top_per_batch(rows).orderBy("rank").collect()]
    assert got == [f"#t{i:02d}" for i in range(10)]


@pytest.mark.parametrize("name", ["relay_forward", "batch_tag_counts", "batch_line_stats", "tracked_tokens",
                                  "top_authors_per_tag"])
def test_join_path_for_huge_track_lists(spark, sf001, monkeypatch, name):
    monkeypatch.setattr(track_ops, "MAX_INLINE_TRACKS", 0)
    assert Inputs(spark, sf001).tracks is None
    from tests.test_reference_sql import JOBS
    df = JOBS[name](spark, sf001)
    assert spark_rows(df) == duck_rows(sf001, oracle_queries()[name], df.columns)


def test_join_path_keyword_and_token_reports(spark, sf001, monkeypatch):
    inline = {n: spark_rows(f(spark, sf001)) for n, f in [
        ("kw", feed_jobs.keyword_posts), ("cls", feed_jobs.classify_tokens), ("un", feed_jobs.untracked_hashtags_top),
        ("rel", message_jobs.unrelated_topic_records), ("sp", tag_jobs.tag_spelling_variants)]}
    monkeypatch.setattr(track_ops, "MAX_INLINE_TRACKS", 0)
    joined = {n: spark_rows(f(spark, sf001)) for n, f in [
        ("kw", feed_jobs.keyword_posts), ("cls", feed_jobs.classify_tokens), ("un", feed_jobs.untracked_hashtags_top),
        ("rel", message_jobs.unrelated_topic_records), ("sp", tag_jobs.tag_spelling_variants)]}
    assert inline == joined


def test_forecast_beats_zero_on_held_out_batches(spark, sf01):
    inp = Inputs(spark, sf01)
    lo, hi = inp.span
    sparse = tag_jobs._sparse(inp)
    series = tag_ops.zero_filled(sparse, tag_ops.first_seen(sparse), lo, hi).persist()
    h = 15
    fc = model_jobs.forecast_counts(series.where(F.col("batch_id") <= hi - h), hi - h, horizon=h)
    joined = fc.join(series, ["hashtag", "batch_id"])
    err = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("hashtag_count"))).alias("m"),
                     F.avg(F.col("hashtag_count")).alias("z")).first()
    assert joined.count() > 0 and err["m"] < err["z"]


def test_forecast_beats_the_plain_mean_over_several_cuts(spark, sf01):
    inp = Inputs(spark, sf01)
    lo, hi = inp.span
    series = tag_ops.filled_gaps(tag_jobs._sparse(inp), hi).persist()
    errors = [0.0, 0.0]
    for tenths in range(3, 10):
        cut = lo + (hi - lo) * tenths // 10
        known = series.where(F.col("batch_id") <= cut)
        means = known.groupBy("hashtag").agg(F.avg("hashtag_count").alias("mean"))
        joined = model_jobs.forecast_counts(known, cut).join(means, "hashtag").join(series, ["hashtag", "batch_id"])
        found = joined.agg(*[F.avg(F.pow(F.col(c) - F.col("hashtag_count"), F.lit(2))) for c in ("forecast", "mean")]).first()
        errors = [e + f for e, f in zip(errors, found)]
    assert errors[0] < errors[1]


def test_forecast_remembers_a_tag_that_fell_silent(spark):
    series = spark.range(300).select(F.col("id").alias("batch_id"), F.lit("#a").alias("hashtag"),
                                     F.when(F.col("id") < 200, 4).otherwise(0).alias("hashtag_count"))
    forecasts = [r["forecast"] for r in model_jobs.forecast_counts(series, 299).collect()]
    assert len(forecasts) == model_jobs.HORIZON and all(0 < f < 4 for f in forecasts)


# Made-up short posts for the test, built from common words of four languages.
VOCAB = {
    "en": "the and is with for this today we are going to see you at park it was great".split(),
    "fr": "le la et est avec pour ce aujourd hui nous sommes allons voir vous au parc était super".split(),
    "es": "el la y es con para este hoy nosotros estamos vamos a ver te en parque fue genial".split(),
    "de": "der die und ist mit für dies heute wir sind gehen zu sehen dich im park war toll".split(),
}


def test_language_guess_held_out_accuracy(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for lang, words in VOCAB.items():
        for _ in range(150):
            rows.append((len(rows), lang, " ".join(rnd.choice(words) for _ in range(rnd.randint(4, 12)))))
    posts = model_jobs.featurize(spark.createDataFrame(rows, "line_id bigint, lang string, text string"))
    train = posts.where(F.col("line_id") % 4 != 0)
    test = posts.where(F.col("line_id") % 4 == 0)
    indexer, model = model_jobs.train_language_model(train)
    scored = model_jobs.guess_languages(indexer, model, test)
    acc = scored.agg(F.avg((F.col("guessed_lang") == F.col("lang")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_language_guess_fills_posts_without_language(spark, sf001):
    out = model_jobs.post_language_guess(spark, sf001)
    declared = {r[0] for r in Inputs(spark, sf001).feed.select(F.get_json_object("value", "$.lang")).distinct().collect()}
    rows = out.collect()
    assert rows and all(r["guessed_lang"] in declared and 0.0 <= r["confidence"] <= 1.0 for r in rows)


def test_counts_json_round_trip_and_sql_view(spark):
    counts = spark.createDataFrame([("#a", 3), ("#b", 0), ("#c", 7)], "hashtag string, hashtag_count bigint")
    back = tag_ops.counts_from_json(tag_ops.counts_to_json(counts))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    top = tag_ops.query_counts(counts, "select hashtag, hashtag_count from hashtags "
                                       "order by hashtag_count desc, hashtag limit 2")
    assert [tuple(r) for r in top.collect()] == [("#c", 7), ("#a", 3)]


def test_is_tag_and_project_posts(spark, feed):
    from tagtally.functions.tags import is_tag
    words = spark.createDataFrame([("#a",), ("a",), ("z#a",), ("#",), ("＃a",)], "w string")
    assert [r[0] for r in words.select(is_tag(F.col("w"))).collect()] == [True, False, False, True, False]
    posts = {r["line_id"]: (r["text"], r["created_at"]) for r in feed_ops.project_posts(feed).collect()}
    assert posts[0] == ("x #a y", "t") and posts[6] == (None, "t")
