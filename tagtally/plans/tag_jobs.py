"""Jobs that count tracked hashtags in forwarded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.functions.json_lines import is_post, json_string, with_doc
from tagtally.functions.tags import batch_of, tag_to_topic
from tagtally.functions.text import lower_words, space_tokens
from tagtally.operators import tags as tag_ops
from tagtally.operators import tracks as track_ops
from tagtally.operators.feed import forwarded as forwarded_lines, is_english, once_per_line
from tagtally.plans.inputs import Inputs
from tagtally.sources.workspace import written

# Topic that batch_json_messages publishes to unless told otherwise.
DEFAULT_BATCH_TOPIC = "tag-counts"

TOP_TEN_SQL = "SELECT hashtag, hashtag_count FROM hashtags ORDER BY hashtag_count DESC, hashtag LIMIT 10"


def _occurrences(inp: Inputs, keep: tuple[str, ...] = (), scopes: tuple[str, ...] = ()) -> DataFrame:
    """Tracked tags in the raw lines or, told apart by ``scope``, in each of the columns ``scopes`` of a line.

    The feed is read and parsed once, however many scopes there are.
    """
    if not scopes:
        return tag_ops.occurrences(inp.forwarded(), inp.tracks, inp.tracks_df, keep=keep)
    searched = F.array(*[F.struct(F.lit(s).alias("scope"), F.col(s).alias("searched")) for s in scopes])
    lines = inp.forwarded().select("line_id", "batch_id", "arrival_ts", *keep, F.inline(searched))
    return tag_ops.occurrences(lines, inp.tracks, inp.tracks_df, source="searched", keep=("scope", *keep))


def _sparse(inp: Inputs) -> DataFrame:
    return tag_ops.batch_tag_counts(_occurrences(inp))


def _with_zeros(inp: Inputs) -> DataFrame:
    sparse = _sparse(inp)
    if inp.span is None:
        return sparse.limit(0)
    return tag_ops.filled_gaps(sparse, inp.span[1])


def _published_rows(inp: Inputs) -> DataFrame:
    """Counts with zeros for the batches in which any line arrived, as the counting job publishes them."""
    arrived = inp.feed.select(batch_of(F.col("arrival_ts")).alias("batch_id")).distinct()
    return _with_zeros(inp).join(arrived, "batch_id", "left_semi")


def query_counts(spark: SparkSession, tables_dir: str, sql: str = TOP_TEN_SQL) -> DataFrame:
    """An analyst's SELECT over the view ``hashtags``, answered for each published batch on its own."""
    return tag_ops.query_each_batch(_published_rows(Inputs(spark, tables_dir)), sql)


def counts_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published count as the JSON object that the producer is handed."""
    return tag_ops.counts_to_json(_published_rows(Inputs(spark, tables_dir)), "batch_id", "hashtag")


def track_tag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct track with its hashtag, topic and whether a broker accepts the topic."""
    return track_ops.track_tag_topics(Inputs(spark, tables_dir).tracks_df)


def tracked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a tracked hashtag among the raw tokens of forwarded lines."""
    inp = Inputs(spark, tables_dir)
    return tag_ops.tracked_tokens(inp.forwarded(), inp.tracks, inp.tracks_df)


def batch_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per 20-second arrival batch and tag, where the tag occurs."""
    return _sparse(Inputs(spark, tables_dir))


def batch_counts_with_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch counts; after its first occurrence a tag has a row in every batch."""
    return _with_zeros(Inputs(spark, tables_dir))


def running_tag_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tag's running total after every batch."""
    return tag_ops.running_totals(_with_zeros(Inputs(spark, tables_dir)))


def top_tags_per_batch(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used tags of each batch, zero rows included, ties by tag."""
    return tag_ops.top_per_batch(_with_zeros(Inputs(spark, tables_dir)), k)


def top_tags_overall(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used tags over the whole feed."""
    return tag_ops.top_overall(tag_ops.tag_totals(_occurrences(Inputs(spark, tables_dir))), k)


def preview_batch_counts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Print the first n count rows of each batch, in tag order, and return them."""
    rows = written(tag_ops.preview_rows(_with_zeros(Inputs(spark, tables_dir)), n), "preview_batch_counts")
    tag_ops.print_batches(rows, n)
    return rows


def tag_counts_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per minute of arrival and tag."""
    return tag_ops.per_minute(_occurrences(Inputs(spark, tables_dir)))


def sliding_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over one-minute arrival windows sliding every 20 seconds."""
    return tag_ops.sliding_counts(_occurrences(Inputs(spark, tables_dir)))


def trending_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches where a tag reaches three times its mean over the previous 15 batches."""
    return tag_ops.trending(_with_zeros(Inputs(spark, tables_dir)))


def tag_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last batch, active batches and total of each tag."""
    return tag_ops.first_last_seen(_sparse(Inputs(spark, tables_dir)))


def feed_totals(inp: Inputs) -> DataFrame:
    """Total occurrences per tracked tag, keyed like the counter table."""
    return tag_ops.as_counters(tag_ops.tag_totals(_occurrences(inp)))


def text_scope_totals(inp: Inputs, *others: str) -> DataFrame:
    """Tag totals per ``scope``: in the decoded text and in ``others``, further columns of the same lines."""
    return tag_ops.tag_totals(_occurrences(inp, scopes=("text", *others)), "scope")


def tag_counts_text_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag totals when only the decoded post text is tokenised."""
    return text_scope_totals(Inputs(spark, tables_dir)).drop("scope")


def scope_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-line counts against decoded-text counts, per tag."""
    totals = text_scope_totals(Inputs(spark, tables_dir), "value")
    raw, text = (F.sum(F.when(F.col("scope") == scope, F.col("hashtag_count")).otherwise(0)) for scope in ("value", "text"))
    return (totals.groupBy("hashtag").agg(raw.alias("raw_count"), text.alias("text_count"))
            .withColumn("difference", F.col("raw_count") - F.col("text_count")))


def batch_json_message_rows(rows: DataFrame, topic: str) -> DataFrame:
    """One message per batch: a JSON array of {"_1": tag, "_2": count}, sorted by tag.

    A batch holds at most one row per tracked tag, so each array is bounded
    by the track list.
    """
    item = F.struct(F.col("hashtag").alias("_1"), F.col("hashtag_count").alias("_2"))
    return (rows.groupBy("batch_id")
            .agg(F.to_json(F.array_sort(F.collect_list(item))).alias("value"))
            .select("batch_id", F.lit(topic).alias("topic"), "value"))


def batch_json_messages(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_BATCH_TOPIC) -> DataFrame:
    """Publish each batch's counts as one JSON array message on a single topic.

    The messages are written to a message log (a Parquet folder partitioned
    by topic, in a fresh run folder) and read back.
    """
    from tagtally.sources.workspace import run_folder
    messages = batch_json_message_rows(_with_zeros(Inputs(spark, tables_dir)), topic)
    path = f"{run_folder(spark, 'batch_json_messages')}/messages"
    messages.write.mode("overwrite").partitionBy("topic").parquet(path)
    return (spark.read.schema("batch_id BIGINT, value STRING, topic STRING").parquet(path)
            .select("batch_id", "topic", "value"))


def batch_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch funnel: lines, valid, English, forwarded and tag occurrences."""
    inp = Inputs(spark, tables_dir)
    facts = with_doc(inp.feed.select("line_id", batch_of(F.col("arrival_ts")).alias("batch_id"), "value"))
    valid = is_post(F.col("doc"))
    english = valid & is_english(json_string(F.col("doc"), "$.lang"))
    if inp.tracks is not None:
        text = json_string(F.col("doc"), "$.text")
        fwd = english & inp.tracks.keyword_hit(lower_words(text))
        occ = F.when(fwd, F.size(F.filter(space_tokens(F.col("value")),
                                          lambda t: inp.tracks.tag_filter(t)))).otherwise(0)
        per_line = facts.select("line_id", "batch_id", valid.alias("valid"), english.alias("english"),
                                fwd.alias("forwarded"), occ.alias("occurrences"))
    else:
        fwd_ids = inp.forwarded().select("line_id").distinct().withColumn("forwarded", F.lit(True))
        occ_ids = (tag_ops.occurrences(inp.forwarded(), None, inp.tracks_df)
                   .groupBy("line_id").agg(F.count(F.lit(1)).alias("occurrences")))
        per_line = (facts.select("line_id", "batch_id", valid.alias("valid"), english.alias("english"))
                    .join(fwd_ids, "line_id", "left").join(occ_ids, "line_id", "left")
                    .select("line_id", "batch_id", "valid", "english",
                            F.coalesce("forwarded", F.lit(False)).alias("forwarded"),
                            F.coalesce("occurrences", F.lit(0)).alias("occurrences")))
    per_batch = (once_per_line(per_line).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("english"), 1)).alias("english"),
        F.count(F.when(F.col("forwarded"), 1)).alias("forwarded"),
        F.sum("occurrences").cast("bigint").alias("occurrences")))
    out = inp.all_batches().join(per_batch, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ["lines", "valid", "english", "forwarded", "occurrences"]])


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines in which two different tracked tags appear together, per unordered pair."""
    inp = Inputs(spark, tables_dir)
    return tag_ops.cooccurrence(tag_ops.line_hits(inp.forwarded(), inp.tracks, inp.tracks_df))


# A '#' followed by a word: the hashtags a raw token names, however it is glued.
NAMED_TAG = r"#([\p{L}\p{Nd}_]+)"


def tag_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokens of forwarded lines that name a tracked tag but miss the exact match.

    A token names track t when it holds '#' + a word equal to t after
    lower-casing both (so '#Solarflare', '#solarflare,' and '#a#solarflare'
    name 'solarflare').  Tokens equal to a tracked tag are exact matches and
    left out.  One row per tag and variant: occurrences and distinct lines.
    """
    inp = Inputs(spark, tables_dir)
    toks = (inp.forwarded().select("line_id", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token"))
            .where(F.col("token").contains("#")))
    if inp.tracks is not None:
        toks = toks.where(~inp.tracks.tag_filter(F.col("token")))
    else:
        toks = toks.join(track_ops.tag_frame(inp.tracks_df).withColumnRenamed("hashtag", "token"), "token", "left_anti")
    named = toks.select("line_id", "pos", "token",
                        F.explode(F.array_distinct(F.transform(F.regexp_extract_all("token", F.lit(NAMED_TAG), 1),
                                                               lambda w: F.lower(w)))).alias("word"))
    tracks = track_ops.distinct_tracks(inp.tracks_df).select(
        track_ops.track_to_tag(F.col("track")).alias("hashtag"), F.lower("track").alias("word"))
    hits = named.join(tracks, "word").dropDuplicates(["line_id", "pos", "hashtag"])
    return hits.groupBy("hashtag", "token").agg(F.count(F.lit(1)).alias("occurrences"),
                                                F.count_distinct("line_id").alias("lines"))
