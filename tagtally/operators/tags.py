"""Tracked-hashtag counting over forwarded lines.

Occurrences are matched on raw tokens: a token counts when it equals '#'
plus a tracked keyword exactly.  Copies of a line (same line_id) are removed
on narrow per-line rows holding only the matched tags, before the counts
are summed, so the wide ``value`` column never crosses an exchange here.
Sums by tag use Spark's partial aggregation, which absorbs hot tags.
"""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtally.functions.tags import batch_start, tag_to_topic
from tagtally.functions.text import space_tokens
from tagtally.operators.feed import once_per_line
from tagtally.operators.tracks import TrackSet, tag_frame
from tagtally.sources.workspace import run_folder, written


def line_hits(lines: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None,
              source: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct line with at least one tracked tag: ``hits`` lists them.

    ``source`` is the column that is tokenised (the raw line by default).
    Extra columns in ``keep`` are carried along (they must be per-line).
    """
    base = ["line_id", "batch_id", "arrival_ts", *keep]
    if tracks is not None:
        hits = F.filter(space_tokens(F.col(source)), lambda t: tracks.tag_filter(t))
        per_line = lines.select(*base, hits.alias("hits")).where(F.size("hits") > 0)
        return once_per_line(per_line)
    occ = (lines.select(*base, F.posexplode(space_tokens(F.col(source))).alias("pos", "token"))
           .where(F.col("token").contains("#")))
    matched = occ.join(tag_frame(tracks_df).withColumnRenamed("hashtag", "token"), "token", "left_semi")
    return (matched.dropDuplicates(["line_id", *keep, "pos"])
            .groupBy("line_id", *base[1:]).agg(F.collect_list("token").alias("hits")))


def occurrences(lines: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None,
                source: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tracked-tag occurrence: line columns plus ``hashtag``."""
    return (line_hits(lines, tracks, tracks_df, source, keep)
            .select("line_id", "batch_id", "arrival_ts", *keep, F.explode("hits").alias("hashtag")))


def tracked_tokens(lines: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None) -> DataFrame:
    """Every tracked-tag token with its position: (line_id, pos, batch_id, hashtag)."""
    toks = lines.select("line_id", "batch_id",
                        F.posexplode(space_tokens(F.col("value"))).alias("pos", "hashtag"))
    if tracks is not None:
        hits = toks.where(tracks.tag_filter(F.col("hashtag")))
    else:
        hits = toks.where(F.col("hashtag").contains("#")).join(tag_frame(tracks_df), "hashtag", "left_semi")
    return hits.dropDuplicates(["line_id", "pos"]).select("line_id", "pos", "batch_id", "hashtag")


def batch_tag_counts(occ: DataFrame) -> DataFrame:
    """Sparse counts: (batch_id, hashtag, hashtag_count) where the tag occurs."""
    return occ.groupBy("batch_id", "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def tag_totals(occ: DataFrame, *by: str) -> DataFrame:
    """Total occurrences per tag: (hashtag, hashtag_count), after the columns ``by`` that part them further."""
    return occ.groupBy(*by, "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))


def as_counters(totals: DataFrame) -> DataFrame:
    """Tag totals keyed the way the counter table is: tags = tag without its '#'."""
    return totals.select(tag_to_topic(F.col("hashtag")).alias("tags"),
                         F.col("hashtag_count").cast("bigint").alias("count"))


def first_seen(sparse: DataFrame) -> DataFrame:
    """First batch in which each tag occurs: (hashtag, first_batch)."""
    return sparse.groupBy("hashtag").agg(F.min("batch_id").alias("first_batch"))


def zero_filled(sparse: DataFrame, seen: DataFrame, first_batch: int, last_batch: int,
                batch_ids: list[int] | None = None) -> DataFrame:
    """Counts with zeros, as the live job publishes them.

    Every tag in ``seen`` (hashtag, first_batch) gets a row in each batch from
    its first batch (but not before ``first_batch``) to ``last_batch``;
    ``batch_ids`` optionally restricts rows to the batches that had input.
    Counts come from ``sparse``, 0 where it has none.  The grid is tags x
    batches: bounded by the track list and the time span, not by the feed.
    """
    start = F.greatest(F.col("first_batch"), F.lit(first_batch))
    grid = (seen.where(F.col("first_batch") <= F.lit(last_batch))
            .select("hashtag", F.explode(F.sequence(start, F.lit(last_batch).cast("bigint"))).alias("batch_id")))
    if batch_ids is not None:
        grid = grid.where(F.col("batch_id").isin(batch_ids))
    return (grid.join(sparse, ["batch_id", "hashtag"], "left")
            .select(F.col("batch_id").cast("bigint").alias("batch_id"), "hashtag",
                    F.coalesce(F.col("hashtag_count"), F.lit(0)).cast("bigint").alias("hashtag_count")))


def filled_gaps(sparse: DataFrame, last_batch: int) -> DataFrame:
    """Sparse counts with a 0 for every later batch, up to ``last_batch``, in which the tag does not occur.

    Each count is repeated as zeros until the tag's next one, so the counts are
    computed once and need no join.
    """
    following = F.lead("batch_id").over(Window.partitionBy("hashtag").orderBy("batch_id"))
    spans = sparse.withColumn("until", F.coalesce(following - 1, F.lit(last_batch).cast("bigint")))
    return (spans.withColumnRenamed("batch_id", "counted")
            .select("*", F.explode(F.sequence("counted", "until")).alias("batch_id"))
            .select("batch_id", "hashtag",
                    F.when(F.col("batch_id") == F.col("counted"), F.col("hashtag_count")).otherwise(0).alias("hashtag_count")))


def running_totals(with_zeros: DataFrame) -> DataFrame:
    """Adds running_count: the tag's sum over all batches up to this one."""
    w = Window.partitionBy("hashtag").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return with_zeros.withColumn("running_count", F.sum("hashtag_count").over(w).cast("bigint"))


def top_per_batch(with_zeros: DataFrame, k: int = 10) -> DataFrame:
    """The k largest counts of each batch; ties broken by hashtag ascending."""
    w = Window.partitionBy("batch_id").orderBy(F.desc("hashtag_count"), F.asc("hashtag"))
    return (with_zeros.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("batch_id", "rank", "hashtag", "hashtag_count"))


def top_overall(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k tags with the largest totals; ties broken by hashtag ascending."""
    w = Window.orderBy(F.desc("hashtag_count"), F.asc("hashtag"))
    top = totals.where(F.col("hashtag_count") > 0).orderBy(F.desc("hashtag_count"), F.asc("hashtag")).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "hashtag", "hashtag_count")


def preview_rows(with_zeros: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of each batch in hashtag order, as a console preview shows."""
    w = Window.partitionBy("batch_id").orderBy("hashtag")
    return (with_zeros.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("batch_id", "hashtag", "hashtag_count"))


def print_batches(counts: DataFrame, n: int = 20) -> None:
    """Print each batch's start and its first n count rows, in tag order."""
    shown = None
    rows = preview_rows(counts, n).orderBy("batch_id", "hashtag")
    for row in batch_starts(rows).toLocalIterator():
        if row["batch_id"] != shown:
            shown = row["batch_id"]
            print(f"----------- batch {shown} ({row['batch_start']}) -----------")
        print(f"{row['hashtag']}\t{row['hashtag_count']}")


def per_minute(occ: DataFrame) -> DataFrame:
    """Occurrences per minute of arrival."""
    return (occ.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute"), "hashtag")
            .agg(F.count(F.lit(1)).alias("hashtag_count")))


def sliding_counts(occ: DataFrame, length_s: int = 60, slide_s: int = 20) -> DataFrame:
    """Counts over windows of ``length_s`` seconds starting every ``slide_s`` seconds."""
    w = F.window("arrival_ts", f"{length_s} seconds", f"{slide_s} seconds")
    return (occ.groupBy(w.alias("w"), "hashtag").agg(F.count(F.lit(1)).alias("hashtag_count"))
            .select(F.col("w.start").alias("window_start"), "hashtag", "hashtag_count"))


def first_last_seen(sparse: DataFrame) -> DataFrame:
    return sparse.groupBy("hashtag").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("active_batches"), F.sum("hashtag_count").cast("bigint").alias("total"))


def trending(with_zeros: DataFrame, lookback: int = 15, factor: float = 3.0, minimum: int = 5) -> DataFrame:
    """Rows whose count is at least ``factor`` times the mean of the previous
    ``lookback`` batches (all of which must have a row for the tag)."""
    w = Window.partitionBy("hashtag").orderBy("batch_id").rangeBetween(-lookback, -1)
    stats = with_zeros.select(
        "batch_id", "hashtag", "hashtag_count",
        F.count(F.lit(1)).over(w).alias("_n"), F.avg("hashtag_count").over(w).alias("baseline"))
    return (stats.where((F.col("_n") == lookback) & (F.col("hashtag_count") >= minimum)
                        & (F.col("hashtag_count") >= F.lit(factor) * F.col("baseline")))
            .select("batch_id", "hashtag", "hashtag_count", F.col("baseline").cast("double")))


def batch_starts(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_start", batch_start(F.col("batch_id")))


def cooccurrence(hits: DataFrame) -> DataFrame:
    """Unordered pairs of distinct tags found in the same line: (tag_a, tag_b, lines).

    Pairs are formed only inside one line, from its distinct tracked tags,
    so the work per line is bounded by the size of the track list.
    """
    tags = F.array_sort(F.array_distinct(F.col("hits")))
    n = F.size(tags)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice(tags, i + 1, F.greatest(n - i, F.lit(1))),
                              lambda b: F.struct(F.element_at(tags, i).alias("tag_a"), b.alias("tag_b")))))
    return (hits.where(F.size(F.array_distinct("hits")) > 1)
            .select(F.explode(pairs).alias("p"))
            .where(F.col("p.tag_a") != F.col("p.tag_b"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("lines")))


# Row shape of a count as the counting job serialises it: tag under "_1", count under "_2".
COUNT_JSON_SCHEMA = "_1 STRING, _2 BIGINT"


def counts_to_json(counts: DataFrame, *keep: str) -> DataFrame:
    """Each (hashtag, hashtag_count) row as a JSON object {"_1": tag, "_2": count}, beside the columns to keep."""
    return counts.select(*keep, F.to_json(F.struct(F.col("hashtag").alias("_1"),
                                                   F.col("hashtag_count").alias("_2"))).alias("value"))


def counts_from_json(lines: DataFrame) -> DataFrame:
    """Reads rows written by counts_to_json back into (hashtag, hashtag_count)."""
    parsed = lines.select(F.from_json("value", COUNT_JSON_SCHEMA).alias("c"))
    return parsed.select(F.col("c._1").alias("hashtag"), F.col("c._2").alias("hashtag_count"))


def query_counts(counts: DataFrame, sql: str, view: str = "hashtags") -> DataFrame:
    """Expose one batch of counts as a temporary view and run SQL over it."""
    counts.createOrReplaceTempView(view)
    return counts.sparkSession.sql(sql)


def query_each_batch(counts: DataFrame, sql: str) -> DataFrame:
    """The rows of a SELECT over the view ``hashtags``, run for each batch of ``counts`` with only that batch in view.

    All batches run as one query: the statement becomes a lateral subquery of
    the list of batches.  Spark can't part every statement that way (such as
    one that compares with an aggregate of the view); those run batch by batch.
    Results are written before they are returned.
    """
    spark = counts.sparkSession
    counts = written(counts.select("batch_id", "hashtag", "hashtag_count"), "query_counts")
    try:
        counts.createOrReplaceTempView("hashtags_of_all_batches")
        rows = spark.sql(f"""
            SELECT every.batch_id, answer.*
            FROM (SELECT DISTINCT batch_id FROM hashtags_of_all_batches) AS every, LATERAL (
              WITH hashtags AS (
                SELECT hashtag, hashtag_count FROM hashtags_of_all_batches AS one WHERE one.batch_id = every.batch_id)
              SELECT * FROM ({sql}
              )) AS answer""")
        return written(rows, "query_counts")
    except (PySparkException, Py4JError):
        folder = run_folder(spark, "query_counts")
        for batch in [r["batch_id"] for r in counts.select("batch_id").distinct().sort("batch_id").collect()]:
            rows = query_counts(counts.where(F.col("batch_id") == batch).drop("batch_id"), sql)
            rows = rows.select(F.lit(batch).alias("batch_id"), "*")
            rows.write.mode("append").parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)
