"""Feed-line operators: validity, decoding, filters, the relay and tokens.

All operators take the raw feed (``line_id, arrival_ts, user_id, value``)
and treat rows with equal ``line_id`` as copies of one line.  Filters run
before the de-duplicating exchange so that only surviving rows shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.json_lines import (
    encode_text_and_created_at, is_post, json_string, post_fields, rejection_reason, with_doc)
from tagtally.functions.tags import batch_of
from tagtally.functions.text import lower_words, space_tokens
from tagtally.operators.tracks import TrackSet, distinct_tracks

LINE_COLUMNS = ["line_id", "arrival_ts", "value"]


def once_per_line(df: DataFrame) -> DataFrame:
    """Keep one row per line_id (rows sharing a line_id are copies).

    Copies are equal rows, and every column here is derived from the line
    alone, so ``distinct`` gives one row per line_id.  It plans as a hash
    aggregate, whereas dropDuplicates on string or array columns needs a
    sort; VARIANT columns cannot be grouped on and take dropDuplicates.
    """
    if any(isinstance(f.dataType, T.VariantType) for f in df.schema.fields):
        return df.dropDuplicates(["line_id"])
    return df.distinct()


def checked(feed: DataFrame) -> DataFrame:
    """Adds ``doc``: the strictly parsed line as a VARIANT, NULL when not JSON."""
    return with_doc(feed)


def valid_lines(feed: DataFrame) -> DataFrame:
    """Lines that are one strict JSON object with top-level text and created_at."""
    return once_per_line(checked(feed).where(is_post(F.col("doc"))).select(*LINE_COLUMNS))


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Every line that valid_lines drops, with the first failed check as reason."""
    reason = rejection_reason(F.col("doc"))
    return once_per_line(
        checked(feed).where(~is_post(F.col("doc")))
        .select(*LINE_COLUMNS, reason.alias("reason")))


def decoded_posts(feed: DataFrame) -> DataFrame:
    """Valid lines (not yet de-duplicated) with their decoded fields and doc."""
    return (checked(feed).where(is_post(F.col("doc")))
            .select("line_id", "arrival_ts", F.col("user_id").alias("relay_user_id"), "value", "doc",
                    *post_fields(F.col("doc"))))


def parse_posts(feed: DataFrame) -> DataFrame:
    """One row per valid line with typed top-level fields (escapes decoded)."""
    return once_per_line(decoded_posts(feed).select(
        "line_id", "arrival_ts", "post_id", "created_at", "text", "lang", "source",
        "user_id", "handle", "quoted_text"))


def encode_posts(feed: DataFrame) -> DataFrame:
    """Each valid post re-encoded as a JSON object with only text and created_at."""
    return once_per_line(decoded_posts(feed).select(
        "line_id",
        encode_text_and_created_at(F.col("doc")).alias("value")))


def is_english(doc_lang):
    return F.coalesce(doc_lang == F.lit("en"), F.lit(False))


def english_posts(feed: DataFrame) -> DataFrame:
    """Valid lines whose decoded top-level lang is exactly the string "en"."""
    return once_per_line(decoded_posts(feed).where(is_english(F.col("lang"))).select(*LINE_COLUMNS))


def _keyword_matches_by_join(posts: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Join path for track lists too large to inline: line_id -> sorted matched tracks."""
    words = posts.select("line_id", F.explode(lower_words(F.col("text"))).alias("word"))
    tr = distinct_tracks(tracks_df).select("track", F.lower("track").alias("word"))
    return (words.join(tr, "word")
            .groupBy("line_id")
            .agg(F.array_sort(F.collect_set("track")).alias("matched")))


def keyword_posts(feed: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None) -> DataFrame:
    """Valid posts whose text has a tracked keyword as a whole word (any case)."""
    posts = decoded_posts(feed)
    if tracks is None:
        return _keyword_matches_by_join(once_per_line(posts.select("line_id", "text")), tracks_df)
    # As with the parse in with_doc, a one-row inline makes sure that each text is cut into words once.
    tracked = F.struct(tracks.tracked_words(lower_words(F.col("text"))).alias("tracked"))
    found = posts.select("line_id", F.inline(F.array(tracked))).where(F.size("tracked") > 0)
    return once_per_line(found.select("line_id", tracks.keywords_matched(F.col("tracked")).alias("matched")))


def forwarded(feed: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None) -> DataFrame:
    """What the relay forwards: valid English posts matching a tracked keyword.

    Not de-duplicated; carries ``line_id, arrival_ts, batch_id, value`` and the
    decoded author ``user_id`` so that counting jobs can shuffle narrow rows.
    """
    posts = decoded_posts(feed).where(is_english(F.col("lang")))
    cols = ["line_id", "arrival_ts", batch_of(F.col("arrival_ts")).alias("batch_id"), "value",
            "user_id", "post_id", "text", "created_at", "relay_user_id"]
    if tracks is None:
        hits = _keyword_matches_by_join(once_per_line(posts.select("line_id", "text")), tracks_df)
        return posts.join(hits.select("line_id"), "line_id", "left_semi").select(*cols)
    return posts.where(tracks.keyword_hit(lower_words(F.col("text")))).select(*cols)


def relay_forward(feed: DataFrame, tracks: TrackSet | None, tracks_df: DataFrame | None = None) -> DataFrame:
    return once_per_line(forwarded(feed, tracks, tracks_df).select(*LINE_COLUMNS))


def tokenize_lines(feed: DataFrame) -> DataFrame:
    """Every raw line cut at single spaces: (line_id, pos, token)."""
    return (once_per_line(feed.select("line_id", "value"))
            .select("line_id", F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")))


def hash_tokens_of_lines(lines: DataFrame, source: str = "value") -> DataFrame:
    """``line_id, tokens``: each line once, with all its tokens that contain '#'; lines without any are left out."""
    tokens = F.filter(space_tokens(F.col(source)), lambda t: t.contains("#"))
    return once_per_line(lines.where(F.col(source).contains("#")).select("line_id", tokens.alias("tokens")))


def tokenize_text(feed: DataFrame) -> DataFrame:
    """Decoded text of each valid post cut at single spaces: (line_id, pos, token)."""
    return (once_per_line(decoded_posts(feed).where(F.col("text").isNotNull()).select("line_id", "text"))
            .select("line_id", F.posexplode(space_tokens(F.col("text"))).alias("pos", "token")))


def project_posts(feed: DataFrame) -> DataFrame:
    """The two fields a post message carries on: (line_id, text, created_at), decoded."""
    return once_per_line(decoded_posts(feed).select("line_id", "text", "created_at"))
