"""The tracked keyword list.

Tracks are configuration: a short list of keywords given without '#'.  The
fast path collects the distinct values once, behind a hard size check, and
inlines them as literals so that matching is a hash-set test inside
whole-stage codegen with no join and no shuffle.  A list larger than
``MAX_INLINE_TRACKS`` is never collected; callers then take their join path
(see ``TrackSet.frame``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.functions.tags import topic_is_valid, track_to_tag, tag_to_topic

# Largest number of distinct tracks inlined into expressions.
MAX_INLINE_TRACKS = 10_000


@dataclass(frozen=True)
class TrackSet:
    """Distinct tracks as given, with their lower-cased forms (lowered by Spark)."""

    tracks: tuple[str, ...]
    lowered: tuple[str, ...]

    @property
    def tags(self) -> list[str]:
        """Tracked hashtags: exactly one '#' added to each distinct track."""
        return sorted({"#" + t for t in self.tracks})

    def tag_filter(self, token: Column) -> Column:
        """True when ``token`` equals a tracked tag, code point for code point."""
        if not self.tracks:
            return F.lit(False)
        return token.isin(self.tags)

    def tag_array(self) -> Column:
        return F.array(*[F.lit(t) for t in self.tags]) if self.tracks else F.array().cast("array<string>")

    def word_tracks(self) -> list[tuple[str, str]]:
        """(track, lowered) pairs.  Words are non-empty runs of word characters,
        so a track holding a space, a '#' or nothing never equals one."""
        return list(zip(self.tracks, self.lowered))

    def keyword_hit(self, words: Column) -> Column:
        """True when the lower-cased word array shares a word with a track."""
        lows = sorted({low for _, low in self.word_tracks()})
        if not lows:
            return F.lit(False)
        return F.arrays_overlap(words, F.array(*[F.lit(x) for x in lows]))

    def tracked_words(self, words: Column) -> Column:
        """The words of a lower-cased word array that equal a track."""
        lows = sorted({low for _, low in self.word_tracks()})
        if not lows:
            return F.array().cast("array<string>")
        return F.filter(words, lambda w: w.isin(lows))

    def keywords_matched(self, tracked: Column) -> Column:
        """Sorted tracks (as given) of distinct ``tracked_words``."""
        by_word: dict[str, list[str]] = {}
        for track, low in self.word_tracks():
            by_word.setdefault(low, []).append(track)
        if not by_word:
            return F.array().cast("array<string>")
        tracks = F.create_map(*[c for low, given in by_word.items()
                                for c in (F.lit(low), F.array(*[F.lit(t) for t in given]))])
        return F.array_sort(F.flatten(F.transform(tracked, lambda w: tracks[w])))


def distinct_tracks(tracks_df: DataFrame) -> DataFrame:
    """One row per distinct track value, compared exactly."""
    return tracks_df.where(F.col("track").isNotNull()).select("track").distinct()


def load_tracks(tracks_df: DataFrame, limit: int | None = None) -> TrackSet | None:
    """Collect the distinct tracks when there are at most ``limit``
    (default ``MAX_INLINE_TRACKS``); else None, and callers join instead."""
    limit = MAX_INLINE_TRACKS if limit is None else limit
    rows = (distinct_tracks(tracks_df)
            .select("track", F.lower("track").alias("low"))
            .limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    rows = sorted(rows, key=lambda r: r["track"])
    return TrackSet(tuple(r["track"] for r in rows), tuple(r["low"] for r in rows))


def tag_frame(tracks_df: DataFrame) -> DataFrame:
    """Distinct tracked tags as a DataFrame (the join path for huge lists)."""
    return distinct_tracks(tracks_df).select(track_to_tag(F.col("track")).alias("hashtag"))


def track_tag_topics(tracks_df: DataFrame) -> DataFrame:
    """Each distinct track with its hashtag, its topic and whether a broker accepts it."""
    hashtag = track_to_tag(F.col("track"))
    topic = tag_to_topic(hashtag)
    return distinct_tracks(tracks_df).select(
        "track", hashtag.alias("hashtag"), topic.alias("topic"),
        topic_is_valid(topic).alias("topic_valid"))
