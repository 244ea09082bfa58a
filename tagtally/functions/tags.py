"""Hashtag, topic and batch helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of one counting batch, in seconds of arrival time.
BATCH_SECONDS = 20
_BATCH_MICROS = BATCH_SECONDS * 1_000_000

# Characters a message broker accepts in a topic name, and its length limit.
TOPIC_PATTERN = r"^[A-Za-z0-9._-]{1,249}\z"


def track_to_tag(track: Column) -> Column:
    """Exactly one '#' is added: 'a' -> '#a', '#a' -> '##a', '' -> '#'."""
    return F.concat(F.lit("#"), track)


def tag_to_topic(tag: Column) -> Column:
    """Exactly one leading character is removed: '#a' -> 'a', '#' -> ''."""
    return F.substring(tag, 2, 1 << 30)


def topic_is_valid(topic: Column) -> Column:
    return F.coalesce(topic.rlike(TOPIC_PATTERN), F.lit(False))


def batch_of(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """floor(unix seconds / seconds), computed exactly on microseconds."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def batch_start(batch_id: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_micros(batch_id.cast("bigint") * F.lit(seconds * 1_000_000).cast("bigint"))


def is_tag(word: Column) -> Column:
    """A word is a hashtag when it starts with '#' (U+0023)."""
    return word.startswith("#")
