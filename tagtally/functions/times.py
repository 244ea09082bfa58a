"""Post creation times as the feed writes them: 'Www Mmm dd HH:MM:SS +0000 YYYY'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations accepted in created_at.
_DAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
CREATED_AT_PATTERN = rf"^(?:{_DAYS}) (?:{_MONTHS}) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \+0000 [0-9]{{4}}\z"


def parse_created_at(created_at: Column) -> Column:
    """UTC timestamp of ``created_at``; NULL when missing or in another format."""
    ok = F.coalesce(created_at.rlike(CREATED_AT_PATTERN), F.lit(False))
    body = F.substring(created_at, 5, 1 << 30)
    return F.when(ok, F.try_to_timestamp(body, F.lit("MMM dd HH:mm:ss Z yyyy")))


def utc_hour(moment: Column) -> Column:
    """Start of the hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(moment) / F.lit(3_600_000_000)) * 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, microsecond fractions kept."""
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)).cast("double")
