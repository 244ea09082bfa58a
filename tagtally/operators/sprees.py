"""Posting sprees: one author using the same tag again and again without a longer pause.

Time is cut into slots as long as the pause that ends a spree.  Uses of one
slot always belong together, so each slot of an author and tag is kept as one
row: its first and last use and its counts.  Such rows can be merged in any
order, and an author has few of them, however often they post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("slot", T.LongType()),
    T.StructField("first_arrival", T.TimestampType()),
    T.StructField("last_arrival", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("occurrences", T.LongType()),
])

_TOTALS = [F.min, F.max, F.sum, F.sum]
_MEASURES = PARTS_SCHEMA.fieldNames()[3:]


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(*[total(name).alias(name) for total, name in zip(_TOTALS, _MEASURES)])


def spree_parts(hits: DataFrame, pause_seconds: int) -> DataFrame:
    """Uses of each author, tag and slot; ``hits`` has ``arrival_ts, user_id, hits`` once per line.

    Lines without an author are left out.
    """
    slot = F.floor(F.unix_micros("arrival_ts") / F.lit(pause_seconds * 1_000_000))
    tags = F.transform(F.array_distinct("hits"), lambda tag: F.struct(
        tag.alias("hashtag"), F.size(F.filter("hits", lambda other: other == tag)).cast("long").alias("occurrences")))
    uses = hits.where("user_id IS NOT NULL").select(
        "user_id", slot.alias("slot"), F.col("arrival_ts").alias("first_arrival"), F.col("arrival_ts").alias("last_arrival"),
        F.lit(1).cast("long").alias("lines"), F.inline(tags))
    return _merged(uses, "user_id", "hashtag", "slot").select(*PARTS_SCHEMA.fieldNames())


def sprees(parts: DataFrame, pause_seconds: int) -> DataFrame:
    """One row per spree, from parts made with the same pause, in whatever order they came."""
    in_order = Window.partitionBy("user_id", "hashtag").orderBy("slot")
    waited = F.unix_micros("first_arrival") - F.unix_micros(F.lag("last_arrival").over(in_order))
    opens = F.coalesce(waited > pause_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = (_merged(parts, "user_id", "hashtag", "slot").withColumn("opens", opens)
                .withColumn("spree", F.sum("opens").over(in_order)))
    return _merged(numbered, "user_id", "hashtag", "spree").drop("spree")
