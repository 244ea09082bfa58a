"""Tag use in any period, answered from stored summaries of time spans.

Time is cut into ten-minute slots.  Summaries exist for spans of 1, 2, 4, ...
slots, so a period of any length is the union of a few spans: two of each
length at most, up to the longest, a little over a week.  A summary holds the
number of occurrences and a sketch of the authors.  Both can be merged, so
lines that come later only add summaries and never change old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtally.functions.tags import batch_of, batch_start

SLOT_SECONDS = 600
#: The longest spans have 2 ** LONGEST slots.
LONGEST = 10
#: Size of the author sketches, as a power of two; the standard error is 0.8 %.
AUTHOR_SKETCH_BITS = 14

SUMMARY_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()),
    T.StructField("span", T.LongType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("hashtag_count", T.LongType()),
    T.StructField("authors", T.BinaryType()),
])


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("hashtag_count").alias("hashtag_count"),
                                        F.hll_union_agg("authors").alias("authors"))


def span_summaries(lines: DataFrame, hits: DataFrame) -> DataFrame:
    """Summaries of all spans that hold one of the lines.

    ``hits`` has ``arrival_ts, user_id, hits``, the tracked tags of a line.  The
    rows without a hashtag, for single slots only, count all ``lines``: they
    tell in which slots anything arrived.
    """
    slot = batch_of(F.col("arrival_ts"), SLOT_SECONDS).alias("slot")
    slots = (hits.select(slot, "user_id", F.explode("hits").alias("hashtag")).groupBy("slot", "hashtag")
             .agg(F.count(F.lit(1)).alias("hashtag_count"),
                  F.hll_sketch_agg("user_id", AUTHOR_SKETCH_BITS).alias("authors")))
    spans = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST))).alias("level")) \
        .withColumn("span", F.expr("shiftright(slot, level)"))
    arrived = lines.groupBy(slot).agg(F.count(F.lit(1)).alias("hashtag_count"))
    return (merged(spans, "level", "span", "hashtag").select(*SUMMARY_SCHEMA.fieldNames())
            .unionByName(arrived.select(F.lit(0).alias("level"), F.col("slot").alias("span"), "hashtag_count"),
                         allowMissingColumns=True))


def covering_spans(first: Column, end: Column) -> Column:
    """The fewest spans that make up the slots from ``first`` to before ``end``: an array of ``level, span``."""
    none = F.lit([]).cast("array<struct<level:int,span:bigint>>")

    def span(level: int, number: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), number.alias("span"))

    parts = []
    for level in range(LONGEST + 1):
        low, high = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level)
        if level == LONGEST:
            row = F.transform(F.sequence(low, F.greatest(low, high - 1)), lambda number: span(LONGEST, number))
            parts.append(F.when(low < high, row).otherwise(none))
        else:  # an odd edge has no partner in the next longer span
            parts += [F.when((low < high) & (F.pmod(edge, F.lit(2)) == odd), F.array(span(level, edge))).otherwise(none)
                      for edge, odd in ((low, 1), (high - 1, 0))]
    return F.concat(*parts)


def every_period(summaries: DataFrame) -> DataFrame:
    """``from_ts, to_ts`` from the start of each slot in which a line arrived to the end of the same and each later one."""
    slots = summaries.where("hashtag IS NULL").select(F.col("span").alias("first")).distinct()
    later = slots.select(F.col("first").alias("last"))
    return (slots.join(later, F.col("first") <= F.col("last"))
            .select(batch_start(F.col("first"), SLOT_SECONDS).alias("from_ts"),
                    batch_start(F.col("last") + 1, SLOT_SECONDS).alias("to_ts")))


def period_report(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Occurrences and estimated authors of each tag used in each of the ``periods`` (``from_ts, to_ts`` on full slots)."""
    for edge in ("from_ts", "to_ts"):
        off = F.pmod(F.unix_micros(edge), F.lit(SLOT_SECONDS * 1_000_000)) != 0
        periods = periods.withColumn(edge, F.when(off, F.raise_error(F.concat(
            F.lit("not on a full ten minutes: "), F.col(edge).cast("string"))).cast("timestamp")).otherwise(F.col(edge)))
    first, end = (batch_of(F.col(edge), SLOT_SECONDS) for edge in ("from_ts", "to_ts"))
    needed = periods.distinct().select("from_ts", "to_ts", F.inline(covering_spans(first, end)))
    stored = merged(summaries.where("hashtag IS NOT NULL"), "level", "span", "hashtag")
    return (merged(needed.join(stored, ["level", "span"]), "from_ts", "to_ts", "hashtag")
            .select("from_ts", "to_ts", "hashtag", "hashtag_count",
                    F.hll_sketch_estimate("authors").cast("double").alias("authors_estimate")))
