"""Learned jobs: per-tag volume forecasts and a language identifier for posts.

Both train with distributed aggregates; only sums for each tag or language
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.operators import feed as feed_ops
from tagtally.operators import tags as tag_ops
from tagtally.operators.post_language import featurize, guess_languages, train_language_model
from tagtally.plans.inputs import Inputs
from tagtally.plans.tag_jobs import _sparse

# Forecast settings: age in batches at which a count weighs a quarter of the newest, and batches ahead.
FADE_BATCHES = 90
HORIZON = 15


def forecast_counts(series: DataFrame, last_batch: int, fade_batches: int = FADE_BATCHES,
                    horizon: int = HORIZON) -> DataFrame:
    """Forecast per tag for ``horizon`` batches past ``last_batch``, from all its batches.

    Counts weigh less the older they are, but never nothing.  The forecast lies
    halfway between their weighted mean and their least-squares trend (at least
    0), so a tag that fell silent keeps a small one.

    ``series`` has batch_id, hashtag, hashtag_count with zeros filled in.
    Output: hashtag, batch_id, forecast, level (weighted mean), slope (of the trend).
    """
    # Batches count from the last one, which keeps the sums of squares exact.
    x, y = F.col("batch_id") - F.lit(last_batch), F.col("hashtag_count")
    weighted = series.select("hashtag", x.cast("double").alias("x"), y.cast("double").alias("y"),
                             F.pow(1 - x / F.lit(float(fade_batches)), F.lit(-2.0)).alias("w"))
    sums = weighted.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.expr("w * x")).alias("wx"), F.sum(F.expr("w * y")).alias("wy"),
        F.sum(F.expr("w * x * x")).alias("wxx"), F.sum(F.expr("w * x * y")).alias("wxy"))
    slope = F.when(F.col("n") >= 3, F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)")).otherwise(0.0)
    fit = sums.select("hashtag", F.expr("wy / w").alias("level"), F.expr("wx / w").alias("middle"), slope.alias("slope"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    trend = F.greatest(F.col("level") + F.col("slope") * (F.col("ahead") - F.col("middle")), F.lit(0.0))
    return ahead.select("hashtag", (F.col("ahead") + F.lit(last_batch)).cast("bigint").alias("batch_id"),
                        ((F.col("level") + trend) / 2).alias("forecast"), "level", "slope")


def tag_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Forecast each tag's per-batch count for the ``horizon`` batches after the feed ends."""
    inp = Inputs(spark, tables_dir)
    if inp.span is None:
        return spark.createDataFrame([], "hashtag string, batch_id bigint, forecast double, level double, slope double")
    last = inp.span[1]
    return forecast_counts(tag_ops.filled_gaps(_sparse(inp), last), last, horizon=horizon)


def language_posts(inp: Inputs) -> DataFrame:
    """Valid posts with text: line_id, lang (may be NULL), text."""
    posts = feed_ops.decoded_posts(inp.feed).where(F.col("text").isNotNull())
    return feed_ops.once_per_line(posts.select("line_id", "lang", "text"))


def post_language_guess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on posts that declare a language (other than 'und') and guess the
    language of valid posts whose lang is missing, null or not a string."""
    # Texts are kept, not their features, which take several times the space.
    posts = language_posts(Inputs(spark, tables_dir)).persist()
    labelled = featurize(posts.where(F.col("lang") != "und"))
    return guess_languages(*train_language_model(labelled), featurize(posts.where(F.col("lang").isNull()))).select(
        "line_id", "guessed_lang", "confidence")
