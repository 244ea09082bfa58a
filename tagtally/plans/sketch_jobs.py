"""Bounded-memory estimates: heavy-hitter tag spellings and count quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators import feed as feed_ops
from tagtally.operators.heavy_hitters import misra_gries
from tagtally.plans.inputs import Inputs
from tagtally.plans.tag_jobs import _with_zeros

# Quantile sketch accuracy: relative rank error 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_heavy_hitter_tags(spark: SparkSession, tables_dir: str, support: float = 0.01,
                             error: float = 0.001) -> DataFrame:
    """Raw '#' tokens of valid lines making up at least ``support`` of all such tokens.

    A Misra-Gries summary with k >= 1/error counters underestimates by at
    most error*N, so reporting est >= (support - error)*N keeps every token
    at or above ``support`` and none below ``support - error``.
    """
    valid = feed_ops.checked(Inputs(spark, tables_dir).feed).where(feed_ops.is_post(F.col("doc")))
    toks = feed_ops.hash_tokens_of_lines(valid).select(F.explode("tokens").alias("token"))
    k = int(math.ceil(1.0 / error))
    est = misra_gries(toks, k).persist()
    n = est.where(F.col("token").isNull()).first()
    total = int(n["est"]) if n is not None else 0
    return (est.where(F.col("token").isNotNull() & (F.col("est") >= F.lit((support - error) * total)))
            .select("token", F.col("est").cast("double").alias("est_occurrences")))


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of each tag's per-batch counts (zeros included)."""
    rows = _with_zeros(Inputs(spark, tables_dir))
    q = F.percentile_approx("hashtag_count", [0.5, 0.95], QUANTILE_ACCURACY)
    return (rows.groupBy("hashtag").agg(q.alias("q"))
            .select("hashtag", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95")))
