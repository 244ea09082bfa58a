"""Posts' n-grams are hashed many texts at a time, and only texts are kept between training and guessing."""

from collections import Counter

import numpy as np
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tagtally.operators.post_language import NUM_FEATURES, featurize
from tagtally.plans.model_jobs import post_language_guess


def test_features_are_those_of_spark(spark):
    texts = ["", "a", "Où est-ce?", "漢字 and ABC", "x" * 40]
    posts = spark.createDataFrame([(t, [p[i:i + n] for p in [f" {t.lower()} "] for n in (1, 2, 3) for i in range(len(p) - n + 1)])
                                   for t in texts], "text string, grams array<string>")
    hashed = HashingTF(inputCol="grams", outputCol="expected", numFeatures=NUM_FEATURES).transform(posts)
    for r in featurize(hashed).collect():
        expected = dict(zip(r["expected"].indices.tolist(), r["expected"].values.tolist()))
        assert Counter(np.frombuffer(r["features"], np.uint16).tolist()) == expected


def test_wide_characters_start_ngrams_at_both_halves(spark):
    both, = featurize(spark.createDataFrame([("🎉b",)], "text string")).collect()
    apart = spark.createDataFrame([([" ", "🎉", "b", " ", " 🎉", "🎉b", "b ", " 🎉b", "🎉b ", "?", "?b", "?b "],)], "grams array<string>")
    expected = HashingTF(inputCol="grams", outputCol="f", numFeatures=NUM_FEATURES).transform(apart).first()["f"]
    assert sorted(set(np.frombuffer(both["features"], np.uint16).tolist())) == expected.indices.tolist()


def test_features_of_the_feed_are_not_cached(spark, sf001):
    guesses = post_language_guess(spark, sf001)
    cached = guesses._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation [")[1].split("]")[0]
    assert "text" in cached and "features" not in cached
    assert guesses.where(F.col("guessed_lang").isNull()).count() == 0
