"""Language of posts: naive Bayes over hashed character n-grams.

Texts are lower-cased and get a space at each end, so n-grams see word edges.
Tasks cut and hash many texts at once; the model is one weight for each
language and feature, made from sums that Spark adds up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

NGRAM_SIZES = (1, 2, 3)
#: Features are kept as 16-bit numbers.
NUM_FEATURES = 1 << 16
SMOOTHING = 1.0

_SEED = 42
_LAST_BYTES = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)
_WIDE = re.compile("[\U00010000-\U0010ffff]")


def _scrambled(k: np.ndarray) -> np.ndarray:
    k = k * np.uint32(0xCC9E2D51)
    return (k << 15 | k >> 17) * np.uint32(0x1B873593)


def murmur3(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """32-bit MurmurHash3 of many short pieces of ``data`` (bytes), the hash that Spark's HashingTF uses."""
    padded = np.r_[data, np.zeros(4, np.uint8)].astype(np.uint32)
    words = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    found = np.full(len(starts), _SEED, np.uint32)
    done = 0
    while len(more := np.flatnonzero(lengths >= done + 4)):
        h = found[more] ^ _scrambled(words[starts[more] + done])
        found[more] = (h << 13 | h >> 19) * np.uint32(5) + np.uint32(0xE6546B64)
        done += 4
    rest = lengths & 3
    found ^= _scrambled(words[starts + lengths - rest] & _LAST_BYTES[rest])
    found ^= lengths.astype(np.uint32)
    found ^= found >> 16
    found *= np.uint32(0x85EBCA6B)
    found ^= found >> 13
    found *= np.uint32(0xC2B2AE35)
    return found ^ found >> 16


def _cut(texts: list[str]) -> list[bytes]:
    """The features of each text's n-grams, in the order of their first characters."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    chars = np.array([len(t) for t in texts], np.int64)
    left = np.repeat(np.cumsum(chars), chars) - np.arange(len(starts))
    edges = np.r_[starts, np.full(max(NGRAM_SIZES), len(data))]
    features = np.empty((len(starts), len(NGRAM_SIZES)), np.uint16)
    for i, size in enumerate(NGRAM_SIZES):
        features[:, i] = murmur3(data, starts, edges[size:size + len(starts)] - starts) & (NUM_FEATURES - 1)
    within = left[:, None] >= np.array(NGRAM_SIZES)
    ends = 2 * np.r_[0, np.cumsum(within.sum(1))][np.r_[0, np.cumsum(chars)]]
    found = features[within].tobytes()
    return [found[a:b] for a, b in zip(ends[:-1], ends[1:])]


def ngram_features(texts: list[str]) -> list[bytes]:
    """The hashed n-grams of each text, as 16-bit numbers.

    A character beyond U+FFFF, such as most emoji, has two halves in the JVM.  As
    in Spark's regular expressions, n-grams start at both, the second read as "?".
    """
    halves = [(i, "?" + text[m.end():m.end() + max(NGRAM_SIZES) - 1])
              for i, text in enumerate(texts) if not text.isascii() for m in _WIDE.finditer(text)]
    found = _cut(texts + [half for _, half in halves])
    for (i, half), features in zip(halves, found[len(texts):]):
        found[i] += features[:2 * len(half)]
    return found[:len(texts)]


def featurize(posts: DataFrame) -> DataFrame:
    """Adds ``features``: the hashed character n-grams of the text."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(ngram_features(texts.tolist()), dtype=object)

    return posts.withColumn("features", features(F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" "))))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses of each feature by language; one feature more counts the posts."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, features in batch.groupby("lang")["features"]:
            total = counts.setdefault(lang, np.zeros(NUM_FEATURES + 1, np.int64))
            total[:-1] += np.bincount(np.frombuffer(b"".join(features), np.uint16), minlength=NUM_FEATURES)
            total[-1] += len(features)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "feature": used, "times": total[used]})


def train_language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, the commonest first, and the log-probability of each feature in each; the last column is the language's own."""
    sums = (labelled.select("lang", "features").mapInPandas(_counted, "lang string, feature long, times long")
            .groupBy("lang", "feature").agg(F.sum("times").alias("times")).toPandas())
    posts = sums[sums["feature"] == NUM_FEATURES].sort_values(["times", "lang"], ascending=[False, True])
    languages = posts["lang"].tolist()
    counts = np.full((len(languages), NUM_FEATURES + 1), SMOOTHING)
    counts[pd.Index(languages).get_indexer(sums["lang"]), sums["feature"]] += sums["times"]
    totals = np.c_[np.repeat(counts[:, :-1].sum(1, keepdims=True), NUM_FEATURES, 1), np.full(len(counts), counts[:, -1].sum())]
    return languages, np.log(counts / totals)


def guess_languages(languages: list[str], weights: np.ndarray, posts: DataFrame) -> DataFrame:
    """Adds guessed_lang and confidence (the likeliest language's probability)."""
    sent = posts.sparkSession.sparkContext.broadcast((np.array(languages, object), weights))

    @F.pandas_udf("lang string, confidence double")
    def guess(features: pd.Series) -> pd.DataFrame:
        names, weights = sent.value
        used = np.frombuffer(b"".join(features), np.uint16)
        starts = np.cumsum([0, *map(len, features)])[:-1] // 2
        scores = np.stack([np.add.reduceat(own[used], starts) + own[-1] for own in weights])
        return pd.DataFrame({"lang": names[scores.argmax(0)], "confidence": 1 / np.exp(scores - scores.max(0)).sum(0)})

    return (posts.withColumn("_guess", guess("features"))
            .withColumns({"guessed_lang": F.col("_guess.lang"), "confidence": F.col("_guess.confidence")}).drop("_guess"))
