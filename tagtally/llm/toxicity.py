"""Toxicity by two Kneser-Ney word models, one per class.

A word's weight in a class is its continuation count there: the number of
different words it follows.  An absolute discount of one sets aside the words
seen in a single context, and the mass set aside is spread by a backoff
distribution that both classes share, so a rare expression scores alike in
both.  A text is judged by its toxic minus its ordinary log-likelihood,
divided by its number of words.

Ratios near zero tell which languages and topics a class happens to hold, not
its tone.  The model therefore counts a word only if its ratio comes close to
the largest ratio that the shared backoff allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.texts import documents, id_remainder, labelled_sample, labels, words

#: Labelled documents of each class that the models learn from, at most.
TRAINING_ROWS_PER_CLASS = 6000
#: Share of the largest possible log ratio from which a word counts.
RATIO_SHARE = 0.75
#: One in so many training documents sets the threshold instead of the counts.
CALIBRATION_FOLDS = 4
#: Threshold on the mean log ratio where the calibration documents hold one class only.
DEFAULT_THRESHOLD = 0.03


def lowered_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text in lower case, accented capitals included."""
    return words(text.decode("utf-8", "replace").lower().encode()) if text else []


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratio of each telling word, and the mean ratio at which the score is one half."""

    ratios: dict[bytes, float]
    threshold: float

    def mean_ratio(self, text: bytes | None) -> float:
        found = lowered_words(text)
        if not found:
            return 0.0
        ratios = self.ratios
        return sum(ratios[w] for w in found if w in ratios) / len(found)

    def scores(self, text: Column) -> Column:
        """0 to 1 for each text, higher for likelier toxic; null and empty texts score lowest."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            means = np.fromiter(map(self.mean_ratio, texts), np.float64, len(texts))
            return pd.Series(1 / (1 + np.exp(-4 * np.minimum(means / self.threshold - 1, 20))))
        return score(text.cast("binary"))


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each different pair of neighbouring words of a text, once per text."""
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            found = lowered_words(text)
            pairs = set(zip([b"", *found], found))
            yield pd.DataFrame({"previous": [p for p, _ in pairs], "word": [w for _, w in pairs], "label": label})


def _threshold(means: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors; among equal cuts, the middle of the widest gap."""
    if toxic.all() or not toxic.any():
        return DEFAULT_THRESHOLD
    order = np.argsort(means)
    means, toxic = means[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + np.cumsum(~toxic[::-1])[::-1][1:]
    gaps = np.diff(means)
    errors = np.where(gaps > 0, errors, len(means) + 1)
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(gaps[best])]
    return max((means[at] + means[at + 1]) / 2, 1e-3)


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Learn from rows of ``text`` (bytes) and ``label`` (1 toxic, 0 ordinary), a bounded sample.

    Spark counts the contexts; only words whose ratio counts reach the driver.
    With no toxic or no ordinary rows no word tells anything, and every text
    scores alike, below one half.
    """
    fold = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS))
    pairs = sample.where(fold != 0).select("text", "label").mapInPandas(
        _contexts, "previous binary, word binary, label int").distinct()
    counts = pairs.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    counts = counts.persist()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                       F.sum((F.col("toxic") > 0).cast("int")).alias("toxic_words"),
                       F.sum((F.col("ordinary") > 0).cast("int")).alias("ordinary_words"),
                       F.count("*").alias("words")).first()
    ratios = {}
    if total["toxic"] and total["ordinary"]:
        every = total["toxic"] + total["ordinary"]
        shared = (F.col("toxic") + F.col("ordinary") + 1) / (every + total["words"] + 1)

        def likelihood(kind: str) -> Column:
            kept = F.greatest(F.col(kind) - 1, F.lit(0)) / total[kind]
            return kept + total[f"{kind}_words"] / total[kind] * shared

        largest = np.log((1 + total["toxic_words"] / every) * every / total["toxic"]
                         / (total["ordinary_words"] / total["ordinary"]))
        telling = (counts.where(F.col("toxic") > 1)
                   .select("word", F.log(likelihood("toxic") / likelihood("ordinary")).alias("ratio"))
                   .where(F.col("ratio") > RATIO_SHARE * largest))
        ratios = {bytes(r["word"]): r["ratio"] for r in telling.toLocalIterator()}
    counts.unpersist()
    model = ToxicityModel(ratios, DEFAULT_THRESHOLD)

    @F.pandas_udf("double")
    def mean_ratio(texts: pd.Series) -> pd.Series:
        return texts.map(model.mean_ratio, na_action=None).astype("float64")

    held = sample.where(fold == 0).select(mean_ratio("text").alias("mean"), "label").toPandas()
    return ToxicityModel(ratios, _threshold(held["mean"].to_numpy(), held["label"].to_numpy() == 1))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fifth of the ids is held out of the learning."""
    docs = documents(spark, tables_dir)
    known = labels(spark, tables_dir).where(id_remainder(F.col("doc_id"), 5) != 0)
    model = fit_toxicity(labelled_sample(docs, known, "toxic", TRAINING_ROWS_PER_CLASS))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                        model.scores(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
