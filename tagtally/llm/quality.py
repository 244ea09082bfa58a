"""Document quality by Bradley-Terry ranking.

A document's score is a weighted sum of surface features.  The weights are
learned from preference pairs, one good and one bad document each: the chance
that the good one wins is the logistic function of the score difference.
All labelled documents take part: they are dealt into groups, each group learns
from its own pairs, and the groups' weights are averaged.
Texts are then accepted or rejected at a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.texts import documents, id_remainder, labels

#: Labelled documents that learn together, about.
ROWS_A_GROUP = 20_000
#: Documents of the rarer class that each group needs, about; if there are too few, groups share them.
RARER_A_GROUP = 100
#: Pairs that each bad document takes part in, at least.
PAIRS_PER_BAD = 8
#: Texts that score this or more are accepted.
ACCEPTED = 0.3

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
MARKS = b"#$%&*+<=>@\\^_`{}~"


def features(text: bytes | None) -> np.ndarray:
    """Surface features of UTF-8 text: mostly shares, on a scale that tells small ones apart."""
    text = text or b""
    size = max(len(text), 1)
    tokens = text.split()
    count = max(len(tokens), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper = size - len(text.translate(None, UPPER))
    lower = size - len(text.translate(None, LOWER))
    shares = [
        upper / max(upper + lower, 1),
        text.count(b"!") / count,
        (len(text) - len(text.translate(None, MARKS))) / count,
        text.count(b"|") / count,
        (len(text) - len(text.translate(None, b"0123456789"))) / size,
        sum(map(bytes.__eq__, tokens, tokens[1:])) / count,
        1 - len(set(tokens)) / count,
        1 - len(set(lines)) / max(len(lines), 1),
        1 - len(tokens) / size * 5,
    ]
    return np.append(np.log1p(50 * np.clip(shares, 0, 4)), [np.log1p(len(tokens)), 1.0 * (not tokens)])


@dataclass(frozen=True)
class QualityModel:
    """Weights on scaled features, and the score at which a text is just accepted."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def rank(self, found: np.ndarray) -> np.ndarray:
        return (found - self.centre) / self.scale @ self.weights

    def scores(self, text: Column) -> Column:
        """0 to 1 for each text, higher for better; ``ACCEPTED`` stands for the threshold."""
        offset = np.log(ACCEPTED / (1 - ACCEPTED))

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype="float64")
            margin = self.rank(np.stack([features(t) for t in texts])) - self.threshold
            return pd.Series(1 / (1 + np.exp(-np.clip(margin + offset, -30, 30))))
        return score(text.cast("binary"))


def measured(text: Column) -> Column:
    """The features of each text (UTF-8 bytes)."""
    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).tolist(), na_action=None)
    return measure(text)


def pair_weights(good: np.ndarray, bad: np.ndarray, seed: int) -> tuple[np.ndarray, int]:
    """Weights learned from pairs in which every row takes part, and the number of pairs."""
    draw = np.random.default_rng(seed)
    pairs = max(len(bad) * PAIRS_PER_BAD, len(good))
    difference = np.resize(draw.permutation(good), (pairs, good.shape[1])) - bad[np.arange(pairs) * len(bad) // pairs]
    weights = np.zeros(good.shape[1])
    for _ in range(30):  # Newton steps on the logistic loss with a small ridge
        wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - wins) / pairs - 1e-3 * weights
        curve = (difference * (wins * (1 - wins))[:, None]).T @ difference / pairs + 1e-3 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights, pairs


def accepted_from(bins: pd.DataFrame, bad: int) -> float:
    """The score that parts off ``bad`` rows, moved by up to a hundredth of them into the widest gap.

    ``bins`` has the ``rows``, ``least`` and ``most`` of narrow ranges of scores, in order.
    """
    below = bins["rows"].cumsum().to_numpy()
    least, most = bins["least"].to_numpy(), bins["most"].to_numpy()
    spare = bad // 100
    cuts = np.flatnonzero((below[:-1] >= bad - spare) & (below[:-1] <= bad + spare))
    if not len(cuts):  # so many rows score alike that no gap is near
        return float(least[np.searchsorted(below, bad, side="right")])
    cut = cuts[np.argmax(least[cuts + 1] - most[cuts])]
    return float((most[cut] + least[cut + 1]) / 2)


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from all rows of ``text`` (bytes) and ``label`` (1 good, 0 bad); other columns tell equal texts apart."""
    key = F.xxhash64(*[c for c in labelled.columns if c != "label"])
    return fit_features(labelled.select(key.alias("key"), measured(F.col("text")).alias("found"), "label"), seed)


def fit_features(rows: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from all rows of ``key``, ``found`` (features) and ``label``; the key deals them into groups.

    The driver sees sums, weights and counts of scores only.  Without both good
    and bad rows every text is accepted.
    """
    size = len(features(b""))
    rows = rows.where(F.col("label").isin(0, 1)).persist()
    try:
        found = [F.col("found")[i] for i in range(size)]
        sums = rows.agg(F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1)),
                        *[F.avg(f) for f in found], *[F.stddev_pop(f) for f in found]).first()
        good, bad = sums[:2]
        if not good or not bad:
            return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), -1.0)
        centre, scale = np.array(sums[2:2 + size]), np.array(sums[2 + size:]) + 1e-3
        groups = -(-(good + bad) // ROWS_A_GROUP)
        copies = min(groups, -(-groups * RARER_A_GROUP // min(good, bad)))

        def learn(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("key")
            sides = [np.array(group["found"][group["label"] == k].tolist()).reshape(-1, size) / scale for k in (1, 0)]
            if not all(map(len, sides)):
                return pd.DataFrame({"weights": [], "pairs": []})
            weights, pairs = pair_weights(*sides, seed)
            return pd.DataFrame({"weights": [weights.tolist()], "pairs": [pairs]})

        shares = F.when(F.col("label") == int(good < bad), copies).otherwise(1)
        dealt = rows.select("*", F.explode(F.sequence(F.lit(1), shares)).alias("copy"))
        learned = (dealt.groupBy(F.pmod(F.pmod("key", F.lit(groups)) + F.col("copy"), F.lit(groups)).alias("group"))
                   .applyInPandas(learn, "weights array<double>, pairs long").toPandas().sort_values("pairs"))
        weights = np.average(np.array(learned["weights"].tolist()), axis=0, weights=learned["pairs"])
        score = sum((f - float(c)) * float(w) for f, c, w in zip(found, centre, weights / scale))
        bins = (rows.select(score.alias("score")).groupBy(F.floor(F.col("score") * 1000).alias("bin"))
                .agg(F.count("*").alias("rows"), F.min("score").alias("least"), F.max("score").alias("most"))
                .orderBy("bin").toPandas())
        return QualityModel(centre, scale, weights, accepted_from(bins, bad))
    finally:
        rows.unpersist()


def learn_quality(docs: DataFrame, marks: DataFrame) -> QualityModel:
    """The production model: learned from all of ``marks.quality``, one fifth of the ids held out.

    Features are taken before the join, so that it moves no texts.
    """
    known = (marks.where(id_remainder(F.col("doc_id"), 5) != 0)
             .select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label")))
    found = docs.select(F.col("doc_id").alias("id"), measured(F.col("text").cast("binary")).alias("found"))
    return fit_features(found.join(known, "id").select(F.xxhash64("id").alias("key"), "found", "label"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fifth of the ids is held out of the learning."""
    docs = documents(spark, tables_dir)
    model = learn_quality(docs, labels(spark, tables_dir))
    return (docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                        model.scores(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
