"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into windows of ``WINDOW`` bytes, all of which are read forwards
and backwards.  Both states at a byte together label it with a probability per
language; a document's probabilities are the means over all its bytes.  The
network is trained by backpropagation through time on a bounded sample of
windows, on one machine; Spark reads and labels the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagtally.llm.texts import documents, id_remainder

#: Documents of each language that the network learns from, and windows of each, at most.
TRAINING_ROWS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 12
WINDOW = 64
HIDDEN = 12
#: Batches that the network is trained on, and their windows.
STEPS = 400
BATCH = 192
#: Windows that are read at once when labelling.
WINDOWS_AT_ONCE = 2048
#: The answer for texts without any letter.
UNDETERMINED = "und"


def windows(text: bytes) -> np.ndarray:
    """UTF-8 text as rows of ``WINDOW`` bytes, the last filled up with NUL, which counts as nothing."""
    rows = -(-len(text) // WINDOW)
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def _gate(x: np.ndarray) -> np.ndarray:
    """Logistic function of 2x, in place; the hyperbolic tangent is its fastest form here."""
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class ByteReader:
    """Two gated recurrent layers, one per direction (first axis), and the labelling layer.

    ``embed`` holds what each byte gives to the update gate, the reset gate and
    the candidate state, ``recur`` what the last state gives to the same.
    Windows lie along the last axis of all states.
    """

    embed: np.ndarray
    recur: np.ndarray
    label: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: int, draw: np.random.Generator) -> ByteReader:
        def normal(*shape: int, spread: float) -> np.ndarray:
            return draw.normal(0, spread, shape).astype(np.float32)
        return cls(normal(2, 3 * HIDDEN, 256, spread=0.3), normal(2, 3 * HIDDEN, HIDDEN, spread=HIDDEN ** -0.5),
                   normal(2, languages, HIDDEN, spread=0.1), np.zeros((languages, 1), np.float32))

    def read(self, text: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Probabilities by place, language and window; ``trace`` takes all states."""
        count, places = text.shape
        forwards = np.ascontiguousarray(text.T).astype(np.intp)
        state = np.zeros((2, HIDDEN, count), self.embed.dtype)
        given = np.empty((2, 3 * HIDDEN, count), self.embed.dtype)
        scores = np.zeros((places, len(self.bias), count), self.embed.dtype) + self.bias
        for place in range(places):
            for way, at in enumerate((place, places - 1 - place)):
                np.take(self.embed[way], forwards[at], axis=1, out=given[way], mode="clip")
            recalled = self.recur @ state
            gates = _gate(given[:, :2 * HIDDEN] + recalled[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = reset * recalled[:, 2 * HIDDEN:]
            candidate += given[:, 2 * HIDDEN:]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((state, recalled[:, 2 * HIDDEN:], keep, reset, candidate))
            state = state - candidate
            state *= keep
            state += candidate
            labels = self.label @ state
            scores[place] += labels[0]
            scores[places - 1 - place] += labels[1]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def slopes(self, text: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean loss over all bytes, for each array of the network."""
        trace: list = []
        error = self.read(text, trace)
        said = text.T != 0
        error[:, language, np.arange(len(text))] -= 1
        error *= (said / max(said.sum(), 1)).astype(error.dtype)[:, None]
        places = len(error)
        d_recur, d_label = np.zeros_like(self.recur), np.zeros_like(self.label)
        d_state = np.zeros((2, HIDDEN, len(text)), error.dtype)
        d_given = np.empty((places, 2, len(text), 3 * HIDDEN), error.dtype)
        for place in reversed(range(places)):
            before, recalled, keep, reset, candidate = trace[place]
            here = np.stack([error[place], error[places - 1 - place]])
            d_label += here @ (candidate + keep * (before - candidate)).transpose(0, 2, 1)
            d_state += self.label.transpose(0, 2, 1) @ here
            d_candidate = d_state * (1 - keep) * (1 - candidate ** 2)
            d_keep = d_state * (before - candidate) * 2 * keep * (1 - keep)
            d_reset = d_candidate * recalled * 2 * reset * (1 - reset)
            d_given[place] = np.concatenate([d_keep, d_reset, d_candidate], 1).transpose(0, 2, 1)
            d_recalled = np.concatenate([d_keep, d_reset, d_candidate * reset], 1)
            d_recur += d_recalled @ before.transpose(0, 2, 1)
            d_state = d_state * keep + self.recur.transpose(0, 2, 1) @ d_recalled
        seen = np.stack([text.T, text.T[::-1]], 1).astype(np.intp)
        seen[:, 1] += 256
        order = np.argsort(seen, axis=None, kind="stable")
        found, first = np.unique(seen.ravel()[order], return_index=True)
        d_embed = np.zeros((512, 3 * HIDDEN), error.dtype)
        d_embed[found] = np.add.reduceat(d_given.reshape(-1, 3 * HIDDEN)[order], first)
        return [d_embed.reshape(2, 256, -1).transpose(0, 2, 1), d_recur, d_label, error.sum((0, 2))[:, None]]


def train(text: np.ndarray, language: np.ndarray, languages: int, seed: int = 5) -> ByteReader:
    """Fit the network to windows and their language numbers, with Adam steps that shrink to nothing."""
    draw = np.random.default_rng(seed)
    reader = ByteReader.start(languages, draw)
    weights = [reader.embed, reader.recur, reader.label, reader.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        rows = draw.integers(0, len(text), BATCH)
        rate = 0.015 * (1 - (step - 1) / STEPS)
        for weight, m, s, slope in zip(weights, mean, square, reader.slopes(text[rows], language[rows])):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return reader


@dataclass(frozen=True)
class LanguageModel:
    """The trained network and the languages it tells apart, in the order of its answers."""

    reader: ByteReader | None
    languages: list[str]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all bytes of each text; zeros for an empty one."""
        cut = [windows(t) for t in texts]
        found = np.zeros((len(texts), len(self.languages)))
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in cut])
        if not len(owner):
            return found
        every, said = np.concatenate(cut), np.zeros(len(texts))
        for at in range(0, len(every), WINDOWS_AT_ONCE):
            part, whose = every[at: at + WINDOWS_AT_ONCE], owner[at: at + WINDOWS_AT_ONCE]
            counts = (part != 0).T
            np.add.at(found, whose, (self.reader.read(part) * counts[:, None]).sum(0).T)
            np.add.at(said, whose, counts.sum(0))
        return found / np.maximum(said, 1)[:, None]

    def predictions(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score``, the probability of that language, from 0 to 1.

        Null texts and texts without any letter are ``UNDETERMINED`` with a
        score of 0, as is every text if no language could be learned.
        """
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return nothing

        @F.pandas_udf("lang string, score double")
        def predict(texts: pd.Series) -> pd.DataFrame:
            known = self.probabilities([t or b"" for t in texts])
            return pd.DataFrame({"lang": np.array(self.languages, object)[known.argmax(1)],
                                 "score": np.clip(known.max(1), 0, 1)})
        lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        found = predict.asNondeterministic()(F.when(lettered, text).cast("binary"))
        return F.when(lettered, found).otherwise(nothing)


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of up to ``TRAINING_ROWS_PER_LANGUAGE`` documents of each language.

    A hash of ``doc_id`` chooses them, and their windows are spread over the
    whole text.  Rows without text or language are left out.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= TRAINING_ROWS_PER_LANGUAGE).select("doc_id", "lang").distinct())

    @F.pandas_udf("binary")
    def drawn(texts: pd.Series) -> pd.Series:
        def spread(text: bytes) -> bytes:
            cut = windows(text)
            return cut[np.unique(np.linspace(0, max(len(cut) - 1, 0), WINDOWS_PER_TEXT).astype(int))].tobytes() if len(cut) else b""
        return texts.map(spread)

    rows = (docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", drawn("text").alias("text"))
            .orderBy("doc_id", "lang", "text").toPandas())
    languages = sorted(rows["lang"].unique())
    texts = [windows(t) for t in rows["text"]]
    if not sum(map(len, texts)):
        return LanguageModel(None, [])
    numbers = np.repeat(np.searchsorted(languages, rows["lang"]), [len(t) for t in texts])
    return LanguageModel(train(np.concatenate(texts), numbers, len(languages)), languages)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one third of the ids is held out of the learning."""
    docs = documents(spark, tables_dir)
    fold = id_remainder(F.col("doc_id"), 3)
    model = learn_languages(docs.where(fold != 1))
    return (docs.select("doc_id", (fold == 1).alias("held_out"), model.predictions(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
