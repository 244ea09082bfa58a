"""Log-probabilities of texts: a self-attention model on subwords beside a word-count baseline.

Both learn from the corpus itself, and both look at words between white space,
A-Z lower-cased, and one end for each text.  Word counts cover all training
texts.  The commonest words' counts go to every task; the counts of all others
are joined to the texts that use them.

The model spells a text subword by subword, each predicted by attention to the
subwords before it.  Every subword of the vocabulary is told apart, and the pair
counts that the model starts from cover all training texts; like word counts, the
commonest go to every task and all others are joined.  The attention is first
started on a few texts, then trained by all tasks at once on every training text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import attention
from tagtally.llm.texts import documents, id_remainder
from tagtally.sources.workspace import shared_root

#: Texts that the attention starts on, at most.
FIRST_TEXTS = 2000
#: Common words whose counts are sent to every task, at most.
COMMON_WORDS = 200_000
#: Common pairs of subwords whose counts are sent to every task, at most.
COMMON_PAIRS = 1_000_000
#: Texts that a task scores together.
TEXTS_AT_ONCE = 100
#: Texts whose distinct words are cut together; more would take more memory.
TEXTS_CUT_TOGETHER = 1000
#: The end of a text, as a word; it holds white space, so no word equals it.
END_WORD = b" "

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD, PAIR = 0, 1


class Subwords:
    """Cuts words into subword ids, each word read with a space before it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def cut(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word starts; every word has at least one."""
        if not len(words):
            return np.zeros(0, np.uint16), np.zeros(0, np.int64)
        ids = np.array(self.encoding.encode_ordinary(" " + b" ".join(words).decode("utf-8", "replace")), np.uint16)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) < len(words):
            # Unicode white space at the edge of a word was joined with the space between two words.
            alone = [self.encoding.encode_ordinary(" " + word.decode("utf-8", "replace")) for word in words]
            return np.concatenate(alone).astype(np.uint16), np.cumsum([0, *map(len, alone[:-1])])
        return ids, starts


class SpelledTexts:
    """Texts as places in the list of their distinct ``words``, each of which is cut into subwords once."""

    def __init__(self, texts: Sequence[bytes | None], subwords: Subwords):
        lowered = pc.ascii_lower(pc.fill_null(pa.array(texts, pa.binary()), b"").view(pa.string()))
        parts = pc.ascii_split_whitespace(lowered)
        found = parts.flatten().dictionary_encode()
        # White space at either end of a text leaves an empty word there.
        lengths = pc.binary_length(found.dictionary).to_numpy()
        places = found.indices.to_numpy()
        real = lengths[places] > 0
        self.words = found.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)[lengths > 0]
        self.places = (np.cumsum(lengths > 0) - 1)[places[real]].astype(np.int32)
        self.ends = np.r_[0, np.cumsum(real)][parts.offsets.to_numpy()]
        self.cut, self.starts = subwords.cut(self.words)
        self.sizes = np.diff(self.starts, append=len(self.cut))

    def ids(self, first: int = 0, last: int | None = None) -> list[np.ndarray]:
        """The subword ids of each text, or of those from ``first`` up to ``last``."""
        found = []
        last = len(self.ends) - 1 if last is None else min(last, len(self.ends) - 1)
        for start in range(first, last, TEXTS_AT_ONCE):
            ends = self.ends[start:min(start + TEXTS_AT_ONCE, last) + 1]
            places = self.places[ends[0]:ends[-1]]
            sizes = self.sizes[places]
            before = np.r_[0, np.cumsum(sizes)]
            ids = self.cut[np.repeat(self.starts[places] - before[:-1], sizes) + np.arange(before[-1])]
            found += np.split(ids, before[ends[1:-1] - ends[0]])
        return found


def spelled(texts: pd.Series, subwords: Subwords) -> Iterator[SpelledTexts]:
    """The texts in order, some at a time."""
    for start in range(0, len(texts), TEXTS_CUT_TOGETHER):
        yield SpelledTexts(texts.iloc[start:start + TEXTS_CUT_TOGETHER], subwords)


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The subword vocabulary from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def corpus_counts(texts: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``kind, key, count`` over all rows of ``text`` (bytes): words by hash, and pairs of subwords."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords(ranks)
        for batch in batches:
            ids, hashes, found = [], [_hashes([END_WORD])], [np.array([len(batch)])]
            for texts in spelled(batch["text"], subwords):
                ids += texts.ids()
                hashes.append(_hashes(texts.words))
                found.append(np.bincount(texts.places, minlength=len(texts.words)))
            pairs, times = np.unique(attention.pairs_of(ids, len(ranks)), return_counts=True)
            words, place = np.unique(np.concatenate(hashes), return_inverse=True)
            word_times = np.bincount(place, np.concatenate(found)).astype(np.int64)
            for kind, keys, counts in ((WORD, words, word_times), (PAIR, pairs.astype(np.int64), times)):
                yield pd.DataFrame({"kind": np.int32(kind), "key": keys, "count": counts})

    return texts.select("text").mapInPandas(count, "kind int, key long, count long").groupBy("kind", "key").agg(
        F.sum("count").alias("count"))


def _by_symbol(spark: SparkSession, name: str, column: str, values: np.ndarray) -> DataFrame:
    """A small table with a value for each symbol, to be joined by ``name``."""
    return F.broadcast(spark.createDataFrame(pd.DataFrame({name: np.arange(len(values)), column: values})))


def _group_counts(pairs: DataFrame, symbol: str, other: str, groups: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """How often each ``symbol`` of the pairs meets each group of the ``other`` one."""
    found = (pairs.join(_by_symbol(pairs.sparkSession, other, "group", groups), other).groupBy(symbol, "group")
             .agg(F.sum("count").alias("count")).toPandas())
    counts = np.zeros(shape)
    counts[found[symbol].to_numpy(np.int64), found["group"].to_numpy(np.int64)] = found["count"]
    return counts


def untrained(pairs: DataFrame, subwords: int) -> tuple[attention.AttentionModel, np.ndarray]:
    """A model that knows the counts of ``before, after, count``, and the pairs expected of each symbol."""
    own = pairs.groupBy("after").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(subwords + 1)
    counts[own["after"].to_numpy(np.int64)] = own["count"]
    expected = attention.expected_pairs(counts)
    # A text starts as often as one ends.
    groups = attention.companions(np.r_[counts, counts[-1]])
    classes = attention.symbol_classes(_group_counts(pairs, "after", "before", groups, (subwords + 1, attention.COMPANIONS)))
    followed = _group_counts(pairs, "before", "after", classes, (subwords + 3, attention.CLASSES))
    return attention.new_model(expected, classes, followed), expected


def train_on_all(texts: DataFrame, model: attention.AttentionModel, ranks: dict[bytes, int]) -> attention.AttentionModel:
    """Train the model in every task on the task's rows of ``text``, and average what the tasks learned.

    A symbol's average is weighted by how often each task met it, so what only
    few texts hold counts in full.
    """
    sent = texts.sparkSession.sparkContext.broadcast((ranks, vars(model)))
    values = [f"v{i}" for i in range(attention.WIDTH)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, parts = sent.value
        subwords, model = Subwords(ranks), attention.AttentionModel(**parts)
        seen = np.zeros(len(ranks) + 3)
        for batch in batches:
            ids = [text for texts in spelled(batch["text"], subwords) for text in texts.ids()]
            model = attention.train(model, ids, rate=0.004)
            seen += np.bincount(np.concatenate([*ids, np.zeros(0, np.uint16)]), minlength=len(seen))
            seen[attention.marks(len(ranks))[1]] += len(ids)
        rows = model.rows()
        weights = np.r_[np.repeat(seen, 3), np.full(len(rows) - 3 * len(seen), seen.sum())]
        met = np.flatnonzero(weights)
        yield pd.DataFrame(rows[met].astype(np.float64) * weights[met, None], columns=values).assign(row=met, weight=weights[met])

    learned = (texts.select("text").mapInPandas(learn, ", ".join(f"{v} double" for v in [*values, "weight"]) + ", row long")
               .groupBy("row").agg(*[(F.sum(v) / F.sum("weight")).alias(v) for v in values]).toPandas())
    rows = model.rows()
    rows[learned["row"].to_numpy(np.int64)] = learned[values].to_numpy()
    return model.with_rows(rows)


def _common(counts: DataFrame, most: int) -> DataFrame:
    """The rows above the lowest ``count`` that keeps them within ``most``."""
    sizes = counts.groupBy("count").agg(F.count("*").alias("rows")).toPandas().sort_values("count", ascending=False)
    fitting = sizes["count"][sizes["rows"].cumsum() <= most]
    least = int(fitting.iloc[-1]) if len(fitting) else 2 ** 62
    return counts.where(F.col("count") >= least)


SCORED = "tokens long, known long, base double, score double, rest array<long>, times array<int>, kinds array<int>"


def score_texts(docs: DataFrame, training: Column, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs`` (``doc_id, text``).

    ``training`` tells the rows to learn from.  Scores are log10 probabilities of
    whole texts; a null or empty text has only its end.  Without training rows
    every word is unknown and all subwords count as equally likely.
    """
    shared_root(docs.sparkSession)
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), training.alias("training"))
    learned = texts.where("training")
    counts = corpus_counts(learned, ranks).checkpoint()
    words = counts.where(F.col("kind") == WORD).select(F.col("key").alias("word"), "count")
    total = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    spread = total["tokens"] + total["words"] + 1
    common = _common(words, COMMON_WORDS).orderBy("word").toPandas()

    pairs = counts.where(F.col("kind") == PAIR).select(
        "key", "count", F.shiftright("key", 16).alias("before"), F.col("key").bitwiseAND(0xFFFF).alias("after"))
    model, expected = untrained(pairs, len(ranks))
    gains = pairs.join(_by_symbol(spark, "after", "expected", expected), "after").select(
        "key", "count", F.log1p(F.col("count") / F.col("expected")).alias("gain"))
    common_pairs = _common(gains, COMMON_PAIRS).select("key", "gain").toPandas()
    # Ids are chosen first, so that only the chosen texts leave their tasks.
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = learned.where("text IS NOT NULL").select("doc_id").orderBy(*order).limit(FIRST_TEXTS).distinct()
    first = [r["text"] for r in learned.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
             .orderBy(*order).select("text").toLocalIterator()]
    model = attention.train(model, SpelledTexts(first, Subwords(ranks)).ids(), steps=1500)
    model = train_on_all(learned, model, ranks)
    sent = spark.sparkContext.broadcast((ranks, vars(model), common["word"].to_numpy(), common["count"].to_numpy(),
                                         common_pairs["key"].to_numpy(np.uint32), common_pairs["gain"].to_numpy(np.float32)))

    @F.pandas_udf(SCORED)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ranks, parts, common_words, common_counts, pair_keys, pair_gains = sent.value
        subwords, model = Subwords(ranks), attention.AttentionModel(**parts)
        # One entry more, for words and pairs that are not common.
        base_logs = np.r_[np.log10((common_counts + 1) / spread), -np.log10(spread)]
        pair_place, pair_gains = pd.Index(pair_keys), np.r_[pair_gains, np.float32(0)]
        for batch in batches:
            rows = []
            for texts in spelled(batch, subwords):
                # The end of a text stands after all other words.
                word_hashes = _hashes([*texts.words, END_WORD])
                word_place = np.searchsorted(common_words, word_hashes)
                word_place[np.r_[common_words, 0][word_place] != word_hashes] = len(common_words)
                for start in range(0, len(texts.ends) - 1, TEXTS_AT_ONCE):
                    ids = texts.ids(start, start + TEXTS_AT_ONCE)
                    pairs = attention.pairs_of(ids, len(ranks))
                    at = pair_place.get_indexer(pairs)
                    likely = model.log_probabilities(ids) + pair_gains[at]
                    pair_ends = np.cumsum([len(i) + 1 for i in ids])
                    pair_starts = np.r_[0, pair_ends[:-1]]
                    scores = np.add.reduceat(likely, pair_starts) / np.log(10)
                    ends = texts.ends[start:start + TEXTS_AT_ONCE + 1]
                    found = np.insert(texts.places[ends[0]:ends[-1]], ends[1:] - ends[0], len(texts.words))
                    hashes, place = word_hashes[found], word_place[found]
                    there = place < len(common_words)
                    ends = ends[1:] - ends[0] + np.arange(1, len(ends))
                    for a, b, c, d, likelihood in zip(np.r_[0, ends[:-1]], ends, pair_starts, pair_ends, scores):
                        rest, times = np.unique(hashes[a:b][~there[a:b]], return_counts=True)
                        others, other_times = np.unique(pairs[c:d][at[c:d] < 0], return_counts=True)
                        rows.append((b - a, int(there[a:b].sum()), float(base_logs[place[a:b]].sum()), float(likelihood),
                                     np.r_[rest, others.astype(np.int64)], np.r_[times, other_times].astype(np.int32),
                                     np.repeat(np.int32([WORD, PAIR]), [len(rest), len(others)])))
            yield pd.DataFrame(rows, columns=["tokens", "known", "base", "score", "rest", "times", "kinds"])

    scored = (texts.select("doc_id", score.asNondeterministic()("text").alias("s")).select("doc_id", "s.*")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rest = scored.select("row", F.explode(F.arrays_zip("rest", "times", "kinds")).alias("w")).select(
        "row", "w.times", F.col("w.kinds").alias("kind"), F.col("w.rest").alias("key"))
    known = words.select(F.lit(WORD).alias("kind"), F.col("word").alias("key"), F.log10(F.col("count") + 1).alias("gain")).unionByName(
        gains.select(F.lit(PAIR).alias("kind"), "key", (F.col("gain") / np.log(10)).alias("gain")))

    def more(kind: int, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value).otherwise(0))

    looked_up = rest.join(known, ["kind", "key"]).groupBy("row").agg(
        more(WORD, F.col("times")).alias("more_known"), more(WORD, F.col("times") * F.col("gain")).alias("more_base"),
        more(PAIR, F.col("times") * F.col("gain")).alias("more_score"))
    return (scored.drop("rest", "times", "kinds").join(looked_up, "row", "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one seventh of the ids is held out of the learning."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scores = score_texts(documents(spark, tables_dir), ~held_out, read_ranks())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
