"""Benchmark passages in training texts, found with an FM-index of each shard of texts.

A phrase is a run of ten words of a benchmark item; a shorter item is one
phrase.  The texts are indexed shard by shard where they lie, and all phrases
are searched in each index.  The words that phrases cover are merged into spans,
which can be cut out of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.fm_index import FmIndex
from tagtally.llm.texts import WORD_BYTES, documents, words
from tagtally.sources.tables import table_path

PHRASE_WORDS = 10
#: Bytes of text under one index; a longer text has an index of its own.
SHARD_BYTES = 4 << 20
#: Benchmark words that are sent to the tasks in one block.
BLOCK_WORDS = 2_000_000

FOUND = "n_words long, n_hit long, items array<string>, cuts array<struct<start:int,end:int>>"


class Phrases:
    """Collects the phrases of benchmark items, and hands them over in blocks of plain data."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[tuple[int, ...], set[str]] = {}
        self.size = 0

    def add(self, item: str, text: bytes | None) -> None:
        found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
        self.size += len(found)
        for start in range(max(len(found) - PHRASE_WORDS, 0) + 1 if found else 0):
            self.items.setdefault(tuple(found[start:start + PHRASE_WORDS]), set()).add(item)

    def block(self) -> tuple[dict[bytes, int], list[tuple[np.ndarray, list[set[str]]]]]:
        """Word numbers from 1; and for each phrase length the phrases, with the items they are from."""
        by_length = []
        for length in sorted({len(p) for p in self.items}):
            chosen = [p for p in self.items if len(p) == length]
            by_length.append((np.array(chosen, np.int64), [self.items[p] for p in chosen]))
        return self.numbers, by_length


def phrase_blocks(items: DataFrame) -> list:
    """Broadcast blocks of phrases from ``item_id`` and ``text``; the driver holds one block at a time."""
    context = items.sparkSession.sparkContext
    blocks, phrases = [], Phrases()
    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        phrases.add(item, text)
        if phrases.size >= BLOCK_WORDS:
            blocks.append(context.broadcast(phrases.block()))
            phrases = Phrases()
    return [*blocks, context.broadcast(phrases.block())] if phrases.size else blocks


def _shards(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > SHARD_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text or b"")
    if start < len(texts):
        yield start, len(texts)


def _cuts(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges of the runs of hit words."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2])]


def search_shard(texts: list[bytes | None], blocks: list[tuple]) -> list[tuple]:
    """For each text: words, words inside a phrase, names of the items found, byte ranges to cut."""
    found = [words(t) for t in texts]
    starts = np.r_[0, np.cumsum([len(f) + 1 for f in found])]
    covered = np.zeros(starts[-1] + 1, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    for numbers, by_length in blocks:
        symbols = np.zeros(starts[-1], np.int64)
        for f, start in zip(found, starts):
            symbols[start:start + len(f)] = np.fromiter(map(numbers.get, f, repeat(0)), np.int64, len(f))
        index = FmIndex(symbols)
        for phrases, names in by_length:
            number, position = index.find(phrases)
            np.add.at(covered, position, 1)
            np.add.at(covered, position + phrases.shape[1], -1)
            holder = np.searchsorted(starts, position, "right") - 1
            for phrase, text in np.unique(np.stack([number, holder], 1), axis=0):
                items[text] |= names[phrase]
    inside = np.cumsum(covered) > 0
    out = []
    for text, f, start, named in zip(texts, found, starts, items):
        hit = inside[start:start + len(f)]
        out.append((len(f), int(hit.sum()), sorted(named), _cuts(text, hit) if named else []))
    return out


def passages(text: Column, items: DataFrame) -> Column:
    """What benchmark ``items`` (``item_id``, ``text``) share with a text, as a struct.

    ``n_words`` and ``n_hit`` count the text's words and those inside a phrase,
    ``items`` names the items found, as text in order, and ``cuts`` has the
    byte ranges of the merged spans.  Null and empty texts have no words.  Items
    without an id or without words are left out, items that repeat count once.
    """
    blocks = phrase_blocks(items)

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            rows = [row for a, b in _shards(texts) for row in search_shard(texts[a:b], [x.value for x in blocks])]
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "cuts"])
    # Marked so that a filter on the result doesn't make Spark search twice.
    return search.asNondeterministic()(text.cast("binary"))


def without_passages(text: Column, found: Column) -> Column:
    """The text without the spans in ``found.cuts``; a line break marks each cut."""
    raw = text.cast("binary")
    ends = F.concat(F.array(F.lit(0)), F.transform(found["cuts"], lambda c: c["end"]))
    starts = F.concat(F.transform(found["cuts"], lambda c: c["start"]), F.array(F.octet_length(text)))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")),
                       lambda p: F.substring(raw, p["a"] + 1, p["b"] - p["a"]).cast("string"))
    return F.when(F.size(found["cuts"]) > 0, F.array_join(kept, "\n")).otherwise(text)


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    docs = documents(spark, tables_dir)
    found = docs.select("doc_id", passages(F.col("text"), benchmark(spark, tables_dir)).alias("found"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))
