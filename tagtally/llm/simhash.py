"""Near-duplicate texts by SimHash fingerprints and a self-join of their binary trie.

Fingerprints that differ in at most ``k`` of 64 bits agree in at least one of
``k + 1`` blocks of bits.  The trie is therefore built ``k + 1`` times, each
time with another block on top, and only nodes below the same top block are
paired.  From there pairs of nodes go down together: each step adds the bit in
which they part, and a pair that exceeds the budget is dropped with all that
is below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.texts import documents
from tagtally.operators.components import connected_components
from tagtally.sources.workspace import shared_root

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints below one top block that a single task pairs; larger blocks are split by their next bits.
BLOCK_ROWS = 20_000

_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text, signed: a bit is set if it is in over half the shingle hashes.

    Words are runs between white space, A-Z lower-cased; repeated shingles count
    each time.  A text of fewer words is one shingle, one of none gives zero.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    runs = [found[i:] for i in range(min(shingle_words, len(found)))]
    count = len(runs[-1])
    hashes = (xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in zip(*runs))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _HASHES_AT_ONCE):
        some = np.fromiter(hashes, ">u8", min(_HASHES_AT_ONCE, count - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a string column."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.int64, len(texts)))
    return fingerprint(text.cast("binary"))


def trie_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a group whose values differ in at most ``max_bits`` bits.

    ``bits`` (unsigned, 64 bits) ascends within each group, and the rows of a
    group stand together.  A trie node is the range of rows that share a prefix.
    """
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    ends = np.r_[starts[1:], len(group)]
    many = ends - starts > 1
    a0, a1 = starts[many], ends[many]
    b0, b1, spent = a0, a1, np.zeros(len(a0), np.int8)
    left, right = [], []
    for shift in range(63, -1, -1):
        if not len(a0):
            break
        ones = np.r_[0, np.cumsum(bits >> np.uint64(shift) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        apart = a0 != b0
        steps = [(a0, a_mid, b0, b_mid, spent, None), (a_mid, a1, b_mid, b1, spent, None),
                 (a0, a_mid, b_mid, b1, spent + 1, None), (a_mid, a1, b0, b_mid, spent + 1, apart)]
        kept = []
        for x0, x1, y0, y1, cost, only in steps:
            keep = (x1 > x0) & (y1 > y0) & (cost <= max_bits) & ~((x0 == y0) & (x1 - x0 == 1))
            keep = keep if only is None else keep & only
            kept.append([x[keep] for x in (x0, x1, y0, y1, cost)])
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*kept))
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        x, y = a0[single], b0[single]
        near = np.bitwise_count(bits[x] ^ bits[y]) <= max_bits
        left.append(x[near])
        right.append(y[near])
        a0, a1, b0, b1, spent = (x[~single] for x in (a0, a1, b0, b1, spent))
    return (np.concatenate(left), np.concatenate(right)) if left else (a0, b0)


def _joined(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row, the first row that the pairs connect it with."""
    first = np.arange(count)
    while True:
        lowest = np.minimum(first[left], first[right])
        after = first.copy()
        np.minimum.at(after, left, lowest)
        np.minimum.at(after, right, lowest)
        after = after[after]
        if (after == first).all():
            return first
        first = after


def _links(frame: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    keys = frame[["turn", "block", "low", "high"]].to_numpy()
    group = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(1)])
    bits = frame["bits"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    first = _joined(len(frame), *trie_pairs(group, bits, max_bits))
    linked = np.flatnonzero(first != np.arange(len(first)))
    value = frame["fingerprint"].to_numpy()
    return pd.DataFrame({"u": value[linked], "v": value[first[linked]]})


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``u, v`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``distinct`` has a column ``fingerprint`` (long) without nulls or repeats.
    Chains of links are cut to one link for each fingerprint and block, so the
    result grows with the fingerprints, not with their pairs.
    """
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int).tolist()
    turns = F.array(*[F.struct(F.lit(i).alias("turn"), F.lit(end - start).alias("width"),
                               (F.expr(f"shiftleft(fingerprint, {start})")
                                .bitwiseOR(F.expr(f"shiftrightunsigned(fingerprint, {64 - start})") if start else F.lit(0)))
                               .alias("turned"))
                      for i, (start, end) in enumerate(zip(edges, edges[1:]))])
    keyed = (distinct.select("fingerprint", F.explode(turns).alias("t")).select("fingerprint", "t.*")
             .withColumn("block", F.expr("shiftrightunsigned(turned, 64 - width)")))
    large = (keyed.groupBy("turn", "block").agg(F.count("*").alias("rows")).where(F.col("rows") > block_rows)
             .select("turn", "block", F.least(F.ceil(F.log2(F.col("rows") / block_rows)), F.lit(16)).cast("int").alias("depth")))
    # Masks of up to max_bits set bits, by number of bits: the nodes that a node of that depth can pair with.
    masks = [[m for m in range(1 << d) if m.bit_count() <= max_bits] for d in range(17)]
    node = F.expr("shiftrightunsigned(shiftleft(turned, width), 64 - depth)")
    dealt = (keyed.join(large, ["turn", "block"], "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
             .withColumn("node", F.when(F.col("depth") > 0, node).otherwise(0))
             .withColumn("other", F.explode(F.transform(
                 F.element_at(F.lit(masks).cast("array<array<bigint>>"), F.col("depth") + 1),
                 lambda mask: mask.bitwiseXOR(F.col("node")))))
             .select("turn", "block", F.least("node", "other").alias("low"), F.greatest("node", "other").alias("high"),
                     # the top bit turned over, so that signed order is the order of the bits
                     F.col("turned").bitwiseXOR(F.lit(-(1 << 63))).alias("bits"), "fingerprint"))
    key = ["turn", "block", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(batch):
                last = (batch[key] == batch[key].iloc[-1]).all(axis=1).to_numpy()
                rest = batch[last]
                yield _links(batch[~last], max_bits)
        if rest is not None:
            yield _links(rest, max_bits)

    return dealt.repartition(*key).sortWithinPartitions(*key, "bits").mapInPandas(link, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``fingerprint`` is a long; ``component_id`` is the smallest id that links
    lead to, the row's own included.  Null and empty texts have fingerprint
    zero and link like any other.  Rows that repeat stay repeated.
    """
    shared_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    members = (distinct.join(linked.toDF("fingerprint", "component"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints as 16 hex digits."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
