"""Training shards of equal size by a k-d tree over document metadata.

The documents are split in two at a weighted median along the dimension in
which they spread most, then each half again, until every leaf holds the target
number of bytes.  A shard therefore holds documents that are alike in length,
language or source.  Copies of one text have one place in the tree and stay
together, unless the copies alone would upset the balance.

The medians are found by histograms: Spark sums the bytes of equal slices of a
dimension for all nodes at once, and only the slice that holds the median is
looked at more closely.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagtally.llm.texts import documents
from tagtally.sources.workspace import shared_root

SHARDS = 24
#: Bytes that every document takes besides its text.
ROW_BYTES = 8
#: Copies of a text that exceed this share of a shard are spread like other documents.
GROUP_SHARE = 0.01
#: A cut is good enough when the slice around it holds at most this share of a shard.
CUT_SHARE = 0.001
SLICES = 1024
#: Rows that are numbered by one task.
ROWS_PER_RUN = 50_000

#: Bits of a coordinate for the dimension's value, and for telling texts with one value apart.
VALUE_BITS, TEXT_BITS = 24, 24
TOP = 1 << (VALUE_BITS + TEXT_BITS)


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


@dataclass
class Search:
    """A node's median search: the dimension, the range still in question and the bytes below it."""

    dimension: int
    goal: float
    low: int = 0
    high: int = TOP
    below: float = 0.0

    @property
    def width(self) -> int:
        return -(-(self.high - self.low) // SLICES)

    def narrow(self, slices: dict[int, float], enough: float) -> int | None:
        """Zoom into the slice with the median; the cut, once it is close enough."""
        width = self.width
        for number in sorted(slices):
            weight = slices[number]
            if self.below + weight < self.goal:
                self.below += weight
                continue
            start = self.low + number * width
            if weight <= enough or width == 1:
                return start if self.goal - self.below < weight / 2 else start + width
            self.low, self.high = start, min(start + width, self.high)
            return None
        return self.high


class KdTree:
    """Nodes are numbered from 1; node n has the children 2n and 2n + 1."""

    def __init__(self, leaves: int):
        self.leaves = {1: max(leaves, 1)}
        self.cuts: dict[int, tuple[int, int]] = {}

    def split(self, node: int, dimension: int, cut: int) -> None:
        leaves = self.leaves.pop(node)
        self.cuts[node] = (dimension, cut)
        self.leaves[2 * node], self.leaves[2 * node + 1] = leaves - leaves // 2, leaves // 2

    def open_nodes(self) -> list[int]:
        return [node for node, leaves in self.leaves.items() if leaves > 1]

    def node(self, place: Column, top: int = 1) -> Column:
        """The node that a row with this array of coordinates is in."""
        if top not in self.cuts:
            return F.lit(top)
        dimension, cut = self.cuts[top]
        return F.when(place[dimension] < cut, self.node(place, 2 * top)).otherwise(self.node(place, 2 * top + 1))


def _grow(points: DataFrame, dimensions: int, leaves: int) -> KdTree:
    """Build the tree over ``place`` (array of coordinates) and ``weight``."""
    tree = KdTree(leaves)
    spark = points.sparkSession
    enough = None
    full = None
    while tree.open_nodes():
        here = points.withColumn("node", tree.node(F.col("place")))
        values = [F.shiftright(F.col("place")[d], TEXT_BITS) for d in range(dimensions)]
        spread = {r["node"]: r for r in here.groupBy("node").agg(
            F.sum("weight").alias("weight"),
            F.array(*[F.max(v) - F.min(v) for v in values]).alias("widths")).collect()}
        full = full or (spread[1]["widths"] if spread else [0] * dimensions)
        enough = enough or CUT_SHARE * (spread[1]["weight"] if spread else 0) / leaves
        searches = {}
        for node in tree.open_nodes():
            row, count = spread.get(node), tree.leaves[node]
            if row is None:
                tree.split(node, 0, 0)
                continue
            widest = max(range(dimensions), key=lambda d: row["widths"][d] / max(full[d], 1))
            searches[node] = Search(widest, row["weight"] * (count - count // 2) / count)
        while searches:
            asked = spark.createDataFrame([(n, s.dimension, s.low, s.high, s.width) for n, s in searches.items()],
                                          "node int, dimension int, low long, high long, width long")
            at = F.get("place", "dimension")
            sums = (here.join(F.broadcast(asked), "node").where((at >= F.col("low")) & (at < F.col("high")))
                    .groupBy("node", F.floor((at - F.col("low")) / F.col("width")).alias("slice"))
                    .agg(F.sum("weight").alias("weight")).collect())
            slices: dict[int, dict[int, float]] = {n: {} for n in searches}
            for r in sums:
                slices[r["node"]][r["slice"]] = r["weight"]
            for node, found in slices.items():
                cut = searches[node].narrow(found, enough)
                if cut is not None:
                    tree.split(node, searches.pop(node).dimension, cut)
    return tree


def _coordinate(value: Column, text_key: Column) -> Column:
    return F.shiftleft(value.cast("long"), TEXT_BITS) + F.shiftrightunsigned(text_key, 64 - TEXT_BITS)


def _label_code(label: Column) -> Column:
    """A number for a language or source; null counts as a label of its own."""
    return F.coalesce(F.shiftright(F.crc32(label.cast("binary")), 32 - VALUE_BITS), F.lit(0))


def assign_shards(rows: DataFrame, shards: int, onto: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to rows of ``doc_id, text_key, size, lang, source``.

    ``text_key`` is a hash of the text, ``size`` its bytes.  With fewer texts
    than shards some shards stay empty.  ``onto`` gets the shards instead of
    ``rows`` if it is given: the same documents with ``doc_id, text_key``.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    limit = max(GROUP_SHARE * total / shards, 1)
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("weight"), F.max("size").alias("size"),
                                          F.min("lang").alias("lang"), F.min("source").alias("source"))
    pieces = F.ceil(F.col("weight") / F.greatest(F.lit(limit), F.col("size"))).cast("int")
    points = (groups.withColumn("pieces", F.greatest(pieces, F.lit(1)))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .withColumn("key", F.when(F.col("pieces") > 1, F.xxhash64("text_key", "piece")).otherwise(F.col("text_key")))
              .select("text_key", "pieces", "piece", (F.col("weight") / F.col("pieces")).alias("weight"),
                      F.array(_coordinate(F.log2(F.col("size") + 1) * (1 << VALUE_BITS - 6), F.col("key")),
                              _coordinate(_label_code(F.col("lang")), F.col("key")),
                              _coordinate(_label_code(F.col("source")), F.col("key"))).alias("place"))
              .checkpoint())
    tree = _grow(points, 3, shards)
    number = {node: i for i, node in enumerate(sorted(tree.leaves, key=lambda n: bin(n)[3:]))}
    leaf = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    placed = points.select("text_key", "piece", leaf[tree.node(F.col("place"))].alias("shard"))
    # Each spread text holds a hundredth of a shard or more, so there are few of them.
    spread = points.where("pieces > 1 AND piece = 0").select("text_key", "pieces")
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0)).cast("int")
    return ((rows if onto is None else onto).join(F.broadcast(spread), "text_key", "left").withColumn("piece", piece).drop("pieces")
            .join(placed, ["text_key", "piece"]).drop("piece"))


def number_rows(rows: DataFrame, count: int) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each ``shard``, dealt out by many tasks."""
    runs = 16 + count // ROWS_PER_RUN
    cut = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = W.partitionBy("shard").orderBy("run").rowsBetween(W.unboundedPreceding, -1)
    offsets = (cut.groupBy("shard", "run").agg(F.count("*").alias("rows"))
               .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    order = W.partitionBy("shard", "run").orderBy("doc_id")
    return (cut.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "run"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("run", "place", "offset"))


def shard_rows(docs: DataFrame) -> DataFrame:
    """What sharding needs of ``docs``, without the texts; written once to the checkpoint folder."""
    shared_root(docs.sparkSession)
    return docs.select("doc_id", "lang", "source", F.xxhash64("text").alias("text_key"), document_size(F.col("text")).alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")).checkpoint()


def shards_for(rows: DataFrame, target_bytes: int) -> int:
    """Number of shards of about ``target_bytes`` that the rows fill."""
    return max(math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes), 1)


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard``; a column of that name is replaced."""
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*docs.columns).alias("row"))
    return (assign_shards(shard_rows(docs), shards, whole)
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "shard"], "shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards of equal size, and number each shard's documents."""
    rows = shard_rows(documents(spark, tables_dir))
    placed = assign_shards(rows, SHARDS).checkpoint()
    return number_rows(placed, placed.count()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
