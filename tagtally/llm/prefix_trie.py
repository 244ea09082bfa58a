"""Prefix trie of conversations: what they share from their first turn on.

Two conversations share a node as long as they agree turn for turn.  A node is
known by a digest of all turns up to it, so the trie needs no pointers.  Turns
are first grouped in blocks of ``BLOCK``: conversations with the same digest at
the end of a block agree on all of it.  Only where different blocks follow the
same beginning can they part inside a block; there, and nowhere else, single
turns are grouped too.

Sums over a subtree come from a second grouping instead of a walk up the tree.
Each node belongs to its smallest conversation, which therefore owns the last
part of its own path.  A subtree holds everything owned by the conversations
that pass through its top, less what the top's owner owns further up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagtally.sources.workspace import written

#: Turns that are compared at once; the root counts as the first turn.
BLOCK = 4


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``, one row per different beginning, and ``ends``, the node at which each conversation ends.

    ``nodes`` has ``node`` (a digest), ``depth`` in turns, ``conv_id`` (the
    smallest conversation that begins so), ``parent_conv_id`` (that of the
    beginning one turn shorter; null for the root), ``n_convs``,
    ``n_children``, and over the subtree, the node included, ``n_leaves`` and
    ``saved_tokens``: words that need no second reading when each node is read
    once for all its conversations.
    """

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation and block, the ``steps`` from node to node and the node ``up`` before them."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(1).alias("part"), "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
                        F.xxhash64(F.lit(2), role, text).alias("b"),
                        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"))
    roots = conversations.select("conv_id").distinct().selectExpr(
        "conv_id", "0 AS part", "NULL AS turn", "0L AS a", "0L AS b", "0L AS words")
    order = W.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.unionByName(roots).withColumn("depth", F.row_number().over(order) - 1)

    def place_hash(digest: str) -> Column:
        return F.when(F.col("depth") > 0, F.xxhash64("depth", digest)).otherwise(F.lit(0))

    marked = placed.withColumns({"a": place_hash("a"), "b": place_hash("b")})
    so_far = W.partitionBy("conv_id").orderBy("depth")
    node = F.struct(F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"))
    stepped = marked.select("conv_id", "depth", "words", node.alias("node"))
    before = stepped.withColumn("up", F.lag("node").over(so_far))
    return (before.groupBy("conv_id", F.floor(F.col("depth") / BLOCK).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("depth", "node", "words"))).alias("steps"),
                 F.min_by("up", "depth").alias("up")))


def _grouped(paths: DataFrame, totals: dict[str, Column], again: dict[str, Column]) -> DataFrame:
    """One row per node with ``totals`` over its conversations; ``again`` adds up totals of parts."""
    blocks = paths.groupBy("up", "steps").agg(*[c.alias(n) for n, c in totals.items()])
    forks = blocks.where("up IS NOT NULL").groupBy("up").count().where("count > 1").select("up", F.lit(True).alias("fork"))
    # All conversations start at the root, so first blocks always part.
    first = blocks.where("up IS NULL").withColumn("fork", F.lit(True))
    later = blocks.where("up IS NOT NULL").join(forks, "up", "left").select(*first.columns)
    previous = F.transform("steps", lambda s, i: F.struct(
        s["node"].alias("node"), F.when(i == 0, F.col("up")).otherwise(F.get("steps", i - 1)["node"]).alias("up"),
        s["depth"].alias("depth"), s["words"].alias("words")))
    steps = first.unionByName(later).select("fork", *totals, F.inline(previous))
    alone = steps.where("fork IS NULL").drop("fork")
    parting = steps.where("fork").groupBy("node", "up", "depth", "words").agg(*[c.alias(n) for n, c in again.items()])
    return alone.unionByName(parting)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; equal turn numbers get a fixed
    order.  Null roles and texts count as empty.  ``conversations`` may name
    further ``conv_id``s, which have no turns and end at the root.  Without
    any conversation the trie has no node.  Other columns are ignored.
    """
    paths = written(_paths(turns, turns if conversations is None else conversations), "prefix-trie-paths")
    nodes = written(_grouped(
        paths, {"n_convs": F.count("*"), "conv_id": F.min("conv_id")},
        {"n_convs": F.sum("n_convs"), "conv_id": F.min("conv_id")}), "prefix-trie-nodes")

    children = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("words")
    above = W.partitionBy("conv_id").orderBy("depth").rowsBetween(W.unboundedPreceding, -1)
    counted = (nodes.join(children, "node", "left").na.fill(0, ["n_children"])
               .withColumn("saved", saved)
               .withColumn("owned_above", F.coalesce(F.sum("saved").over(above), F.lit(0))))
    counted = written(counted, "prefix-trie-counted")

    owned = counted.groupBy("conv_id").agg(F.sum("saved").alias("saved"),
                                           F.sum((F.col("n_children") == 0).cast("long")).alias("leaves"))
    sums = {"saved": F.sum("saved"), "leaves": F.sum("leaves")}
    under = _grouped(paths.join(owned, "conv_id"), sums, sums).select("node", F.col("saved").alias("passing"), "leaves")
    parents = counted.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    found = (counted.join(under, "node").join(parents, "up", "left")
             .select("node", F.col("depth").cast("long").alias("depth"), "conv_id", "parent_conv_id", "n_convs",
                     "n_children", F.col("leaves").alias("n_leaves"),
                     (F.col("passing") - F.col("owned_above")).alias("saved_tokens")))
    last = F.element_at("steps", -1)
    ends = paths.groupBy("conv_id").agg(F.max_by(last["node"], "block").alias("node")).select("node", "conv_id")
    return PrefixTrie(found, ends)
