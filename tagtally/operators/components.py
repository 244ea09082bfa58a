"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.sources.workspace import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge; ``component`` is one node of each component.

    ``edges`` has two columns of one type; direction, loops and repeats do not
    matter, and edges with a null end are left out.  In each round every node
    joins its first neighbour in an order drawn anew, and the edges are carried
    over to the joined nodes, until none is left.  That takes a number of
    rounds that grows with the logarithm of the longest chain.  Each round is
    written to the checkpoint folder, so a lost executor costs one round.
    """
    shared_root(edges.sparkSession)
    edges = edges.toDF("u", "v").where("u != v").distinct().checkpoint()
    labels = edges.selectExpr("u AS node", "u AS component").limit(0)
    turn = 0
    while not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        first = F.min(F.struct(F.xxhash64("v", F.lit(turn)).alias("order"), F.col("v").alias("id")))
        own = F.struct(F.xxhash64("u", F.lit(turn)).alias("order"), F.col("u").alias("id"))
        joined = (ends.groupBy("u").agg(first.alias("first"))
                  .select(F.col("u").alias("node"), F.least("first", own)["id"].alias("to")).checkpoint())
        moved = labels.join(joined.toDF("component", "to"), "component", "left")
        labels = (moved.select("node", F.coalesce("to", "component").alias("component"))
                  .unionByName(joined.join(labels, "node", "left_anti").toDF("node", "component")).checkpoint())
        edges = (edges.join(joined.toDF("u", "a"), "u").join(joined.toDF("v", "b"), "v")
                 .where("a != b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                 .distinct().checkpoint())
        turn += 1
    return labels
