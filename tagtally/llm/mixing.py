"""Mixing sources to target weights by budgets that flow down a tree.

The tree has domains, their languages and their sources.  A budget of tokens is
split among the children of each node by weight.  A child that can't use its
share leaves the rest to its siblings; only what a whole family can't use goes
to the relatives further up.  Each source then gives whole epochs of its
documents and, for what remains of its budget, the beginning of one more epoch.
The order within an epoch is drawn by a seeded hash.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tagtally.llm.texts import documents, hinted
from tagtally.sources.workspace import shared_root

LEVELS = ("domain", "lang", "source")
#: The order of an epoch is first cut into so many parts, and only one of them is sorted.
PARTS_BITS = 12


@dataclass(frozen=True)
class Mix:
    """Target weights by value for each level; a value without one weighs its tokens to the power of ``flatness``.

    A weight of 0 leaves out everything below that value.
    """

    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    flatness: float = 0.7
    #: Tokens of the mix as a share of the tokens there are.
    size: float = 1.0
    max_epochs: int = 2
    seed: int = 17


#: The large crawl counts for less than its size, the languages are evened out.
TRAINING_MIX = Mix(weights={"domain": {"crawl": 0.3, "other": 0.7}, "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}})
CRAWL_SOURCES = ["src0"]


def source_domain(source: Column) -> Column:
    return F.when(source.isin(CRAWL_SOURCES), "crawl").otherwise("other")


def token_count(text: Column) -> Column:
    """Words between white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split ``given`` among the rows of each parent by ``weight``, none above its ``room``; adds ``budget``."""
    family = W.partitionBy(*parents) if parents else W.partitionBy(F.lit(0))
    order = family.orderBy(F.col("room") / F.col("weight"), *LEVELS[:len(parents) + 1])
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rest = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0))
    weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    # In this order the rows that are filled up come first; the first one that isn't sets the rate for the others.
    return (nodes.withColumns({"place": F.row_number().over(order), "rate": rest / weight})
            .withColumn("full", F.col("room") <= F.col("rate") * F.col("weight"))
            .withColumn("open", F.min(F.when(~F.col("full"), F.struct("place", "rate"))).over(family))
            .withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(F.col("open.rate") * F.col("weight")))
            .drop("place", "rate", "full", "open", "given"))


def leaf_budgets(leaves: DataFrame, mix: Mix) -> DataFrame:
    """``domain, lang, source, tokens, budget`` for each source; ``leaves`` has all but the budget."""
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = None
    for depth, level in enumerate(LEVELS):
        path, parents = list(LEVELS[:depth + 1]), list(LEVELS[:depth])
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        known = F.lit(None).cast("double")
        for value, weight in mix.weights.get(level, {}).items():
            known = F.when(F.col(level) == value, weight).otherwise(known)
        nodes = nodes.where("tokens > 0").withColumns({
            "room": (F.col("tokens") * mix.max_epochs).cast("double"),
            "weight": F.coalesce(known, F.pow("tokens", F.lit(mix.flatness)))}).where("weight > 0")
        nodes = (nodes.withColumn("given", F.lit(float(total * mix.size))) if given is None else
                 nodes.join(given, parents))
        shared = _share_out(nodes, parents)
        given = shared.select(*path, F.col("budget").alias("given"))
    return shared.select(*LEVELS, "tokens", "budget")


def _draw(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_id), 1)


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """For each source: ``domain, lang, source, epochs, last_draw``.

    All its documents are taken ``epochs`` times, and those whose draw in the
    next epoch is at most ``last_draw`` once more.
    """
    shared_root(docs.sparkSession)
    rows = docs.select("doc_id", *_leaf(), token_count(F.col("text")).alias("tokens")).checkpoint()
    budgets = leaf_budgets(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), mix)
    plan = (budgets.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
            .select(*LEVELS, "epochs", (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest")).checkpoint())
    drawn = (rows.join(hinted(plan), list(LEVELS)).withColumn("draw", _draw(mix.seed, F.col("epochs"), F.col("doc_id")))
             .withColumn("part", F.shiftright("draw", 63 - PARTS_BITS)))
    order = W.partitionBy(*LEVELS).orderBy("part")
    parts = (drawn.groupBy(*LEVELS, "part", "rest").agg(F.sum("tokens").alias("tokens"))
             .withColumn("upto", F.sum("tokens").over(order))
             .where("upto > rest AND upto - tokens <= rest")
             .select(*LEVELS, "part", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left")))
    # Where several parts qualify, the later ones hold no tokens before the limit is passed.
    border = parts.groupBy(*LEVELS).agg(F.min(F.struct("part", "left")).alias("b")).select(*LEVELS, "b.*")
    inside = (drawn.join(hinted(border), [*LEVELS, "part"])
              .withColumn("sum", F.sum("tokens").over(W.partitionBy(*LEVELS).orderBy("draw"))).where("sum <= left")
              .groupBy(*LEVELS).agg(F.max("draw").alias("last")))
    start = F.shiftleft(F.col("part").cast("long"), 63 - PARTS_BITS) - 1
    cuts = border.join(inside, list(LEVELS), "left").select(*LEVELS, F.coalesce("last", start).alias("last_draw"))
    return (plan.join(cuts, list(LEVELS), "left")
            .select(*LEVELS, "epochs", F.coalesce("last_draw", F.lit(-1)).alias("last_draw")).checkpoint())


def _leaf() -> list[Column]:
    """The place of a document in the tree; a null language or source is the empty string."""
    return [source_domain(F.col("source")).alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"),
            F.coalesce("source", F.lit("")).alias("source")]


def mixed(docs: DataFrame, mix: Mix) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, lang, source``) that the mix takes, once for each epoch.

    Adds ``mix_epoch``, from 0; a column of that name in ``docs`` is replaced.
    A source without any word is left out.  Rows with one id are drawn together.
    """
    plan = hinted(plan_mix(docs, mix))
    again = (_draw(mix.seed, F.col("epochs"), F.col("doc_id")) <= F.col("last_draw")).cast("int")
    return (docs.select(F.struct(*docs.columns).alias("row"), "doc_id", *_leaf()).join(plan, list(LEVELS))
            .withColumn("times", F.col("epochs") + again).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("mix_epoch"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix_epoch"], "mix_epoch"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: ``doc_id, domain, lang, source, epoch, tokens``."""
    taken = mixed(documents(spark, tables_dir).select("doc_id", "text", "lang", "source"), TRAINING_MIX)
    return taken.select("doc_id", source_domain(F.col("source")).alias("domain"), "lang", "source",
                        F.col("mix_epoch").alias("epoch"), token_count(F.col("text")).alias("tokens"))
