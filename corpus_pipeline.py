"""From raw documents to training shards, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that
it keeps.  Each result is written as Parquet to the shared checkpoint folder
and read again by the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm import decontamination, mixing, quality, sharding, simhash
from tagtally.llm.texts import documents, labels
from tagtally.sources.workspace import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that rank below the quality threshold."""
    model = quality.learn_quality(documents(spark, tables_dir), labels(spark, tables_dir))
    return docs.where(model.scores(F.col("text")) >= quality.ACCEPTED)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs)
    copies = found.where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document of nothing else goes."""
    found = docs.select(F.struct(*docs.columns).alias("row"),
                        decontamination.passages(F.col("text"), decontamination.benchmark(spark, tables_dir)).alias("found"))
    text = decontamination.without_passages(F.col("row.text"), F.col("found"))
    length = F.when(F.col("found.n_hit") > 0, F.length(text).cast("long")).otherwise(F.col("row.n_chars"))
    changed = {"text": text, "n_chars": length}
    return (found.where("found.n_hit = 0 OR found.n_hit < found.n_words")
            .select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source as often as the training mix asks for; documents of small sources may come twice."""
    return mixing.mixed(docs, mixing.TRAINING_MIX).select(*docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ``shard`` that each document belongs to."""
    return sharding.with_shards(docs, sharding.SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("decontamination", cut_benchmarks),
    ("mix", mix_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, tables_dir)
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
