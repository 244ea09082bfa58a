"""Reading the text tables, and small text helpers that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.sources.tables import table_path

# A-Z lower-cased; letters, digits and all non-ASCII bytes kept; the rest turned into spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def id_remainder(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``: a fold that never changes."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split() if text else []


def labelled_sample(docs: DataFrame, marks: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` documents of each label as ``text`` (UTF-8 bytes) and ``label`` (0 or 1).

    The choice follows a hash of the id, so it is the same in every run.  Only
    the chosen ids are broadcast, at most ``2 * per_class`` rows.  Labels other
    than 0 and 1 and ids without a document are left out.
    """
    known = marks.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
    chosen = None
    for value in (0, 1):
        part = (known.where(F.col("label") == value)
                .orderBy(F.xxhash64("id"), "id").limit(per_class))
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def hinted(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """The table with a broadcast hint if it has at most ``most_rows`` rows, else as it is."""
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
