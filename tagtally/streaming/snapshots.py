"""Per-epoch snapshot folders: ``<root>/epoch=<n>``, complete when _SUCCESS exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def committed_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epoch numbers under ``root`` whose snapshot is complete, ascending."""
    if not exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("epoch="):
            n = int(name.split("=", 1)[1])
            if complete(spark, epoch_path(root, n)):
                out.append(n)
    return sorted(out)


def read_before(spark: SparkSession, root: str, epoch: int, schema: T.StructType) -> DataFrame | None:
    """The newest complete snapshot strictly before ``epoch``, or None."""
    earlier = [e for e in committed_epochs(spark, root) if e < epoch]
    if not earlier:
        return None
    return spark.read.schema(schema).parquet(epoch_path(root, earlier[-1]))


def write(df: DataFrame, root: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Overwrite the folder of ``epoch`` (a retry replaces the first attempt)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(epoch_path(root, epoch))


def read_all(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of all complete epoch folders under ``root`` (without the epoch column)."""
    epochs = committed_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema)
    paths = [epoch_path(root, e) for e in epochs]
    # The base path makes epoch a partition column beside any that the epochs have themselves.
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())
