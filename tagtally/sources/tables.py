"""Explicit schemas and readers for the five input tables.

Tables live in one folder as ``<name>.parquet``.  Readers always pass an
explicit schema so that a stream over the same folder sees the same types
and a topic such as ``007`` stays a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

COUNT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("published_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TRACKS_SCHEMA = T.StructType([
    T.StructField("track", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

BROKER_TOPICS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partitions", T.IntegerType()),
    T.StructField("created_ts", T.TimestampType()),
])

STORED_COUNTERS_SCHEMA = T.StructType([
    T.StructField("tags", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

SCHEMAS = {
    "feed_lines": FEED_LINES_SCHEMA,
    "count_messages": COUNT_MESSAGES_SCHEMA,
    "tracks": TRACKS_SCHEMA,
    "broker_topics": BROKER_TOPICS_SCHEMA,
    "counters": STORED_COUNTERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path as a pattern, which a stream reads alike whether it is a file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder (or file) of one table's Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def count_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "count_messages")


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def broker_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "broker_topics")


def counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counters")
