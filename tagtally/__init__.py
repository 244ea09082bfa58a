"""tagtally: hashtag analytics over feeds of short posts, on Spark.

The library validates raw JSON post lines, filters them the way a keyword
relay does, counts tracked hashtags per 20-second arrival batch and in
total, publishes per-tag count messages and keeps a counter table that is
safe to replay.  Every job is a DataFrame plan, so the same code serves
batch tables and Structured Streaming micro-batches.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
