"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(see ``tagtally.sources.tables``).  Jobs build lazy plans; only the few
that must run a stream or need a scalar (the time span, the track list)
execute anything before returning.
"""
