"""Structured Streaming jobs: landing, counting, consuming and de-duplication.

Stateful steps run in ``foreachBatch`` with per-epoch snapshots written to
the shared checkpoint folder.  An epoch reads the snapshot of the epoch
before it (never "the latest"), and overwrites its own output folder, so a
retried epoch gives exactly the same files as the first attempt.
"""
