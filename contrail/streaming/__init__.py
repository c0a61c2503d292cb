"""Restartable Structured Streaming versions of the ingest and scoring jobs.

Every stream keeps its progress in a checkpoint folder.  Sinks are
idempotent: a micro-batch writes into a partition named by its batch id and
overwrites it, so a batch replayed after a crash replaces its own earlier
attempt instead of adding to it.  Upserts keep the current row per key in
Spark's state store, which the checkpoint makes exactly-once.
"""
