"""Structured Streaming jobs: the load run continuously as rows arrive.

Every job reads a streaming DataFrame, keeps its progress (and any state) in
a checkpoint folder and writes with exactly-once semantics: the file sink's
commit log, or per-batch outputs keyed by the micro-batch id so a retried
batch replaces its own earlier attempt.  Jobs run with ``availableNow`` by
default so they drain what has landed and stop; a restart with the same
checkpoint resumes where the last run finished.
"""
