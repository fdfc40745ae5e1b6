"""Structured Streaming versions of the log flow.

Sources are file streams over landing folders.  Every query keeps its
progress in a checkpoint folder, so a restart resumes where it stopped.
Stateless layers append one folder per micro-batch (``batch_id=N``),
overwritten if a batch is replayed, so output is exactly-once.  Counting
queries keep their totals in Spark's state store (update mode) and write the
keys a batch changed to a change-log table; readers take the latest row per
key.
"""
