"""Structured Streaming versions of the incremental jobs.

Each job processes micro-batches with ``foreachBatch`` and keeps its state as
Parquet versions named by batch id below a state folder.  A batch replayed
after a restart recomputes its version from the previous one and overwrites
it, so nothing is counted or written twice; the stream's own checkpoint
records which batches are done.
"""
