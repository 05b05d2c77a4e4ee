"""Structured Streaming jobs over landing folders.

Every job reads a folder of Parquet files as a stream (files are picked up
in arrival order), keeps its progress in a checkpoint folder and writes
through ``foreachBatch`` into a :class:`~tierline.streaming.store.BatchStore`,
whose versions are keyed by batch id so that a replayed batch after a
restart is applied exactly once.
"""
