"""Continuous forms of the jobs: Structured Streaming queries with checkpoints.

Each job reads a stream source, applies the same DataFrame operators as its
batch form and writes through an exactly-once sink: Spark's file sink, or a
``foreachBatch`` writer that stores each micro-batch under its batch id, so a
replayed batch overwrites its own output instead of adding to it. Progress
(offsets, committed batches, state) lives in the checkpoint folder; a
restarted query resumes from it.
"""
