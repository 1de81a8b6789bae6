"""Streaming word counts over arriving text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import words
from eventflow.streaming.common import Run, bounded_watermark, finish, read_batches, start, write_batch


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str, run: Run = Run(), open_for: str = "1 hour") -> StreamingQuery:
    """Per-window word counts, updated as lines arrive.

    The counts of open windows are state, kept in the checkpoint with the position in
    the input. Each micro-batch stores the counts that it changed under its id, so a
    replay writes the same rows again. Lines are stamped as they arrive, so a window is
    dropped from the state once lines of ``open_for`` after it have come."""
    counts = words.count_words(words.line_tokens(bounded_watermark(lines, "arrival_time", open_for)))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return finish(start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, run), run)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count per (word, window_end)."""
    batches = read_batches(spark, out_dir, "word string, window_end timestamp, cnt long")
    return batches.groupBy("word", "window_end").agg(F.max_by("cnt", "batch").alias("cnt"))
