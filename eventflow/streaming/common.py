"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventflow.session import path_exists

# How often the continuous jobs commit a micro-batch (and checkpoint).
DEFAULT_TRIGGER = "5 seconds"


@dataclass(frozen=True)
class Run:
    """How a streaming job runs: ``until_caught_up`` processes what is
    available and stops (``availableNow``); otherwise the query runs on a
    processing-time trigger until stopped."""

    until_caught_up: bool = True
    every: str = DEFAULT_TRIGGER
    max_files_per_trigger: int | None = None


def bounded_watermark(df: DataFrame, time_col: str, delay: str = "60 seconds") -> DataFrame:
    """Tolerate ``delay`` of disorder: a window closes once the latest event
    time seen, minus the delay, passes its end; rows behind that are dropped
    (Spark counts them in ``numRowsDroppedByWatermark``)."""
    return df.withWatermark(time_col, delay)


def ordered_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """For input that arrives in time order: the watermark follows the latest
    event time itself, advancing with every micro-batch."""
    return df.withWatermark(time_col, "0 seconds")


def slowest_watermark(streams: Sequence[DataFrame], time_col: str, delay: str = "0 seconds") -> DataFrame:
    """Put streams together that are in time order, but not in step with each other,
    such as the partitions of a topic with a producer for each.

    Every stream has a watermark of its own, and Spark closes a window once the
    smallest of them has passed it, so that none of a stream's rows is late because
    another one is ahead. A stream without any row so far keeps all windows open."""
    return reduce(DataFrame.union, (s.withWatermark(time_col, delay) for s in streams))


def start(writer: DataStreamWriter, checkpoint: str, run: Run, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if run.until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=run.every)
    return writer.start()


def finish(query: StreamingQuery, run: Run) -> StreamingQuery:
    """Wait for a caught-up run to end; return a continuous one as it is."""
    if run.until_caught_up:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def file_stream(spark: SparkSession, path: str, schema: str, run: Run, fmt: str = "parquet") -> DataFrame:
    """Stream the files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_trigger)
    return reader.load(path)


def append_stream(rows: DataFrame, path: str, checkpoint: str, run: Run) -> StreamingQuery:
    """Store arriving rows once each, such as those set aside by another job."""
    writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return finish(start(writer, checkpoint, run), run)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch under ``batch=<id>``, replacing an earlier
    attempt of the same batch: the write is idempotent."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, with their ``batch``
    id. When no batch has run yet, an empty table of ``schema`` (plus
    ``batch``) is returned if a schema is given."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.option("basePath", path).parquet(f"{path.rstrip('/')}/batch=*")
