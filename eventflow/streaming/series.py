"""Streaming writer of the time-series store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.timeseries import write_points
from eventflow.streaming.common import Run, finish, start


def upsert_stream(writes: DataFrame, store: str, checkpoint: str, run: Run = Run(), measurement: str | None = None) -> StreamingQuery:
    """Store arriving points, a later write to a point replacing earlier ones.

    Each micro-batch rewrites only the (measurement, date) partitions it
    touches, merging their stored rows with its own; the merge keeps the
    newest write, so replaying a batch or restarting changes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_points(batch, measurement, store, batch_id, tag=f"upsert-{measurement or 'all'}")

    return finish(start(writes.writeStream.foreachBatch(write), checkpoint, run), run)
