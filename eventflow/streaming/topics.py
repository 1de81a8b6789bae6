"""Streaming consumers of the ride topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import cells
from eventflow.sources.topics import as_topic_records, parse_ride_messages
from eventflow.streaming.common import Run, bounded_watermark, finish, start, write_batch
from eventflow.streaming.rides import DISORDER_BOUND

EVENT_COLUMNS = (
    "partition", "offset", "timestamp", "ride_id", "is_start", "start_time", "end_time",
    "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "event_time",
)


def ingest_topic_stream(records: DataFrame, out_dir: str, checkpoint: str, run: Run = Run()) -> StreamingQuery:
    """Decode arriving topic records into ``out_dir/events`` and set the
    undecodable ones aside in ``out_dir/quarantine`` (with partition and
    offset). Offsets are kept in the checkpoint; each micro-batch is written
    under its id, so a replay after a failure rewrites the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ride_messages(batch).persist()
        try:
            write_batch(parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS), f"{out_dir}/events", batch_id)
            write_batch(
                parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "value", "reason"),
                f"{out_dir}/quarantine",
                batch_id,
            )
        finally:
            parsed.unpersist()

    return finish(start(records.writeStream.foreachBatch(write), checkpoint, run), run)


def popular_by_type_stream(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    run: Run = Run(),
    location: str = "pickup",
    threshold: int = cells.POPULAR_THRESHOLD,
    delay: str = DISORDER_BOUND,
) -> StreamingQuery:
    """Popular cells per event type from the topic, each window emitted once
    after the watermark passes it. The watermark follows the largest event
    time over all topic partitions."""
    parsed = parse_ride_messages(records).filter(F.col("reason").isNull())
    placed = bounded_watermark(cells.assign_cells(parsed).withColumn("cell", cells.cell_for(location)), "event_time", delay)
    popular = cells.keep_popular(cells.sliding_counts(placed, ["cell", "is_start"]), threshold)
    result = cells.with_cell_centers(popular).select("lon", "lat", "window_end", "is_start", "cnt")
    writer = result.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return finish(start(writer, checkpoint, run), run)


# Offsets of a recorded topic: the batch id in the high bits keeps them
# increasing from one micro-batch to the next.
BATCH_OFFSET_SHIFT = 42


def publish_stream(messages: DataFrame, transport, checkpoint: str, run: Run = Run()) -> StreamingQuery:
    """Publish a stream of ``(topic, value)`` messages - e.g. cleansed rides
    from :func:`eventflow.sources.topics.ride_messages` - through a transport.

    Kafka gets the messages through its sink. A topic recorded in files gets
    one folder of topic records per micro-batch, replaced if the batch is
    replayed, with offsets that keep increasing across batches."""
    if transport.format == "kafka":
        writer = messages.writeStream.format("kafka").options(**transport.options)
        return finish(start(writer, checkpoint, run), run)

    def write(batch: DataFrame, batch_id: int) -> None:
        offset = F.lit(batch_id << BATCH_OFFSET_SHIFT) + F.monotonically_increasing_id()
        records = as_topic_records(batch, F.spark_partition_id(), offset)
        records.write.format(transport.format).options(**transport.options).mode("overwrite").save(
            f"{transport.path.rstrip('/')}/batch={batch_id}"
        )

    return finish(start(messages.writeStream.foreachBatch(write), checkpoint, run), run)
