"""Streaming signal jobs: generated or consumed sawtooth, its sine, and sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import signals
from eventflow.sources.timeseries import write_points
from eventflow.sources.topics import parse_point_messages
from eventflow.streaming.common import Run, bounded_watermark, finish, ordered_watermark, slowest_watermark, start

# How long sums wait for points of producers that lag behind the others. With
# ORDERED the watermark follows each point, for a single producer in time order.
DISORDER, ORDERED = "60 seconds", "0 seconds"
RAW_MEASUREMENT = "sensors"
SUMMED_MEASUREMENT = "sensors-summed"


def sawtooth_stream(spark: SparkSession, t0_ms: int, points_per_batch: int, num_partitions: int | None = None) -> DataFrame:
    """An endless sawtooth: a rate source counts point indexes, each batch
    adding ``points_per_batch`` of them, mapped to ``(ts, value)``."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", points_per_batch)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return signals.sawtooth_from_index(reader.load(), t0_ms, id_col="value")


def decoded_point_stream(records: DataFrame) -> DataFrame:
    """Points of the decodable records of a point-topic stream."""
    return parse_point_messages(records).filter(F.col("point").isNotNull()).select("partition", "point.ts", "point.value")


def store_waves(
    points: DataFrame,
    store: str,
    checkpoint_dir: str,
    run: Run = Run(),
    delay: str = DISORDER,
    partitions: Sequence[int] = (),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Store the keyed sawtooth and sine as ``sensors`` and their 4-second
    sums, as each window closes, as ``sensors-summed``: two queries over the
    same stream, each with its own checkpoint.

    With ``partitions``, those of the topic that the points come from, a window waits
    for the partition that lags furthest, and ``delay`` is the disorder within each.
    Otherwise it waits for the latest point of all."""
    keyed = signals.sawtooth_and_sine(points)

    def raw(batch: DataFrame, batch_id: int) -> None:
        write_points(batch, RAW_MEASUREMENT, store, batch_id, tag="raw")

    def summed(batch: DataFrame, batch_id: int) -> None:
        write_points(batch, SUMMED_MEASUREMENT, store, batch_id, tag="summed")

    raw_q = start(keyed.writeStream.foreachBatch(raw), f"{checkpoint_dir}/raw", run)
    finish(raw_q, run)
    if partitions:
        timed = slowest_watermark([signals.sawtooth_and_sine(points.filter(F.col("partition") == p)) for p in partitions], "ts", delay)
    else:
        timed = ordered_watermark(keyed, "ts") if delay == ORDERED else bounded_watermark(keyed, "ts", delay)
    sums = signals.window_sums(timed)
    sums_q = start(sums.writeStream.outputMode("append").foreachBatch(summed), f"{checkpoint_dir}/summed", run)
    finish(sums_q, run)
    return raw_q, sums_q
