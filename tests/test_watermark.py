"""Late rows in the windowed stream counts, one micro-batch per arriving file."""

from __future__ import annotations

import datetime as dt

import pytest

from eventflow.operators import cells, signals
from eventflow.sources.timeseries import read_points
from eventflow.streaming.common import Run, file_stream, finish, start
from eventflow.streaming.signals import ORDERED, SUMMED_MEASUREMENT, store_waves

SCHEMA = "cell int, event_time timestamp"


def run_batches(spark, scratch, batches):
    landing = f"{scratch}/landing"
    out = f"{scratch}/out"
    run = Run(until_caught_up=True)
    for i, seconds in enumerate(batches):
        rows = [(1, dt.datetime.fromtimestamp(s, dt.timezone.utc)) for s in seconds]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i:03d}")
        events = file_stream(spark, f"{landing}/*", SCHEMA, run).withWatermark("event_time", "60 seconds")
        counts = cells.sliding_counts(events, ["cell"])
        writer = counts.writeStream.format("parquet").option("path", out).outputMode("append")
        finish(start(writer, f"{scratch}/ck", run), run)
    result = spark.read.parquet(out)
    return {int(r["window_end"].timestamp()): r["cnt"] for r in result.collect()}


@pytest.mark.parametrize(
    "batches, early, late",
    [
        # 30 arrives after the watermark (latest time - 60 s) passed 900: dropped.
        ([[10, 20], [1000], [1010], [30], [5000]], 2, 2),
        # Each file is a restarted run, which first closes what its watermark passed.
        ([[10, 20], [1000], [30], [5000]], 2, 1),
        # 50 is behind the latest time but within the 60 s bound: counted.
        ([[10, 20], [60], [50], [1000], [5000]], 4, 1),
    ],
)
def test_rows_behind_the_watermark_are_dropped(spark, scratch, batches, early, late):
    got = run_batches(spark, scratch, batches)
    assert [got.get(e) for e in (300, 600, 900)] == [early] * 3
    assert [got.get(e) for e in (1200, 1500, 1800)] == [late] * 3
    assert not any(e > 5000 for e in got)


def test_no_point_of_a_slow_partition_is_lost(spark, scratch):
    """Made-up points of two producers, one of them 30 seconds behind. The job is
    stopped and started again halfway."""
    schema, points = "partition int, ts timestamp, value double", []
    run = Run(max_files_per_trigger=1)
    for part in (range(4), range(4, 8)):
        for i in part:
            rows = [(p, dt.datetime.fromtimestamp(1_000_000 + 10 * i + k - 30 * p, dt.timezone.utc), 0.1 * k + p) for k in range(10) for p in (0, 1)]
            points += rows
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landing/b{i}")
        arriving = file_stream(spark, f"{scratch}/landing/*", schema, run)
        store_waves(arriving, f"{scratch}/store", f"{scratch}/checkpoint", run, ORDERED, partitions=[0, 1])
    got = {(r["key"], r["ts"]): r["value"] for r in read_points(spark, f"{scratch}/store").filter(f"measurement = '{SUMMED_MEASUREMENT}'").collect()}
    slow = max(t for p, t, _ in points if p == 1)
    sums = signals.window_sums(signals.sawtooth_and_sine(spark.createDataFrame(points, schema))).collect()
    expected = {(r["key"], r["ts"]): r["value"] for r in sums if int(r["ts"].timestamp()) // 4 * 4 + 4 <= slow.timestamp()}
    assert len(expected) > 30
    assert got == pytest.approx(expected)
