"""Minute rollups of series: how many points a minute holds, and their total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_KEY = ("measurement", "key", "minute")
MINUTE_US = 60_000_000


def _floored(micros: Column, step_us: int) -> Column:
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_us)))


def minute_of(time: Column) -> Column:
    """The start of the UTC minute that holds a time."""
    return _floored(F.unix_micros(time), MINUTE_US)


def minute_rollups(points: DataFrame) -> DataFrame:
    """``measurement, key, minute, points, total`` of stored points."""
    return points.groupBy("measurement", "key", minute_of(F.col("ts")).alias("minute")).agg(
        F.count("*").alias("points"), F.sum("value").alias("total")
    )


def range_means(rollups: DataFrame, points: DataFrame, interval_s: int, start_us: int, end_us: int) -> DataFrame:
    """``measurement, key, bucket_start, mean`` of all points with start <= ts <= end.

    Whole minutes of the range come from the rollups. Raw points are read for the
    begun minutes at its two ends only, however long it is. Buckets are aligned to the
    epoch and last whole minutes."""
    if interval_s % 60:
        raise ValueError("interval_s must be a number of whole minutes")
    first = -(-start_us // MINUTE_US) * MINUTE_US
    last = max(first, (end_us + 1) // MINUTE_US * MINUTE_US)

    def between(column: str, low: int, high: int) -> Column:
        return (F.col(column) >= F.timestamp_micros(F.lit(low))) & (F.col(column) < F.timestamp_micros(F.lit(high)))

    edges = between("ts", start_us, min(first, end_us + 1)) | between("ts", last, end_us + 1)
    parts = rollups.filter(between("minute", first, last)).unionByName(minute_rollups(points.filter(edges)))
    bucket = _floored(F.unix_micros("minute"), interval_s * 1_000_000)
    return parts.groupBy("measurement", "key", bucket.alias("bucket_start")).agg((F.sum("total") / F.sum("points")).alias("mean"))
