"""Periodic signals: the sawtooth, its sine, keyed points and window sums."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.scans import running_max_before

# The sawtooth: a point every 100 ms climbing in 40 steps, i.e. a 4 s period.
INTERVAL_MS = 100
STEPS = 40
SUM_WINDOW = "4 seconds"


def sawtooth_series(
    spark: SparkSession,
    t0_ms: int,
    n: int,
    interval_ms: int = INTERVAL_MS,
    steps: int = STEPS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Points ``i = 0..n-1`` at ``t0 + i * interval`` with value
    ``(i mod steps) / steps``, generated in parallel by ``spark.range``."""
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    return sawtooth_from_index(ids, t0_ms, interval_ms, steps)


def sawtooth_from_index(ids: DataFrame, t0_ms: int, interval_ms: int = INTERVAL_MS, steps: int = STEPS,
                        id_col: str = "id") -> DataFrame:
    """Sawtooth points of a column of point indexes (a batch range or the
    counter of a rate stream)."""
    i = F.col(id_col)
    return ids.select(
        F.timestamp_millis(F.lit(t0_ms) + i * F.lit(interval_ms)).alias("ts"),
        ((i % F.lit(steps)).cast("double") / F.lit(float(steps))).alias("value"),
    )


def tag_series(points: DataFrame, key: str) -> DataFrame:
    """Label a series with a constant key: ``key, ts, value``."""
    return points.select(F.lit(key).alias("key"), "ts", "value")


def to_sine(points: DataFrame) -> DataFrame:
    """``sin(value * 2 * pi)`` at the same times."""
    return points.select("ts", F.sin(F.col("value") * F.lit(2 * math.pi)).alias("value"))


def union_series(*series: DataFrame) -> DataFrame:
    """UNION ALL of keyed series; duplicates stay."""
    out = series[0]
    for s in series[1:]:
        out = out.unionByName(s)
    return out


def sawtooth_and_sine(points: DataFrame) -> DataFrame:
    """Keyed ``sawtooth`` and ``sinewave`` points from one pass over the input.

    Equal to ``union_series(tag_series(p, 'sawtooth'), tag_series(to_sine(p),
    'sinewave'))``, but each input row yields both rows through ``inline``,
    so the input is scanned once instead of twice."""
    both = F.array(
        F.struct(F.lit("sawtooth").alias("key"), F.col("ts"), F.col("value")),
        F.struct(
            F.lit("sinewave").alias("key"),
            F.col("ts"),
            F.sin(F.col("value") * F.lit(2 * math.pi)).alias("value"),
        ),
    )
    return points.select(F.inline(both))


def window_sums(points: DataFrame, size: str = SUM_WINDOW) -> DataFrame:
    """Per key and tumbling window: ``key, ts`` (earliest point) and the sum."""
    return (
        points.groupBy("key", F.window("ts", size).alias("w"))
        .agg(F.min("ts").alias("ts"), F.sum("value").alias("value"))
        .select("key", "ts", "value")
    )


def disorder_audit(points: DataFrame, block_rows: int = 1 << 20) -> DataFrame:
    """Points behind the largest time seen earlier in their partition (offset
    order): ``partition, offset, ts, behind_ms``. A producer holding every row
    is still scanned in parallel blocks."""
    scanned = running_max_before(
        points,
        group_cols=["partition"],
        major_cols=[],
        seq_col="offset",
        value_col="ts",
        out_col="_seen",
        block_rows=block_rows,
    )
    behind = F.unix_millis(F.col("_seen")) - F.unix_millis(F.col("ts"))
    return scanned.filter(F.col("ts") < F.col("_seen")).select(
        "partition", "offset", "ts", behind.alias("behind_ms")
    )


def window_completeness(points: DataFrame, size: str = SUM_WINDOW, expected: int = STEPS) -> DataFrame:
    """Per partition and window: points, distinct times, missing slots and repeats."""
    return (
        points.groupBy("partition", F.window("ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("ts").alias("distinct_ts"))
        .select(
            "partition",
            F.col("w.start").alias("window_start"),
            "points",
            "distinct_ts",
            (F.lit(expected) - F.col("distinct_ts")).alias("missing"),
            (F.col("points") - F.col("distinct_ts")).alias("repeats"),
        )
    )
