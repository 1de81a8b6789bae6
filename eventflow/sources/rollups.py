"""Stored minute rollups that follow a time-series store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.rollups import ROLLUP_KEY, minute_of, minute_rollups
from eventflow.sources.timeseries import read_points, write_points
from eventflow.streaming.common import read_batches, write_batch

ROLLUPS = "measurement string, key string, minute timestamp, points long, total double"


def update_rollups(writes: DataFrame, store: str, rollups: str, batch_id: int) -> None:
    """Take a batch of writes into the store, and bring the rollups up to date.

    The minutes that the batch touches are summed anew from the store, so rewritten
    points count once. Their rollups are appended under the batch's id and replace
    earlier ones when read; so the cost follows the batch, not what is stored. Taking in
    a batch again changes nothing."""
    write_points(writes, None, store, batch_id)
    touched = writes.filter("value is not null").select("measurement", "key", minute_of(F.col("ts")).alias("minute")).distinct()
    days = touched.agg(F.to_date(F.min("minute")), F.to_date(F.max("minute"))).first()
    if days[0] is not None:
        points = read_points(writes.sparkSession, store, tuple(days)).withColumn("minute", minute_of(F.col("ts")))
        write_batch(minute_rollups(points.join(touched, list(ROLLUP_KEY), "left_semi")), rollups, batch_id)


def read_rollups(spark: SparkSession, rollups: str) -> DataFrame:
    """The latest rollup of every series and minute."""
    latest = F.max_by(F.struct("points", "total"), "batch").alias("r")
    return read_batches(spark, rollups, ROLLUPS).groupBy(*ROLLUP_KEY).agg(latest).select(*ROLLUP_KEY, "r.*")
