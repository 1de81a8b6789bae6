"""Jobs over a time-series write log ``series_points`` and dashboard ``panels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import series
from eventflow.session import new_work_dir, read_table, use_utc
from eventflow.sources.rollups import read_rollups, update_rollups
from eventflow.sources.sinks import write_lines
from eventflow.sources.timeseries import STORED, line_protocol, read_points, write_points


def _writes(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "series_points")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return series.current_points(_writes(spark, folder))


def series_current(spark: SparkSession, folder: str) -> DataFrame:
    """The points the store holds after replaying its write log."""
    return _current(spark, folder)


def series_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Points written more than once."""
    return series.overwrite_audit(_writes(spark, folder))


def series_line_protocol(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points as line-protocol text, one line per point, also written as
    text files."""
    lines = line_protocol(_current(spark, folder))
    write_lines(lines, new_work_dir(spark, "line-protocol"), column="line")
    return lines


def store_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Points and last write per measurement and date of a store that took the
    whole write log twice."""
    store = f"{new_work_dir(spark, 'replayed-store')}/store"
    for _ in range(2):
        write_points(_writes(spark, folder), None, store)
    days = read_points(spark, store).groupBy("measurement", F.to_date("ts").alias("date"))
    return days.agg(F.count("*").alias("points"), F.max("written_at").alias("last_written"))


def series_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Minute rollups of every series, kept up to date as each day's writes arrive. The
    first day's are taken in twice, as after a failure."""
    work = new_work_dir(spark, "rollups")
    day = F.to_date("written_at").alias("day")
    _writes(spark, folder).select("*", day).write.partitionBy("day").parquet(f"{work}/arrived")
    arrived = spark.read.schema(f"{STORED}, day date").parquet(f"{work}/arrived")
    days = [r[0] for r in arrived.select("day").distinct().orderBy("day").collect()]  # one row per day
    for batch in [*range(len(days)), *range(len(days))[:1]]:
        writes = arrived.filter(F.col("day").eqNullSafe(F.lit(days[batch]))).drop("day")
        update_rollups(writes, f"{work}/store", f"{work}/rollups", batch)
    return read_rollups(spark, f"{work}/rollups")


def series_tumbling_sums(spark: SparkSession, folder: str) -> DataFrame:
    """4-second sums of every series of measurement ``sensors``."""
    sensors = _current(spark, folder).filter(F.col("measurement") == "sensors")
    return series.tumbling_sums(sensors)


def _extent(writes: DataFrame, **match) -> tuple[int, int] | None:
    """First and last stored time (microseconds) of the matching series,
    from the write log's non-null writes."""
    cond = F.col("value").isNotNull()
    for col, val in match.items():
        cond = cond & (F.col(col) == val)
    row = writes.filter(cond).agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
    if row is None or row["hi"] is None:
        return None
    return row["lo"], row["hi"]


def series_downsample(
    spark: SparkSession, folder: str, measurement: str = "sensors", key: str = "sawtooth", interval_s: int = 1
) -> DataFrame:
    """1-second means of the sawtooth series over its whole extent. The
    extent is read first, so the range filter reaches the scan."""
    writes = _writes(spark, folder)
    extent = _extent(writes, measurement=measurement, key=key)
    if extent is None:
        return spark.createDataFrame([], "bucket_start timestamp, mean double")
    lo, hi = extent
    in_range = writes.filter(
        (F.col("measurement") == measurement)
        & (F.col("key") == key)
        & (F.col("ts") >= F.timestamp_micros(F.lit(lo)))
        & (F.col("ts") <= F.timestamp_micros(F.lit(hi)))
    )
    return series.bucket_means(spark, series.current_points(in_range), interval_s, lo, hi)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Data of every dashboard panel."""
    # A handful of panel definitions: read as they are, not spread.
    panels = spark.read.parquet(f"{folder.rstrip('/')}/panels.parquet")
    return series.dashboard_data(_writes(spark, folder), panels)


def series_range_scan(spark: SparkSession, folder: str, measurement: str = "sensors", lookback_s: int = 60) -> DataFrame:
    """The last minute of every ``sensors`` series, by key and time."""
    writes = _writes(spark, folder)
    extent = _extent(writes, measurement=measurement)
    end_us = extent[1] if extent else None
    return series.range_scan(series.current_points(writes), measurement, lookback_s, end_us)
