"""Time series in a store of ``(measurement, key, ts, value)`` points.

A point is identified by measurement, tag ``key`` and time; names compare
exactly. The store's write log may repeat a point: the write with the latest
``written_at`` wins (the larger value on a tie), and a write without a value
stores nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_KEY = ("measurement", "key", "ts")


def current_points(writes: DataFrame) -> DataFrame:
    """Resolve a write log into the points the store holds.

    ``max(struct(written_at, value))`` picks the winning write and aggregates
    partially before the shuffle, so replayed batches and hot series cost one
    row per point per task."""
    return (
        writes.filter(F.col("value").isNotNull())
        .groupBy(*POINT_KEY)
        .agg(F.max(F.struct("written_at", "value")).alias("w"))
        .select(*POINT_KEY, F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at"))
    )


def overwrite_audit(writes: DataFrame) -> DataFrame:
    """Points written more than once: writes, distinct values, first and last write.

    One scan: writes are counted by point and value, then by point."""
    keys = list(POINT_KEY)
    values = writes.filter(F.col("value").isNotNull()).groupBy(*keys, "value").agg(
        F.count("*").alias("n"), F.min("written_at").alias("first"), F.max("written_at").alias("last")
    )
    return values.groupBy(*keys).agg(
        F.sum("n").alias("writes"),
        F.count("*").alias("distinct_values"),
        F.min("first").alias("first_written"),
        F.max("last").alias("last_written"),
    ).filter("writes > 1")


def tumbling_sums(points: DataFrame, size: str = "4 seconds", time_col: str = "ts") -> DataFrame:
    """Sum per key per epoch-aligned tumbling window: ``key, ts, value, points``
    where ``ts`` is the window's earliest point time (not a window bound)."""
    return (
        points.groupBy("key", F.window(F.col(time_col), size).alias("w"))
        .agg(
            F.min(time_col).alias("ts"),
            F.sum("value").alias("value"),
            F.count(F.lit(1)).alias("points"),
        )
        .select("key", "ts", "value", "points")
    )


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def bucket_means(
    spark: SparkSession,
    points: DataFrame,
    interval_s: int,
    start_us: int,
    end_us: int,
) -> DataFrame:
    """Mean of points with start <= ts <= end per epoch-aligned bucket, one
    row per bucket from the one holding start to the one holding end, empty
    buckets null. The bucket grid is a distributed ``range``."""
    step = interval_s * 1_000_000
    first = start_us - start_us % step
    last = end_us - end_us % step
    buckets = spark.range(first // step, last // step + 1).select(
        F.timestamp_micros(F.col("id") * F.lit(step)).alias("bucket_start")
    )
    in_range = points.filter((_micros(F.col("ts")) >= start_us) & (_micros(F.col("ts")) <= end_us))
    means = in_range.groupBy(
        F.timestamp_micros(_micros(F.col("ts")) - F.pmod(_micros(F.col("ts")), F.lit(step))).alias("bucket_start")
    ).agg(F.avg("value").alias("mean"))
    return buckets.join(means, on="bucket_start", how="left")


def downsample_mean(
    points: DataFrame,
    measurement: str,
    key: str,
    interval_s: int = 1,
    start=None,
    end=None,
) -> DataFrame:
    """Bucket means of one series, empty buckets null. ``start`` and ``end``
    (datetimes) default to the series' first and last point."""
    spark = points.sparkSession
    series = points.filter((F.col("measurement") == measurement) & (F.col("key") == key))
    if start is None or end is None:
        bounds = series.agg(F.unix_micros(F.min("ts")).alias("lo"), F.unix_micros(F.max("ts")).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return spark.createDataFrame([], "bucket_start timestamp, mean double")
        start_us = bounds["lo"] if start is None else _to_micros(start)
        end_us = bounds["hi"] if end is None else _to_micros(end)
    else:
        start_us, end_us = _to_micros(start), _to_micros(end)
    return bucket_means(spark, series, interval_s, start_us, end_us)


def _to_micros(t) -> int:
    import datetime as _dt

    if isinstance(t, int):
        return t
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    delta = t - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def range_scan(points: DataFrame, measurement: str, lookback_s: int = 60, end_us: int | None = None) -> DataFrame:
    """Raw points of a measurement in ``[latest - lookback, latest]``, ordered
    by key and then time (a range-partitioned sort, so a busy series is split
    across tasks by time). The latest time is fetched first as one scalar, so
    the range becomes a literal filter that reaches the scan."""
    series = points.filter(F.col("measurement") == measurement)
    if end_us is None:
        latest = series.agg(F.unix_micros(F.max("ts")).alias("hi")).first()
        end_us = latest["hi"] if latest is not None else None
    if end_us is None:
        return series.select("key", "ts", "value").limit(0)
    hi = end_us
    lo = hi - lookback_s * 1_000_000
    in_range = series.filter(
        (F.col("ts") >= F.timestamp_micros(F.lit(lo))) & (F.col("ts") <= F.timestamp_micros(F.lit(hi)))
    )
    return in_range.select("key", "ts", "value").orderBy("key", "ts")


def latest_times(writes: DataFrame, by: list[str]) -> DataFrame:
    """Latest stored time per group of series, straight from the write log: a
    point is stored iff it has a non-null write, so no resolution is needed
    and the aggregate combines partially before its shuffle."""
    return writes.filter(F.col("value").isNotNull()).groupBy(*by).agg(F.max("ts").alias("now"))


def dashboard_data(writes: DataFrame, panels: DataFrame) -> DataFrame:
    """Data of every dashboard panel in one refresh, from the store's write log.

    Panels are a handful of definitions (``measurement, tag_key, agg,
    interval_s, lookback_s``); each reads its measurement (one tag or all),
    takes ``now`` = its latest point and shows ``[now - lookback, now]``:
    bucket means for ``agg = 'mean'`` (every bucket, empty ones null), the raw
    points for ``agg = 'raw'``.

    The panel definitions and their ``now`` (one row per panel) are fetched
    first, so each panel's range becomes a literal filter that reaches the
    scan: only the shown time ranges are read, resolved and aggregated."""
    spark = writes.sparkSession
    defs = panels.select("panel_id", "measurement", "tag_key", "agg", "interval_s", "lookback_s")
    p = F.broadcast(defs)
    latest = latest_times(writes, ["measurement", "key"])
    matches = (latest["measurement"] == p["measurement"]) & (p["tag_key"].isNull() | (latest["key"] == p["tag_key"]))
    nows = {
        r["panel_id"]: r["now"]
        for r in latest.join(p, on=matches).groupBy("panel_id").agg(F.unix_micros(F.max("now")).alias("now")).collect()
    }
    rows = [r.asDict() for r in defs.collect() if r["panel_id"] in nows]
    if not rows:
        return spark.createDataFrame([], "panel_id int, series_key string, bucket_start timestamp, value double")
    ranges = []
    condition = None
    for r in rows:
        now = nows[r["panel_id"]]
        start = now - int(r["lookback_s"]) * 1_000_000
        ranges.append((r["panel_id"], r["measurement"], r["tag_key"], r["agg"], r["interval_s"], start, now))
        cond = (
            (F.col("measurement") == r["measurement"])
            & (F.col("ts") >= F.timestamp_micros(F.lit(start)))
            & (F.col("ts") <= F.timestamp_micros(F.lit(now)))
        )
        if r["tag_key"] is not None:
            cond = cond & (F.col("key") == r["tag_key"])
        condition = cond if condition is None else (condition | cond)
    shown = current_points(writes.filter(condition))
    # One row per panel with a point: bounded by the dashboard definition.
    spans = spark.createDataFrame(
        ranges,
        "panel_id int, measurement string, tag_key string, agg string, interval_s int, start_us long, now_us long",
    )
    sp = F.broadcast(spans)
    in_panel = shown.join(
        sp,
        on=(shown["measurement"] == sp["measurement"])
        & (sp["tag_key"].isNull() | (shown["key"] == sp["tag_key"]))
        & (F.unix_micros(shown["ts"]) >= sp["start_us"])
        & (F.unix_micros(shown["ts"]) <= sp["now_us"]),
    ).select("panel_id", "agg", "interval_s", shown["key"], shown["ts"], shown["value"])
    raw = in_panel.filter(F.col("agg") == "raw").select(
        "panel_id", F.col("key").alias("series_key"), F.col("ts").alias("bucket_start"), "value"
    )
    step = F.col("interval_s").cast("long") * F.lit(1_000_000)

    def bucket(us: Column) -> Column:
        return us - F.pmod(us, step)

    means = (
        in_panel.filter(F.col("agg") == "mean")
        .groupBy("panel_id", bucket(F.unix_micros(F.col("ts"))).alias("b"))
        .agg(F.avg("value").alias("value"))
    )
    # Bucket grid per mean panel: lookback / interval buckets, set by the
    # panel definition, not by the data volume.
    grid = spans.filter(F.col("agg") == "mean").select(
        "panel_id", "tag_key", F.explode(F.sequence(bucket(F.col("start_us")), bucket(F.col("now_us")), step)).alias("b")
    )
    mean_rows = grid.join(means, on=["panel_id", "b"], how="left").select(
        "panel_id",
        F.col("tag_key").alias("series_key"),
        F.timestamp_micros(F.col("b")).alias("bucket_start"),
        "value",
    )
    return mean_rows.unionByName(raw)
