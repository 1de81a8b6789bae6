"""Grid cells of ride events, cell centres and sliding-window cell counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.grid import NYC, Grid, cell_center_lat, cell_center_lon, cell_of

# Sliding window of the popular-places job: 15 minutes, a new one every 5.
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
# Events per window at which a cell counts as popular.
POPULAR_THRESHOLD = 20


def assign_cells(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Add ``pickup_cell`` (start point), ``dropoff_cell`` (end point) and
    ``event_cell`` (pickup for START, dropoff for END)."""
    pickup = cell_of("start_lon", "start_lat", grid)
    dropoff = cell_of("end_lon", "end_lat", grid)
    return (
        rides.withColumn("pickup_cell", pickup)
        .withColumn("dropoff_cell", dropoff)
        .withColumn(
            "event_cell",
            F.when(F.col("is_start"), F.col("pickup_cell")).otherwise(F.col("dropoff_cell")),
        )
    )


def cell_for(location: str) -> F.Column:
    """The cell a counting job places an event in.

    ``event``: pickup for START, dropoff for END; ``pickup``: always the start
    point; ``dropoff``: always the end point."""
    if location == "event":
        return F.col("event_cell")
    if location == "pickup":
        return F.col("pickup_cell")
    if location == "dropoff":
        return F.col("dropoff_cell")
    raise ValueError(f"unknown location {location!r}; use event, pickup or dropoff")


def with_cell_centers(df: DataFrame, cell_col: str = "cell", grid: Grid = NYC) -> DataFrame:
    """Add the centre ``lon`` and ``lat`` (32-bit floats) of each row's cell."""
    return df.withColumn("lon", cell_center_lon(cell_col, grid)).withColumn(
        "lat", cell_center_lat(cell_col, grid)
    )


def sliding_counts(
    events: DataFrame,
    keys: list[str],
    time_col: str = "event_time",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
) -> DataFrame:
    """Count events per key per sliding window; returns ``keys + window_end, cnt``.

    Windows are epoch-aligned and half-open; each event falls in size/slide of
    them. The count is partially aggregated before the shuffle, so a busy cell
    ships one row per window from each task, not its events."""
    window = F.window(F.col(time_col), size, slide)
    return (
        events.groupBy(*keys, window.alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(*keys, F.col("w.end").alias("window_end"), "cnt")
    )


def keep_popular(counts: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Window counts at or above the threshold."""
    return counts.filter(F.col("cnt") >= F.lit(threshold))


def late_changes(events: DataFrame, bound_s: int, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Popular cells per sliding window that had events arriving too late for a
    continuous job: ``cell, window_end, on_time, cnt``.

    ``latest_before`` holds the latest event time on any earlier line. An event is
    late for a window if that is ``bound_s`` seconds or more past the window's end,
    so it can be late for one of its windows and on time for another."""
    placed = events.select("cell", "latest_before", F.window("event_time", WINDOW_SIZE, WINDOW_SLIDE).alias("w"))
    closed = F.unix_micros("latest_before") >= F.unix_micros("w.end") + bound_s * 1_000_000
    counts = placed.groupBy("cell", F.col("w.end").alias("window_end")).agg(
        F.count_if(~F.coalesce(closed, F.lit(False))).alias("on_time"), F.count("*").alias("cnt")
    )
    return keep_popular(counts, threshold).filter("on_time < cnt")
