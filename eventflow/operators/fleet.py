"""How many rides are under way at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.cells import WINDOW_SIZE, WINDOW_SLIDE


def rides_under_way(events: DataFrame) -> DataFrame:
    """``hour, started, peak`` for every hour in which a ride starts or ends: the
    rides that start in it, and the most that are under way at any one instant.

    A ride has the times of its first event in log order, and is under way from its
    start up to, but not including, its end. Rides that don't end after they start
    are left out.

    Starts and ends are summed by instant, then scanned hour by hour. Only one row
    per hour is carried from one hour to the next, in a single task."""
    first = F.min_by(F.struct("start_time", "end_time"), F.struct("file_name", "line_no"))
    rides = events.groupBy("ride_id").agg(first.alias("r")).select("r.*").filter("end_time > start_time")

    def change(at, by: int, started: int):
        return F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(started).alias("started"))

    ends = [F.col("start_time"), F.col("end_time")]
    # An hour's first instant counts too, with the rides begun before it.
    changes = F.array(change(ends[0], 1, 1), change(ends[1], -1, 0), *(change(F.date_trunc("hour", t), 0, 0) for t in ends))
    instants = rides.select(F.explode(changes).alias("c")).groupBy("c.at").agg(F.sum("c.change").alias("change"), F.sum("c.started").alias("started"))
    hourly = instants.withColumn("hour", F.date_trunc("hour", "at"))
    within = hourly.withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    hours = within.groupBy("hour").agg(F.sum("started").alias("started"), F.sum("change").alias("change"), F.max("level").alias("level"))
    before = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return hours.select("hour", "started", (before + F.col("level")).alias("peak"))


def taxis_due(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """``cell, window_start, due, arrived`` per dropoff cell and sliding window: rides
    predicted to end in the window, and those that did.

    Only rides that started before the window count, as no others are known by then.
    ``starts`` have ``predicted_minutes``, negative where there is no prediction. Both
    counts come from one aggregation, combined before its shuffle."""
    due_at = F.timestamp_micros(F.unix_micros("start_time") + F.col("predicted_minutes").cast("long") * 60_000_000)
    predicted = starts.filter("predicted_minutes >= 0").select("dropoff_cell", "start_time", due_at.alias("at"), F.lit(True).alias("is_due"))
    ended = ends.select("dropoff_cell", "start_time", F.col("event_time").alias("at"), F.lit(False).alias("is_due"))
    windows = predicted.unionByName(ended).withColumn("window_start", F.window("at", WINDOW_SIZE, WINDOW_SLIDE)["start"])
    known = windows.filter("start_time < window_start").groupBy(F.col("dropoff_cell").alias("cell"), "window_start")
    return known.agg(F.count_if("is_due").alias("due"), F.count_if(~F.col("is_due")).alias("arrived"))
