"""Rides under way, late changes and line protocol on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.operators.cells import late_changes
from eventflow.operators.fleet import rides_under_way
from eventflow.sources.timeseries import STORED, line_protocol, read_points, write_points


def at(hour, minute=0, second=0):
    return dt.datetime(2024, 1, 1, hour, minute, second)


def test_rides_under_way(spark):
    rides = [
        ("a", 1, 1, at(8, 50), at(9, 10)),
        ("a", 2, 2, at(8, 55), at(9, 0)),  # ends as ride 3 starts
        ("a", 3, 3, at(9, 0), at(9, 5)),
        ("a", 4, 4, at(9, 7), at(9, 7)),  # no duration
        ("a", 5, 5, at(9, 20), at(12, 30)),  # no ride starts or ends in hours 10 and 11
        ("b", 1, 1, at(7, 0), at(9, 59)),  # a later copy doesn't count
    ]
    events = spark.createDataFrame(rides, "file_name string, line_no long, ride_id long, start_time timestamp, end_time timestamp")
    found = sorted(map(tuple, rides_under_way(events).collect()))
    assert found == [(at(8), 2, 2), (at(9), 2, 2), (at(12), 0, 1)]
    assert rides_under_way(events.limit(0)).count() == 0


def test_an_event_is_late_only_for_windows_closed_a_minute_before(spark):
    events = [(7, at(8, 4), None), (7, at(8, 4), at(8, 5, 59)), (7, at(8, 4), at(8, 6)), (8, at(8, 4), None)]
    df = spark.createDataFrame(events, "cell int, event_time timestamp, latest_before timestamp")
    assert [tuple(r) for r in late_changes(df, 60, threshold=3).collect()] == [(7, at(8, 5), 2, 3)]


def test_line_protocol_spells_points_one_way(spark):
    when = dt.datetime(2026, 3, 2, 0, 0, 0, 100999)
    names = [("sensors", "unit 7", 0.025), ("a, b=c", "d,e=f g", 19.0), ("m", "k", -0.0), ("m", "k", 1.5e-7), ("m", "k", 2e22)]
    left_out = [("m", "k", float("nan")), ("m", "k", float("-inf")), ("", "k", 1.0), ("m", "", 1.0), ("m\\", "k", 1.0), ("m", "k\n", 1.0), ("m\rn", "k", 1.0), ("#m", "k", 1.0)]
    points = spark.createDataFrame([(m, k, when, v) for m, k, v in names + left_out], "measurement string, key string, ts timestamp, value double")
    assert [r["line"] for r in line_protocol(points).collect()] == [
        "sensors,key=unit\\ 7 value=0.025 1772409600100",
        "a\\,\\ b=c,key=d\\,e\\=f\\ g value=19.0 1772409600100",
        "m,key=k value=-0.0 1772409600100",
        "m,key=k value=0.00000015 1772409600100",
        "m,key=k value=20000000000000000000000.0 1772409600100",
    ]


def test_names_come_back_from_the_store_as_written(spark, scratch):
    names = ["", " ", "m", "M", "m ", "a/b=c%", "7", "07"]
    points = spark.createDataFrame([(m, "k", at(8), 1.0, at(9)) for m in names], STORED)
    for _ in range(2):
        write_points(points, None, f"{scratch}/store")
    stored = read_points(spark, f"{scratch}/store")
    assert sorted(r["measurement"] for r in stored.collect()) == sorted(names)
    write_points(points.withColumn("written_at", F.lit(at(10))).withColumn("value", F.lit(2.0)), None, f"{scratch}/store")
    assert read_points(spark, f"{scratch}/store").agg(F.count("*"), F.min("value")).first() == (len(names), 2.0)
