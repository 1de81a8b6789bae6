"""Minute rollups follow their store, and answer long ranges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.operators.rollups import minute_rollups, range_means
from eventflow.sources.rollups import read_rollups, update_rollups
from eventflow.sources.timeseries import STORED, read_points

AT = dt.datetime(2024, 1, 1, 23, 58)


def writes(spark, *rows):
    """Rows of (key, second, value, second written)."""
    at = [AT + dt.timedelta(seconds=s) for s in range(600)]
    return spark.createDataFrame([("m", k, at[s], v, at[w]) for k, s, v, w in rows], STORED)


def test_rollups_follow_rewrites_and_late_writes(spark, scratch):
    paths = f"{scratch}/store", f"{scratch}/rollups"
    first = writes(spark, ("a", 0, 1.0, 1), ("a", 30, 2.0, 31), ("a", 130, 5.0, 131), ("b", 0, None, 1))
    second = writes(spark, ("a", 30, 7.0, 140), ("a", 59, 1.0, 141), ("b", 61, 4.0, 142))
    for batch, rows in enumerate([first, second, first]):
        update_rollups(rows, *paths, batch % 2)
    got = {(r["key"], r["minute"].minute): (r["points"], r["total"]) for r in read_rollups(spark, paths[1]).collect()}
    assert got == {("a", 58): (3, 9.0), ("a", 0): (1, 5.0), ("b", 59): (1, 4.0)}
    assert sorted(minute_rollups(read_points(spark, paths[0])).collect()) == sorted(read_rollups(spark, paths[1]).collect())


@pytest.mark.parametrize("start, end", [(0, 599), (17, 431), (60, 119), (61, 62), (30, 70), (59, 60)])
def test_means_of_a_range_equal_those_of_its_points(spark, start, end):
    points = writes(spark, *((k, s, float(s % 7), s) for k in "ab" for s in range(0, 600, 3)))
    low, high = (int((AT + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) for s in (start, end))
    got = range_means(minute_rollups(points), points, 120, low, high).collect()
    inside = points.filter(F.unix_micros("ts").between(low, high))
    expected = inside.groupBy("measurement", "key", F.window("ts", "2 minutes")["start"].alias("bucket_start")).agg(F.avg("value").alias("mean"))
    assert {r[:3]: pytest.approx(r[3]) for r in expected.collect()} == {r[:3]: r[3] for r in got}


def test_ranges_need_buckets_of_whole_minutes(spark):
    with pytest.raises(ValueError):
        range_means(None, None, 90, 0, 1)
