"""Results don't depend on how inputs are split into files, nor on stopped writes."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from eventflow.__main__ import main
from eventflow.functions.points import format_point, parse_point
from eventflow.plans import rides, streams, text
from eventflow.sources.rides import read_quarantine, read_ride_log_files
from eventflow.sources.timeseries import STORED, read_points, write_points
from tests.conftest import data_dir


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("dealt", ["turns", "ranges"])
def test_streams_over_four_files_equal_the_batch_jobs(spark, scratch, dealt):
    folder = data_dir("sf0.001")
    for name, order in (("text_lines", ["arrival_time"]), ("ride_log", ["file_name", "line_no"])):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        four = table.repartition(4) if dealt == "turns" else table.repartitionByRange(4, *order)
        four.write.parquet(f"{scratch}/{name}.parquet")
    assert rows(streams.word_count_stream(spark, scratch)) == rows(text.word_count(spark, folder))
    expected = rides.travel_time_prediction_arrival(spark, folder).select("ride_id", "predicted_minutes")
    assert rows(streams.travel_time_prediction_stream(spark, scratch)) == rows(expected)


def test_streams_keep_malformed_lines(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "new_work_dir", lambda _, name: f"{scratch}/{name}")
    folder = data_dir("sf0.001")
    for job in (streams.popular_places_stream, streams.travel_time_prediction_stream):
        job(spark, folder)
    kept = [f"{scratch}/{work}/log" for work in os.listdir(scratch)]
    expected = rows(rides.ride_log_quarantine(spark, folder))
    assert len(kept) == 2 and expected
    assert all(rows(read_quarantine(spark, path)) == expected for path in kept)


def point(spark, value, written):
    at = dt.datetime(2024, 1, 1, 5)
    return spark.createDataFrame([("m", "k", at, value, at + dt.timedelta(seconds=written))], STORED)


def test_a_store_starts_with_an_empty_batch(spark, scratch):
    write_points(spark.createDataFrame([], STORED), None, f"{scratch}/store")
    assert read_points(spark, f"{scratch}/store").count() == 0
    write_points(point(spark, 1.0, 0), None, f"{scratch}/store")
    assert [r["value"] for r in read_points(spark, f"{scratch}/store").collect()] == [1.0]


def test_a_stopped_write_is_finished_by_the_next(spark, scratch):
    store = f"{scratch}/store"
    write_points(point(spark, 1.0, 0), None, store)
    # Made up: what a write leaves that stopped before it replaced partitions.
    lost = point(spark, 2.0, 5).withColumn("ts", F.col("ts") + F.expr("interval 1 hour"))
    lost.withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts")).write.parquet(f"{store}_staging/batch-0-lost")
    write_points(point(spark, 3.0, 9), None, store)
    assert sorted(r["value"] for r in read_points(spark, store).collect()) == [2.0, 3.0]
    write_points(point(spark, 4.0, 10), None, store)
    assert sorted(r["value"] for r in read_points(spark, store).collect()) == [2.0, 4.0]


def test_points_read_back_what_was_printed(spark):
    values = [0.00025, 1e300, -5e-324, 0.1, 12345678.9, 0.0, float("inf"), float("-inf")]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), v) for v in values], "ts timestamp, value double")
    assert [r[0] for r in df.select(parse_point(format_point())["value"]).collect()] == values
    odd = spark.createDataFrame([("(-9223372036854775808,0.5)",)], "t string")
    assert odd.select(parse_point(F.col("t"))).first()[0] is None


def test_logs_of_the_same_name_are_numbered_apart(spark, scratch):
    for day in (1, 2):
        os.makedirs(f"{scratch}/day={day}")
        with gzip.open(f"{scratch}/day={day}/00.gz", "wt") as out:
            out.write("a\nb\nc\n")
    lines = read_ride_log_files(spark, scratch)
    assert sorted((r["line_no"], r["value"]) for r in lines.collect()) == [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "c")]


def test_lines_of_a_split_file_are_numbered_through(spark, scratch):
    with open(f"{scratch}/log.txt", "w") as out:
        out.writelines(f"{k}\n" for k in range(1, 5001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        lines = read_ride_log_files(spark, f"{scratch}/log.txt")
        assert all(str(r["line_no"]) == r["value"] for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_the_command_line_takes_raw_logs(spark, scratch):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/ride_log.parquet").select("value")
    # Two folders with a file of the same name each.
    for day, half in enumerate(lines.randomSplit([0.5, 0.5], seed=1)):
        os.makedirs(f"{scratch}/logs/day={day}")
        with gzip.open(f"{scratch}/logs/day={day}/00.gz", "wt") as out:
            out.writelines(r["value"] + "\n" for r in half.collect())
    main(["popular_places", f"{scratch}/logs", f"{scratch}/out", "--raw-logs"])
    expected = rows(rides.popular_places(spark, folder))
    assert expected and rows(spark.read.parquet(f"{scratch}/out")) == expected
