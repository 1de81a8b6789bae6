"""Streaming jobs equal their batch forms, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from eventflow.plans import rides, series, streams, text, topics
from eventflow.sources import rides as ride_source
from eventflow.streaming import rides as ride_streams
from eventflow.streaming.common import Run, read_batches
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def same(a, b):
    assert_same_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], rel=0, abs_=0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_jobs_equal_batch_jobs(spark, scale):
    folder = data_dir(scale)
    same(streams.ride_cleansing_stream(spark, folder), rides.ride_cleansing(spark, folder))
    same(streams.ride_topic_stream_ingest(spark, folder), topics.ride_topic_decode(spark, folder))
    same(streams.series_upsert_stream(spark, folder), series.series_current(spark, folder))
    same(streams.word_count_stream(spark, folder), text.word_count(spark, folder))
    same(streams.travel_time_prediction_stream(spark, folder), rides.travel_time_prediction_arrival(spark, folder))


def split_log(spark, folder, out):
    """Lay the ride log out as one Parquet file per log file, in name order."""
    log = spark.read.parquet(f"{folder}/ride_log.parquet")
    names = sorted(r[0] for r in log.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        log.filter(F.col("file_name") == name).coalesce(1).write.parquet(f"{out}/part-{i:05d}")
    return len(names)


def test_prediction_survives_a_restart(spark, scratch):
    """Half of the files arrive after the job was stopped; it is started anew."""
    folder = data_dir("sf0.001")
    arriving = f"{scratch}/arriving"
    files = split_log(spark, folder, f"{scratch}/all")
    run = Run(until_caught_up=True, max_files_per_trigger=6)
    for some in (range(files // 2), range(files // 2, files)):
        for i in some:
            shutil.copytree(f"{scratch}/all/part-{i:05d}", f"{arriving}/part-{i:05d}")
        events = ride_source.ride_events(ride_streams.ride_log_stream(spark, f"{arriving}/*", run))
        ride_streams.prediction_stream(events, f"{scratch}/out", f"{scratch}/ck", run)
    restarted = spark.read.parquet(f"{scratch}/out").select("ride_id", "predicted_minutes")
    same(restarted, rides.travel_time_prediction_arrival(spark, folder))


def test_cleansing_restart_emits_each_line_once(spark, scratch):
    folder = data_dir("sf0.001")
    files = split_log(spark, folder, f"{scratch}/all")
    run = Run(until_caught_up=True, max_files_per_trigger=3)
    arriving = f"{scratch}/arriving"
    for step in (files // 3, files):
        for i in range(step):
            target = f"{arriving}/part-{i:05d}"
            if not os.path.exists(target):
                shutil.copytree(f"{scratch}/all/part-{i:05d}", target)
        lines = ride_streams.ride_log_stream(spark, f"{arriving}/*", run)
        ride_streams.cleanse_stream(lines, f"{scratch}/out", f"{scratch}/ck", run)
    got = read_batches(spark, f"{scratch}/out/events").drop("batch")
    same(got, rides.ride_cleansing(spark, folder))
    quarantined = read_batches(spark, f"{scratch}/out/quarantine").drop("batch")
    same(quarantined, ride_source.ride_quarantine(spark.read.parquet(f"{folder}/ride_log.parquet")))


def split_by(spark, df, column_expr, out):
    """Lay a table out as one Parquet file per value of an expression, in order."""
    keyed = df.withColumn("_part", column_expr)
    parts = sorted(r[0] for r in keyed.select("_part").distinct().collect())
    for i, part in enumerate(parts):
        keyed.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{out}/part-{i:05d}")
    return len(parts)


def test_series_store_over_many_batches(spark, scratch):
    from eventflow.plans.streams import SERIES_SCHEMA
    from eventflow.sources.timeseries import read_points
    from eventflow.streaming.common import file_stream
    from eventflow.streaming.series import upsert_stream

    folder = data_dir("odd")
    writes = spark.read.parquet(f"{folder}/series_points.parquet")
    split_by(spark, writes, F.date_trunc("hour", "written_at"), f"{scratch}/in")
    run = Run(until_caught_up=True, max_files_per_trigger=4)
    upsert_stream(file_stream(spark, f"{scratch}/in/*", SERIES_SCHEMA, run), f"{scratch}/store", f"{scratch}/ck", run)
    same(read_points(spark, f"{scratch}/store"), series.series_current(spark, folder))


def test_word_counts_over_many_batches(spark, scratch):
    from eventflow.plans.streams import TEXT_SCHEMA
    from eventflow.streaming.common import file_stream
    from eventflow.streaming.text import read_word_counts, word_count_stream

    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/text_lines.parquet")
    split_by(spark, lines, F.date_trunc("hour", "arrival_time"), f"{scratch}/in")
    run = Run(until_caught_up=True, max_files_per_trigger=1)
    word_count_stream(file_stream(spark, f"{scratch}/in/*", TEXT_SCHEMA, run), f"{scratch}/out", f"{scratch}/ck", run)
    same(read_word_counts(spark, f"{scratch}/out"), text.word_count(spark, folder))


def test_landing_raw_logs_keeps_line_numbers(spark, scratch):
    import gzip

    folder = data_dir("sf0.001")
    log = spark.read.parquet(f"{folder}/ride_log.parquet").orderBy("file_name", "line_no").collect()
    os.makedirs(f"{scratch}/raw")
    files = {}
    for r in log:
        files.setdefault(r["file_name"], []).append(r["value"])
    for name, values in files.items():
        with gzip.open(f"{scratch}/raw/{os.path.basename(name)}", "wt", encoding="utf-8") as out:
            out.write("\n".join(values) + "\n")
    run = Run(until_caught_up=True, max_files_per_trigger=5)
    ride_streams.land_ride_logs(spark, f"{scratch}/raw", f"{scratch}/lines", f"{scratch}/ck", run)
    landed = read_batches(spark, f"{scratch}/lines").drop("batch")
    expected = spark.createDataFrame(
        [(os.path.basename(r["file_name"]), r["line_no"], r["value"]) for r in log], ride_source.LOG_LINE_SCHEMA
    )
    same(landed, expected)


def test_popular_places_stream_emits_the_closed_batch_windows(spark):
    folder = data_dir("sf0.001")
    got = streams.popular_places_stream(spark, folder)
    latest = rides.ride_log_ingest(spark, folder).agg(F.max("event_time")).first()[0]  # inside the city or not
    cutoff = latest - dt.timedelta(seconds=60)
    expected = rides.popular_places(spark, folder).filter(F.col("window_end") <= F.lit(cutoff))
    assert got.count() > 0
    same(got, expected)


@pytest.mark.parametrize("job, closed_by", [(streams.closed_wave_sums_stream, F.max), (streams.wave_sums_from_topic_stream, F.min)])
def test_topic_wave_sums_streams_equal_closed_batch_windows(spark, job, closed_by):
    """Windows close when the first, or the last, partition has passed them."""
    from eventflow.plans import signals

    folder = data_dir("sf0.01")
    latest = signals.point_topic_decode(spark, folder).groupBy("partition").agg(F.max("ts").alias("ts")).agg(closed_by("ts")).first()[0]
    batch = signals.wave_sums_from_topic(spark, folder)
    window_end = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(4_000_000)) + 4_000_000)
    expected = batch.filter(window_end <= F.lit(latest))
    assert expected.count() > 0
    assert_same_rows([tuple(r) for r in job(spark, folder).collect()], [tuple(r) for r in expected.collect()], rel=1e-9, abs_=1e-9)


def test_days_of_a_table_are_listed_without_reading_it(spark, tmp_path):
    days = [("2013-01-02",), (None,), ("2013-01-01",), ("2013-01-02",)]
    for name, rows, expected in (("some", days, ["2013-01-01", "2013-01-02"]), ("none", [], [])):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, "date string").selectExpr("1 AS n", "cast(date AS date) AS date").write.partitionBy("date").parquet(path)
        spark.sparkContext.setJobGroup(name, "list the days")
        assert streams._stored_days(spark, path) == expected
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup(name)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
