"""Ride parsing, the box, grid cells and trip features on hand-made lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eventflow.functions.grid import cell_center_lat, cell_center_lon, cell_of
from eventflow.operators import cells, cleansing, prediction
from eventflow.sources import rides as ride_source

# Ride lines below are made up for the tests; the rejected ones are corrupted on purpose.
GOOD = "1,START,2013-01-01 00:00:00,2013-01-01 00:30:00,-73.9857,40.7484,-73.7781,40.6413,2"


def lines(spark, values):
    return spark.createDataFrame(
        [("f.log", i + 1, v) for i, v in enumerate(values)], ride_source.LOG_LINE_SCHEMA
    )


def reasons(spark, values):
    parsed = ride_source.parse_ride_log(lines(spark, values)).orderBy("line_no")
    return [r["reason"] for r in parsed.collect()]


def test_valid_lines_load_with_swapped_end_times(spark):
    rows = ride_source.ride_events(
        lines(
            spark,
            [
                GOOD,
                "2,START,2013-01-01 00:01:00,2013-01-01 00:09:00,,,-73.9857,40.7484,1",
                "1,END,2013-01-01 00:30:00,2013-01-01 00:00:00,-73.9857,40.7484,-73.7781,40.6413,2",
                GOOD + ",,,",
                "3,START,2013-01-01 00:02:00,2013-01-01 00:50:00, -73.9857 ,NaN,-74.1745,40.6895,+1",
            ],
        )
    ).orderBy("line_no").collect()
    assert len(rows) == 5
    start, empty, end, trailing, spaced = rows
    assert start["is_start"] and not end["is_start"]
    assert start["start_time"] == end["start_time"] and start["end_time"] == end["end_time"]
    assert end["event_time"] == end["end_time"] and start["event_time"] == start["start_time"]
    assert empty["start_lon"] == 0.0 and empty["start_lat"] == 0.0
    assert trailing["ride_id"] == 1
    assert math.isnan(spaced["start_lat"]) and spaced["passenger_cnt"] == 1


@pytest.mark.parametrize(
    "line, reason",
    [
        ("1,START,2013-01-01 00:00:00,2013-01-01 00:30:00,-73.9857,40.7484,-73.7781,40.6413", "field_count"),
        (GOOD + ",x", "field_count"),
        ("", "field_count"),
        (" 1" + GOOD[1:], "ride_id"),
        ("99999999999999999999" + GOOD[1:], "ride_id"),
        (GOOD.replace("START", "start"), "event_type"),
        (GOOD.replace("2013-01-01 00:00:00", "2013-13-01 00:00:00"), "time"),
        (GOOD.replace("2013-01-01 00:00:00", "2013-01-01T00:00:00"), "time"),
        (GOOD.replace("-73.9857", "abc"), "coordinate"),
        (GOOD.replace("-73.9857", "1e"), "coordinate"),
        (GOOD.replace("-73.9857", "Infinity"), "coordinate"),
        (GOOD.replace("-73.9857", "1.5f"), "coordinate"),
        (GOOD.replace("-73.9857", " "), "coordinate"),
        (GOOD[:-1] + "40000", "passenger_cnt"),
        (GOOD[:-1] + " 2", "passenger_cnt"),
        (GOOD[:-2] + ",", "field_count"),
    ],
)
def test_rejected_lines_name_the_first_rule_broken(spark, line, reason):
    assert reasons(spark, [line]) == [reason]


def test_coordinates_may_have_an_exponent(spark):
    values = [GOOD.replace("-73.9857", c) for c in ("-7.4e1", "\t-740E-1 ")]
    assert [r["start_lon"] for r in ride_source.ride_events(lines(spark, values)).collect()] == [-74.0, -74.0]


def test_ingest_and_quarantine_partition_the_lines(spark):
    values = [GOOD, "", "junk", GOOD.replace("START", "start"), GOOD]
    df = lines(spark, values)
    assert ride_source.ride_events(df).count() + ride_source.ride_quarantine(df).count() == len(values)


def test_box_keeps_bounds_as_doubles(spark):
    base = "1,START,2013-01-01 00:00:00,2013-01-01 00:30:00,{},{},-73.9,40.7,1"
    cases = {
        ("-73.9", "40.5"): True,
        ("-73.9", "41.0"): True,
        ("-73.7", "40.7"): False,  # the float nearest -73.7 lies just east of the double bound
        ("-74.05", "40.7"): False,
        ("NaN", "40.7"): False,
        ("0.0", "40.7"): False,
    }
    df = ride_source.ride_events(lines(spark, [base.format(*k) for k in cases]))
    kept = {r["line_no"] for r in cleansing.cleanse_rides(df).collect()}
    assert kept == {i + 1 for i, v in enumerate(cases.values()) if v}
    rejects = cleansing.box_rejects(df).select("outside").distinct().collect()
    assert [r[0] for r in rejects] == ["start"]


@pytest.mark.parametrize(
    "lon, lat, cell, c_lon, c_lat",
    [
        (-73.9857, 40.7484, 50295, -73.9863, 40.748123),
        (-73.7781, 40.6413, 71694, -73.7777, 40.641876),
        (-74.0499, 41.0, 0, -74.0493, 40.999374),
        (-73.7001, 40.5001, 99999, -73.7007, 40.500626),
        (-73.9857, 40.5, 100045, -73.9863, 40.499374),
    ],
)
def test_cells_and_centres(spark, lon, lat, cell, c_lon, c_lat):
    df = spark.createDataFrame([(lon, lat)], "lon float, lat float")
    row = df.select(cell_of("lon", "lat").alias("c")).select(
        "c", cell_center_lon("c").alias("x"), cell_center_lat("c").alias("y")
    ).first()
    assert row["c"] == cell
    assert row["x"] == pytest.approx(c_lon, abs=1e-5) and row["y"] == pytest.approx(c_lat, abs=1e-5)
    back = spark.createDataFrame([(row["x"], row["y"])], "lon float, lat float")
    assert back.select(cell_of("lon", "lat")).first()[0] == cell


@pytest.mark.parametrize(
    "start, end, dist, true_dist, direction, bucket",
    [
        ((-73.9857, 40.7484), (-73.7781, 40.6413), 25.352417, 21.001509, 206, 4),
        ((-73.9, 40.6), (-73.9, 40.7), 11.025252, 11.025252, 89, 1),
        ((-74.0, 40.7), (-73.9, 40.7), 10.915879, 8.358303, 179, 3),
        ((-73.9, 40.8), (-73.9, 40.7), 11.024832, 11.024832, 269, 5),
        ((-73.8, 40.7), (-73.9, 40.7), 10.915879, 8.358303, 359, 7),
        ((-73.9, 40.7), (-73.9, 40.7), 0.0, 0.0, 359, 7),
    ],
)
def test_trip_features(spark, start, end, dist, true_dist, direction, bucket):
    df = spark.createDataFrame(
        [(start[0], start[1], end[0], end[1])], "start_lon float, start_lat float, end_lon float, end_lat float"
    ).withColumn("start_time", F.lit(None).cast("timestamp")).withColumn("end_time", F.lit(None).cast("timestamp"))
    row = prediction.trip_features(df).first()
    assert row["distance_km"] == pytest.approx(dist, abs=1e-5)
    assert row["distance_true_km"] == pytest.approx(true_dist, abs=1e-5)
    assert (row["direction"], row["bucket"]) == (direction, bucket)


def test_threshold_on_sliding_windows(spark):
    base = "{},START,2013-01-01 00:05:00,2013-01-01 00:30:00,-73.9857,40.7484,-73.9857,40.7484,1"
    for n, expected in ((20, 3), (19, 0)):
        events = cleansing.cleanse_rides(ride_source.ride_events(lines(spark, [base.format(i) for i in range(n)])))
        placed = cells.assign_cells(events).withColumn("cell", F.col("event_cell"))
        popular = cells.keep_popular(cells.sliding_counts(placed, ["cell"]))
        ends = sorted(r["window_end"].strftime("%H:%M") for r in popular.collect())
        assert len(ends) == expected
        if expected:
            assert ends == ["00:10", "00:15", "00:20"]


def test_sliding_counts_total_three_times_the_events(spark):
    values = [
        f"{i},{'START' if i % 2 else 'END'},2013-01-01 0{i % 10}:{i % 60:02d}:00,2013-01-01 0{i % 10}:{i % 60:02d}:30,"
        f"-73.9{i % 10},40.7{i % 7},-73.8,40.6,1"
        for i in range(200)
    ]
    events = cells.assign_cells(ride_source.ride_events(lines(spark, values))).withColumn("cell", F.col("event_cell"))
    total = cells.sliding_counts(events, ["cell"]).agg(F.sum("cnt")).first()[0]
    assert total == 3 * 200


def test_export_then_ingest_is_the_identity(spark, scratch):
    from eventflow.functions.ridelines import format_ride_line
    from eventflow.sources.sinks import write_lines

    values = [
        GOOD,
        "1,END,2013-01-01 00:30:00,2013-01-01 00:00:00,-73.9857,40.7484,-73.7781,40.6413,2",
        "7,START,2013-01-01 00:02:00,2013-01-01 00:50:00,-73.90000152,40.6015625,-73.80,40.70,-3",
    ]
    events = ride_source.ride_events(lines(spark, values))
    exported = events.select("file_name", "line_no", format_ride_line().alias("value"))
    write_lines(exported, f"{scratch}/lines", compression="gzip")
    reread = ride_source.read_ride_log_files(spark, f"{scratch}/lines")
    again = ride_source.ride_events(reread).drop("file_name", "line_no")
    cols = list(again.columns)
    assert sorted(again.collect()) == sorted(events.select(*cols).collect())
    assert "-73.9,40.601562" in exported.orderBy("line_no").collect()[2]["value"]


def test_strict_mode_fails_on_a_malformed_line(spark):
    with pytest.raises(Exception, match="malformed ride line f.log:2"):
        ride_source.ride_events(lines(spark, [GOOD, "junk"]), on_error="fail").collect()
    assert ride_source.ride_events(lines(spark, [GOOD]), on_error="fail").count() == 1


def test_one_pass_ingest_writes_events_and_quarantine(spark, scratch):
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    log = spark.read.parquet(f"{data_dir('odd')}/ride_log.parquet")
    ride_source.ingest_ride_log(log, f"{scratch}/ingested")
    events = ride_source.read_ingested_events(spark, f"{scratch}/ingested")
    rejected = ride_source.read_quarantine(spark, f"{scratch}/ingested")
    assert_same_rows([tuple(r) for r in events.collect()], [tuple(r) for r in ride_source.ride_events(log).collect()], rel=0, abs_=0)
    assert_same_rows(
        [tuple(r) for r in rejected.collect()], [tuple(r) for r in ride_source.ride_quarantine(log).collect()], rel=0, abs_=0
    )
    assert events.count() + rejected.count() == log.count()


def test_late_audit_does_not_depend_on_the_block_size(spark):
    from eventflow.operators import audits
    from tests.conftest import data_dir

    events = ride_source.ride_events(spark.read.parquet(f"{data_dir('odd')}/ride_log.parquet"))
    results = [sorted(audits.late_events(events, block_rows=b).collect()) for b in (1, 7, 1 << 20)]
    assert results[0] and results[0] == results[1] == results[2]
