"""Properties that hold for all inputs: exhaustive over the grid, generated
rides, and prefixes of a real ride log."""

from __future__ import annotations

import datetime as dt

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.functions.grid import cell_center_lat, cell_center_lon, cell_of
from eventflow.functions.ridelines import format_ride_line
from eventflow.operators import prediction
from eventflow.plans import rides
from eventflow.sources import rides as ride_source
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_every_cell_centre_falls_back_into_its_cell(spark):
    cells = spark.range(0, 250 * 400).select(F.col("id").cast("int").alias("cell"))
    centres = cells.select("cell", cell_center_lon("cell").alias("lon"), cell_center_lat("cell").alias("lat"))
    wrong = centres.filter(cell_of("lon", "lat") != F.col("cell")).count()
    assert wrong == 0


def f32(x: float) -> float:
    return float(np.float32(x))


coordinate = st.floats(min_value=f32(-74.2), max_value=f32(-73.5), allow_nan=False, width=32)
latitude = st.floats(min_value=f32(40.3), max_value=f32(41.2), allow_nan=False, width=32)
ride = st.tuples(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.booleans(),
    st.integers(min_value=0, max_value=4_000_000_000),
    st.integers(min_value=-86_400, max_value=86_400),
    coordinate,
    latitude,
    coordinate,
    latitude,
    st.integers(min_value=-32768, max_value=32767),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ride, min_size=1, max_size=60))
def test_export_then_ingest_is_the_identity(spark, generated):
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (
            "f",
            i + 1,
            rid,
            is_start,
            base + dt.timedelta(seconds=start),
            base + dt.timedelta(seconds=start + length),
            slon,
            slat,
            elon,
            elat,
            pc,
        )
        for i, (rid, is_start, start, length, slon, slat, elon, elat, pc) in enumerate(generated)
    ]
    events = spark.createDataFrame(
        rows,
        "file_name string, line_no long, ride_id long, is_start boolean, start_time timestamp, end_time timestamp, "
        "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint",
    ).withColumn("passenger_cnt", F.col("passenger_cnt").cast("smallint"))
    lines = events.select("file_name", "line_no", format_ride_line().alias("value"))
    back = ride_source.ride_events(lines).drop("event_time")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in events.collect()], rel=0, abs_=0)


def test_later_events_never_change_a_prediction(spark):
    folder = data_dir("sf0.001")
    features = rides._features(spark, folder)
    full = prediction.predict_online(features)
    times = sorted(r[0] for r in features.select("event_time").distinct().collect())
    for cut in (times[len(times) // 4], times[len(times) // 2]):
        prefix = prediction.predict_online(features.filter(F.col("event_time") <= cut))
        expected = full.filter(F.col("event_time") <= cut).select("file_name", "line_no", "predicted_minutes")
        got = prefix.select("file_name", "line_no", "predicted_minutes")
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], rel=0, abs_=0)


def test_raising_the_threshold_never_adds_rows(spark):
    folder = data_dir("sf0.001")
    lower = {tuple(r) for r in rides.popular_places(spark, folder, threshold=10).collect()}
    higher = {tuple(r) for r in rides.popular_places(spark, folder, threshold=20).collect()}
    assert higher <= lower
