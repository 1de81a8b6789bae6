"""Route cells: hand-traced walks and a brute-force walker on real trips."""

from __future__ import annotations

import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.functions.grid import Grid, grid_x, grid_y
from eventflow.operators import routes
from eventflow.operators.routes import walk_cells
from eventflow.plans import rides
from tests.conftest import data_dir


def walk_one(sx, sy, ex, ey, symmetric):
    """A plain loop over one trip, written from the stepping rule."""
    if sx <= ex:
        x0, y0, x1, y1 = sx, sy, ex, ey
    else:
        x0, y0, x1, y1 = ex, ey, sx, sy
    slope = (y1 - y0) / (x1 - x0 + 1e-8)
    x, y = x0, y0
    cells = [x + 250 * y]
    while x < x1 or y != y1:
        d = (x - x0 + 0.5) * slope + y0
        if slope > 0:
            v = d - 0.5
            if abs(v - y) < 0.05:
                x, y = x + 1, y + 1
            elif v < y:
                x += 1
            else:
                y += 1
        else:
            v = d + 0.5
            near = abs(v - y) < 0.05
            if near:
                x, y = x + 1, y - 1
            if not (symmetric and near):
                if v > y:
                    x += 1
                else:
                    y -= 1
        cells.append(x + 250 * y)
    return cells


@pytest.mark.parametrize(
    "start, end, default, symmetric",
    [
        ((0, 0), (0, 0), [0], [0]),
        ((0, 0), (3, 0), [0, 1, 2, 3], [0, 1, 2, 3]),
        ((3, 0), (0, 0), [0, 1, 2, 3], [0, 1, 2, 3]),
        ((0, 0), (0, 2), [0, 250, 500], [0, 250, 500]),
        ((0, 0), (2, 1), [0, 1, 251, 252], [0, 1, 251, 252]),
        ((0, 0), (2, 2), [0, 251, 502], [0, 251, 502]),
        ((0, 1), (1, 0), [250, 2], [250, 1]),
        ((0, 2), (2, 0), [500, 252, 2], [500, 251, 2]),
    ],
)
def test_hand_traced_routes(start, end, default, symmetric):
    args = [np.array([v]) for v in (*start, *end)]
    assert walk_cells(*args, 250, False)[0].tolist() == default
    assert walk_cells(*args, 250, True)[0].tolist() == symmetric
    assert walk_one(*start, *end, False) == default


@pytest.mark.parametrize("symmetric", [False, True])
def test_route_cells_match_a_plain_walk(spark, symmetric):
    folder = data_dir("sf0.001")
    starts = rides.ride_cleansing(spark, folder).filter(F.col("is_start"))
    ends = starts.select(
        "file_name",
        "line_no",
        grid_x("start_lon").alias("sx"),
        grid_y("start_lat").alias("sy"),
        grid_x("end_lon").alias("ex"),
        grid_y("end_lat").alias("ey"),
    ).collect()
    job = rides.trip_route_cells_symmetric if symmetric else rides.trip_route_cells
    got = {}
    for r in job(spark, folder).collect():
        got.setdefault((r["file_name"], r["line_no"]), []).append((r["step"], r["cell"]))
    for r in ends:
        expected = walk_one(r["sx"], r["sy"], r["ex"], r["ey"], symmetric)
        assert [c for _, c in sorted(got[(r["file_name"], r["line_no"])])] == expected


def test_traffic_counts_distinct_rides(spark):
    folder = data_dir("sf0.001")
    walked = rides.trip_route_cells(spark, folder)
    expected = {r[0]: r[1] for r in walked.groupBy("cell").agg(F.countDistinct("ride_id")).collect()}
    got = {r["cell"]: r["rides"] for r in rides.route_cell_traffic(spark, folder).collect()}
    assert got == expected


def made_up_rides(spark):
    """Rides made up for the tests: a start line that comes again, a ride with two
    routes, and one across the whole grid that passes some cells' numbers twice."""
    rows = [
        ("a", 1, 1, -74.0, 40.9, -73.9, 40.8),
        ("b", 1, 1, -74.0, 40.9, -73.9, 40.8),
        ("a", 2, 2, -74.0, 40.9, -73.9, 40.8),
        ("a", 3, 2, -74.0, 40.9, -73.8, 40.85),
        ("a", 4, 3, -74.0499, 40.80, -73.7, 40.802),
        ("a", 5, 4, -74.0, 40.7, -74.0, 40.7),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no long, ride_id long, start_lon double, start_lat double, end_lon double, end_lat double")


def test_only_rides_with_several_routes_are_told_apart(spark):
    rides_ = made_up_rides(spark)
    once = routes.distinct_routes(rides_)
    assert sorted((r["ride_id"], r["several"]) for r in once.collect()) == [(1, False), (2, True), (2, True), (3, False), (4, False)]
    walked = routes.route_cells(rides_)
    expected = {r[0]: r[1] for r in walked.groupBy("cell").agg(F.countDistinct("ride_id")).collect()}
    got = routes.route_cell_traffic(routes.route_cells(once, columns=("ride_id", "several"), steps=False))
    assert {r["cell"]: r["rides"] for r in got.collect()} == expected
    assert {r["cell"]: r["rides"] for r in routes.route_cell_traffic(walked).collect()} == expected


@pytest.mark.parametrize("symmetric", [False, True])
def test_python_returns_one_row_per_trip(spark, symmetric):
    walked = routes.route_cells(made_up_rides(spark), symmetric=symmetric)
    plan = walked._jdf.queryExecution().executedPlan().toString()
    assert 0 <= plan.index("Generate posexplode") < plan.index("MapInPandas")
    assert walked.filter("step = 0").count() == 6


@pytest.mark.parametrize("symmetric", [False, True])
def test_long_routes_take_no_more_calls_than_short_ones(symmetric):
    def calls(*trip):
        made = []
        sys.setprofile(lambda frame, event, arg: made.append(event))
        try:
            walk_cells(*(np.array([v]) for v in trip), 250, symmetric)
        finally:
            sys.setprofile(None)
        return len(made)

    assert calls(0, 300, 240, 7) <= calls(0, 3, 2, 2) + 10


@pytest.mark.parametrize("symmetric", [False, True])
def test_lines_of_every_slope_match_a_plain_walk(symmetric):
    trips = [(dx % 7, 200, dx % 7 + dx, 200 + dy) for dx in (*range(24), 100, 243) for dy in range(-45, 46)]
    trips += [(ex, ey, sx, sy) for sx, sy, ex, ey in trips[::5]]
    walked = walk_cells(*np.array(trips).T, 250, symmetric)
    assert [w.tolist() for w in walked] == [walk_one(*trip, symmetric) for trip in trips]


def test_cells_crossed_twice_are_listed_once_without_steps(spark):
    # Rows of 100 cells are narrower than the longest route, so numbers come again.
    narrow = Grid(columns=100)
    walked = routes.route_cells(made_up_rides(spark), narrow).select("file_name", "line_no", "cell").collect()
    once = routes.route_cells(made_up_rides(spark), narrow, steps=False).select("file_name", "line_no", "cell").collect()
    assert len(walked) > len(once)
    assert sorted(once) == sorted(set(walked))


def test_every_start_of_a_cleansed_ride_is_walked(spark, tmp_path):
    # Log lines made up for the test: starts, with trailing commas too, an end and broken lines.
    good = "START,2026-03-02 00:00:23,2026-03-02 00:05:43,-73.88,40.74,-73.87,40.75,1"
    values = [f"1,{good}", f"2,{good},,", "3," + good.replace("START", "END"), f"4 ,{good}", f"5,END,{good}", "START", None]
    log = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    log.write.parquet(str(tmp_path / "ride_log.parquet"))
    expected = rides.ride_cleansing(spark, str(tmp_path)).filter("is_start").select("line_no", "ride_id").collect()
    walked = rides.trip_route_cells(spark, str(tmp_path)).filter("step = 0").select("line_no", "ride_id").collect()
    assert sorted(walked) == sorted(expected) == [(0, 1), (1, 2)]
