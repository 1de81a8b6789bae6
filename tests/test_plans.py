"""Physical plans: scans read only what a job needs, aggregates shuffle once,
and no Python runs in the batch jobs except the route walk."""

from __future__ import annotations

from eventflow.plans import rides, series, text
from tests.conftest import data_dir


def plan_of(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def hash_shuffles(plan: str) -> int:
    return plan.count("Arguments: hashpartitioning")


def test_popular_places_shuffles_once_and_stays_in_the_jvm(spark):
    plan = plan_of(rides.popular_places(spark, data_dir("sf0.01")))
    assert hash_shuffles(plan) == 1
    assert "partial_count(1)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cleansing_reads_only_the_line_text(spark):
    plan = plan_of(rides.ride_cleansing(spark, data_dir("sf0.01")).select("ride_id"))
    assert "ReadSchema: struct<value:string>" in plan
    assert hash_shuffles(plan) == 0


def test_word_counts_combine_before_the_shuffle(spark):
    plan = plan_of(text.word_count(spark, data_dir("sf0.01")))
    assert hash_shuffles(plan) == 1 and "partial_count(1)" in plan


def test_range_scan_pushes_the_time_range_to_the_scan(spark):
    plan = plan_of(series.series_range_scan(spark, data_dir("sf0.01")))
    scan = plan.split("Scan parquet", 2)[-1].split("\n\n")[0]
    assert "GreaterThanOrEqual(ts" in scan and "LessThanOrEqual(ts" in scan


def test_route_walk_is_the_only_python_in_the_ride_jobs(spark):
    folder = data_dir("sf0.01")
    for job in (rides.travel_time_prediction, rides.ride_event_late_audit, rides.cell_window_counts):
        plan = plan_of(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert "MapInPandas" in plan_of(rides.trip_route_cells(spark, folder))


def test_routes_parse_only_lines_of_starts(spark):
    folder = data_dir("sf0.01")
    for job in (rides.trip_route_cells, rides.trip_route_cells_symmetric, rides.route_cell_traffic):
        scan = plan_of(job(spark, folder)).split("Scan parquet", 2)[-1].split("\n\n")[0]
        assert "StringContains(value,,START,)" in scan
