"""Totals that must hold between jobs, checked on the odd tables (nulls,
repeated rows and keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.plans import rides, text
from tests.conftest import data_dir


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_window_counts_total_three_times_the_cleansed_events(spark):
    folder = data_dir("odd")
    events = rides.ride_cleansing(spark, folder).count()
    assert total(rides.cell_window_counts(spark, folder), "cnt") == 3 * events
    assert total(rides.cell_type_window_counts(spark, folder), "cnt") == 3 * events


def test_outcomes_cover_every_line_once(spark):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/ride_log.parquet").count()
    assert total(rides.ride_log_error_summary(spark, folder), "lines") == lines
    ingested = rides.ride_log_ingest(spark, folder).count()
    assert ingested + rides.ride_log_quarantine(spark, folder).count() == lines
    assert rides.ride_cleansing(spark, folder).count() + rides.ride_box_rejects(spark, folder).count() == ingested


def test_word_counts_total_the_tokens(spark):
    folder = data_dir("odd")
    tokens = text.line_tokens(spark, folder).count()
    assert total(text.word_count(spark, folder), "cnt") == tokens
    assert total(text.word_totals(spark, folder), "cnt") == tokens


def test_one_prediction_per_start(spark):
    folder = data_dir("odd")
    starts = rides.ride_cleansing(spark, folder).filter(F.col("is_start")).count()
    assert rides.travel_time_prediction(spark, folder).count() == starts
    assert rides.travel_time_offline_predict(spark, folder).count() == starts
    assert total(rides.travel_time_prediction_error(spark, folder), "starts") == starts


def test_every_start_has_a_route_beginning_at_step_zero(spark):
    folder = data_dir("sf0.001")
    starts = rides.ride_cleansing(spark, folder).filter(F.col("is_start")).count()
    routes = rides.trip_route_cells(spark, folder)
    assert routes.filter(F.col("step") == 0).count() == starts
