"""Travel-time model and online prediction on hand-ordered trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventflow.operators import prediction

T0 = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Rows of (ride_id, is_start, seconds, distance, minutes) in one cell and bucket."""
    data = [
        ("f", i, rid, is_start, T0 + dt.timedelta(seconds=s), 7, 3, float(x), (float(m) if m is not None else None))
        for i, (rid, is_start, s, x, m) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "file_name string, line_no long, ride_id long, is_start boolean, event_time timestamp, "
        "dropoff_cell int, bucket int, distance_km double, travel_minutes double",
    )


HAND = [
    (1, True, 0, 3, None),   # no data yet
    (2, False, 10, 1, 5),
    (3, True, 20, 3, None),  # one point is not enough
    (4, False, 30, 2, 7),
    (5, True, 40, 3, None),  # slope 19 / 5 = 3.8 through the origin -> 11
]


def test_hand_ordered_predictions(spark):
    out = prediction.predict_online(events(spark, HAND)).orderBy("ride_id")
    assert [r["predicted_minutes"] for r in out.collect()] == [-1, -1, 11]


def test_arrival_order_matches_when_logs_are_in_time_order(spark):
    df = events(spark, HAND)
    by_time = prediction.predict_online(df, order="event_time").select("ride_id", "predicted_minutes")
    by_arrival = prediction.predict_online(df, order="arrival").select("ride_id", "predicted_minutes")
    assert sorted(by_time.collect()) == sorted(by_arrival.collect())


def test_end_before_start_at_equal_times(spark):
    rows = [(2, False, 10, 1, 5), (4, False, 20, 2, 7), (5, True, 20, 3, None)]
    out = prediction.predict_online(events(spark, rows)).collect()
    assert out[0]["predicted_minutes"] == 11


def test_blocks_do_not_change_the_result(spark):
    rows = [(i, i % 3 == 0, i * 900, 1 + i % 5, (None if i % 3 == 0 else 2 + i % 7)) for i in range(1, 200)]
    df = events(spark, rows)
    one_block = prediction.predict_online(df, block_seconds=10**9).select("ride_id", "predicted_minutes")
    many = prediction.predict_online(df, block_seconds=3600).select("ride_id", "predicted_minutes")
    assert sorted(one_block.collect()) == sorted(many.collect())


def test_model_is_a_regression_through_the_origin(spark):
    model = prediction.fit_travel_time(events(spark, HAND)).first()
    assert (model["n"], model["sxx"], model["sxy"]) == (2, 5.0, 19.0)
    assert model["slope"] == 19.0 / 5.0


def test_offline_prediction_uses_the_full_model(spark):
    df = events(spark, HAND)
    model = prediction.fit_travel_time(df)
    out = prediction.predict_offline(df.filter(F.col("is_start")), model).orderBy("ride_id")
    assert [r["predicted_minutes"] for r in out.collect()] == [11, 11, 11]


def test_block_length_shrinks_for_a_busy_cell(spark):
    rows = [(i, False, i % 3600, 1.0, 2.0) for i in range(1, 3001)]
    df = events(spark, rows)
    assert prediction.choose_block_seconds(df, 1.0, target_rows=10_000) == 3600
    assert prediction.choose_block_seconds(df, 1.0, target_rows=1000) == 1200
    small = prediction.predict_online(df.union(events(spark, [(9999, True, 3599, 2.0, None)])), block_seconds=60)
    assert small.first()["predicted_minutes"] == 4


def test_a_hot_cell_is_cut_into_bounded_blocks(spark):
    # Made-up trips: cell 7 holds a third of all rows, all within one hour.
    hot = [(i, i % 4 == 0, i % 3600, 1.0 + i % 3, (None if i % 4 == 0 else 5.0)) for i in range(1, 6001)]
    df = events(spark, hot)
    cold = df.withColumn("dropoff_cell", F.col("ride_id") % 1000 + 100).withColumn("ride_id", F.col("ride_id") + 10**6)
    both = df.unionByName(cold).unionByName(cold.withColumn("ride_id", F.col("ride_id") + 10**6))
    target = 1000
    seconds = prediction.choose_block_seconds(both, 1.0, target_rows=target)
    blocks = both.groupBy("dropoff_cell", "bucket", F.floor(F.unix_seconds("event_time") / seconds)).count()
    assert blocks.agg(F.max("count")).first()[0] <= 2 * target
    whole = prediction.predict_online(both, block_seconds=10**9).select("ride_id", "predicted_minutes")
    split = prediction.predict_online(both, block_seconds=seconds).select("ride_id", "predicted_minutes")
    assert sorted(whole.collect()) == sorted(split.collect())
