"""Travel-time prediction: a per-cell, per-direction regression through the origin.

Each (dropoff cell, direction bucket) keeps ``n``, ``sxx = sum(x^2)`` and
``sxy = sum(x*y)`` with ``x`` the trip distance in km and ``y`` its minutes.
A finished trip (END event) adds to them; a starting trip (START event) is
predicted as ``trunc(sxy / sxx * x)``, or -1 while ``n < 2`` or ``sxx = 0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.grid import NYC, Grid, cell_of
from eventflow.functions.trips import (
    bucket_of,
    direction,
    distance_km,
    travel_minutes,
    truncate_to_int,
)
from eventflow.operators.scans import running_sums

# Rows one block of the ordered scan should hold at most.
BLOCK_TARGET_ROWS = 1 << 20
# Prediction for a start whose model has too little data.
NO_PREDICTION = -1
# Time block (seconds) that splits a busy cell's ordered scan across tasks.
SCAN_BLOCK_SECONDS = 3600


def trip_features(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Add ``dropoff_cell``, ``distance_km``, ``distance_true_km``,
    ``direction``, ``bucket`` and ``travel_minutes`` to ride events."""
    return (
        rides.withColumn("dropoff_cell", cell_of("end_lon", "end_lat", grid))
        .withColumn("distance_km", distance_km())
        .withColumn("distance_true_km", distance_km(true_scale=True))
        .withColumn("direction", direction())
        .withColumn("bucket", bucket_of(F.col("direction")))
        .withColumn("travel_minutes", travel_minutes())
    )


def _slope(n: F.Column, sxx: F.Column, sxy: F.Column) -> F.Column:
    return F.when((n >= 2) & (sxx != 0), sxy / sxx)


def fit_travel_time(features: DataFrame) -> DataFrame:
    """Fit the model on finished trips: one row per (cell, bucket) with
    ``n, sxx, sxy`` and ``slope`` (null while n < 2 or sxx = 0).

    Not ``regr_slope``: that fits an intercept, this line passes the origin."""
    ends = features.filter(~F.col("is_start"))
    x = F.col("distance_km")
    return (
        ends.groupBy(F.col("dropoff_cell").alias("cell"), "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(x * x).alias("sxx"),
            F.sum(x * F.col("travel_minutes")).alias("sxy"),
        )
        .withColumn("slope", _slope(F.col("n"), F.col("sxx"), F.col("sxy")))
    )


def predicted_minutes(n: F.Column, sxx: F.Column, sxy: F.Column, x: F.Column) -> F.Column:
    """The model's prediction for distance ``x`` as a 32-bit int, or -1."""
    return F.when((n < 2) | (sxx == 0), F.lit(NO_PREDICTION)).otherwise(truncate_to_int(sxy / sxx * x))


def predict_online(
    features: DataFrame,
    order: str = "event_time",
    block_seconds: int = SCAN_BLOCK_SECONDS,
    block_lines: int = 1 << 20,
) -> DataFrame:
    """Predict every START from the trips of its (cell, bucket) seen before it.

    ``order="event_time"``: events in event-time order, END before START at
    equal times, then ride id - so a start learns from every trip that ended
    at or before it started. ``order="arrival"``: events in log order
    (file_name, line_no), as a stream consumes them.

    Returns the START rows with ``predicted_minutes`` (and their features).
    Later events never change an earlier prediction."""
    is_end = ~F.col("is_start")
    x = F.col("distance_km")
    sums = {
        "n": F.when(is_end, F.lit(1)).otherwise(F.lit(0)).cast("long"),
        "sxx": F.when(is_end, x * x).otherwise(F.lit(0.0)),
        "sxy": F.when(is_end, x * F.col("travel_minutes")).otherwise(F.lit(0.0)),
    }
    if order == "event_time":
        order_cols = [F.col("event_time"), F.col("is_start"), F.col("ride_id")]
        block = F.floor(F.unix_seconds(F.col("event_time")) / F.lit(block_seconds))
    elif order == "arrival":
        order_cols = [F.col("file_name"), F.col("line_no")]
        block = F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(block_lines)))
    else:
        raise ValueError("order must be 'event_time' or 'arrival'")
    scanned = running_sums(features, ["dropoff_cell", "bucket"], order_cols, block, sums)
    return scanned.filter(F.col("is_start")).withColumn(
        "predicted_minutes", predicted_minutes(F.col("n"), F.col("sxx"), F.col("sxy"), x)
    ).drop("n", "sxx", "sxy")


# The fitted model has at most one row per grid cell and bucket, so its size is
# bounded by the grid (250 x 401 cells x 8 buckets), not by the ride volume.
MODEL_BROADCAST_MAX_ROWS = 1_000_000


def choose_block_seconds(
    sample: DataFrame, fraction: float, target_rows: int = BLOCK_TARGET_ROWS, base_seconds: int = SCAN_BLOCK_SECONDS
) -> int:
    """Length of the time blocks of the event-time scan, from a sample of the
    features: the busiest (cell, bucket) hour, scaled up by the sampling
    fraction, is cut into blocks of about ``target_rows``.

    Like the sample Spark takes to set range-partition bounds, it only shapes
    the work: every row is still scanned and every start predicted."""
    hour = F.floor(F.unix_seconds(F.col("event_time")) / F.lit(base_seconds))
    busiest = (
        sample.groupBy("dropoff_cell", "bucket", hour.alias("h"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.max("rows").alias("rows"))
        .first()
    )
    if busiest is None or busiest["rows"] is None:
        return base_seconds
    estimate = busiest["rows"] / fraction
    if estimate <= target_rows:
        return base_seconds
    return max(1, int(base_seconds * target_rows / estimate))


def _bounded_model(model: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Broadcast a per-(cell, bucket) table when the grid bounds it below
    ``MODEL_BROADCAST_MAX_ROWS``; otherwise leave the join to the planner."""
    rows = grid.columns * (int((grid.north - grid.south) / grid.cell_height) + 2) * 8
    return F.broadcast(model) if rows <= MODEL_BROADCAST_MAX_ROWS else model


def predict_offline(starts: DataFrame, model: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Score START rows against a fitted model (``cell, bucket, slope``):
    ``trunc(slope * x)``, or -1 where the cell has no usable model."""
    slopes = _bounded_model(model.select(F.col("cell").alias("dropoff_cell"), "bucket", "slope"), grid)
    scored = starts.join(slopes, on=["dropoff_cell", "bucket"], how="left")
    return scored.withColumn(
        "predicted_minutes",
        F.when(F.col("slope").isNull(), F.lit(NO_PREDICTION)).otherwise(
            truncate_to_int(F.col("slope") * F.col("distance_km"))
        ),
    )


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Per bucket: ``starts``, ``unpredicted`` (-1) and ``mae`` of the others
    against the trip's actual minutes."""
    predicted = F.col("predicted_minutes") != NO_PREDICTION
    err = F.abs(F.col("predicted_minutes") - F.col("travel_minutes"))
    return predictions.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count(F.when(~predicted, F.lit(1))).alias("unpredicted"),
        F.avg(F.when(predicted, err)).alias("mae"),
    )
