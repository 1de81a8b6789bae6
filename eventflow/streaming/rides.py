"""Streaming ride jobs over arriving ride log files.

Log files arrive as tables of lines ``(file_name, line_no, value)``; each file
is processed once, in the order the file source discovers them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.operators import cells, cleansing, prediction
from eventflow.sources import rides as ride_source
from eventflow.streaming.common import Run, bounded_watermark, file_stream, finish, start, write_batch

# Event-time disorder the windowed jobs wait for before closing a window.
DISORDER_BOUND = "60 seconds"


def ride_log_stream(spark: SparkSession, path: str, run: Run = Run()) -> DataFrame:
    """Stream log-line tables arriving under ``path``."""
    return file_stream(spark, path, ride_source.LOG_LINE_SCHEMA, run)


def land_ride_logs(
    spark: SparkSession, text_path: str, table_path: str, checkpoint: str, run: Run = Run()
) -> StreamingQuery:
    """Turn arriving raw (gzipped) log files into the line table the other
    stream jobs read: each micro-batch's files are numbered line by line and
    stored under the batch id, so a replay rewrites the same rows."""
    reader = spark.readStream.format("text")
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_trigger)
    raw = ride_source.scanned_lines(reader.load(text_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(ride_source.number_lines(batch), table_path, batch_id)

    return finish(start(raw.writeStream.foreachBatch(write), checkpoint, run), run)


def cleanse_stream(lines: DataFrame, out_dir: str, checkpoint: str, run: Run = Run()) -> StreamingQuery:
    """Cleanse arriving lines: cleansed events go to ``out_dir/events``, rejected
    lines to ``out_dir/quarantine``, one folder per micro-batch (idempotent on
    replay). No state is kept, so arrival order does not matter."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ride_source.parse_ride_log(batch).persist()
        try:
            ok = parsed.filter(F.col("reason").isNull()).select(*ride_source.EVENT_COLUMNS)
            write_batch(cleansing.cleanse_rides(ok), f"{out_dir}/events", batch_id)
            write_batch(
                parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "value", "reason"),
                f"{out_dir}/quarantine",
                batch_id,
            )
        finally:
            parsed.unpersist()

    return finish(start(lines.writeStream.foreachBatch(write), checkpoint, run, None), run)


def ingest_stream(lines: DataFrame, path: str, checkpoint: str, run: Run = Run()) -> StreamingQuery:
    """Store arriving lines once each, as typed events or, if malformed, in the
    quarantine: the table that :func:`eventflow.sources.rides.ingest_ride_log` writes."""
    writer = ride_source.with_outcome(lines).writeStream.format("parquet").partitionBy("outcome").option("path", path)
    return finish(start(writer, checkpoint, run), run)


def ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """Stream the typed events that :func:`ingest_stream` stores. What it stored in a
    micro-batch arrives together, so later lines never come before earlier ones."""
    stored = file_stream(spark, path, ride_source.INGESTED_SCHEMA, Run())
    return stored.filter(F.col("outcome") == "ok").select(*ride_source.EVENT_COLUMNS)


def popular_places_stream(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    run: Run = Run(),
    threshold: int = cells.POPULAR_THRESHOLD,
    delay: str = DISORDER_BOUND,
) -> StreamingQuery:
    """Popular places of typed events, each window emitted once when the watermark
    (latest event time minus ``delay``) passes its end. Rows later than that are
    dropped, as the bounded-disorder watermark prescribes.

    All events move the watermark, also those outside the city: ``inline`` keeps
    Spark from moving the box filter below it."""
    timed = bounded_watermark(events, "event_time", delay)
    points = F.struct("is_start", "start_lon", "start_lat", "end_lon", "end_lat")
    inside = cleansing.cleanse_rides(timed.select("event_time", F.inline(F.array(points))))
    placed = cells.assign_cells(inside).withColumn("cell", F.col("event_cell"))
    popular = cells.keep_popular(cells.sliding_counts(placed, ["cell"]), threshold)
    result = cells.with_cell_centers(popular).select("lon", "lat", "window_end", "cnt")
    writer = result.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return finish(start(writer, checkpoint, run), run)


PREDICTION_SCHEMA = "ride_id long, predicted_minutes int, file_name string, line_no long"
MODEL_STATE_SCHEMA = "model array<long>, n array<long>, sxx array<double>, sxy array<double>"

#: Groups of dropoff cells. Python is called once for each in a micro-batch, so they
#: are far fewer than the cells, but enough to occupy a cluster. The number belongs to
#: the checkpoint: a job can't go on with another one.
CELL_GROUPS = 256
SUMS = ["n", "sxx", "sxy"]


def learn_and_predict(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The models of one group of cells over one micro-batch, in arrival order.

    END rows add to the sums of their model; START rows are predicted from the sums of
    everything before them, in earlier micro-batches or in this one."""
    rows = pd.concat(list(chunks), ignore_index=True).sort_values(["file_name", "line_no"], kind="stable", ignore_index=True)
    if rows.empty:
        return
    model, *sums = state.get if state.exists else ([], [], [], [])
    known = pd.DataFrame(dict(zip(SUMS, sums, strict=True)), index=pd.Index(model, dtype="int64"), dtype="float64")
    x, ends = rows["distance_km"], ~rows["is_start"].astype(bool)
    added = pd.DataFrame({"n": 1.0, "sxx": x * x, "sxy": x * rows["travel_minutes"]}).where(ends, 0.0)
    before = known.reindex(rows["model"], fill_value=0.0).to_numpy()
    seen = before + added.groupby(rows["model"]).cumsum()
    latest = seen.groupby(rows["model"]).last()
    known = pd.concat([known[~known.index.isin(latest.index)], latest[latest["n"] > 0]])
    state.update((known.index.tolist(), known["n"].astype("int64").tolist(), known["sxx"].tolist(), known["sxy"].tolist()))
    with np.errstate(divide="ignore", invalid="ignore"):
        minutes = np.trunc(seen["sxy"].to_numpy() / seen["sxx"].to_numpy() * x.to_numpy())
    minutes = np.clip(np.nan_to_num(minutes, nan=0.0), -(2.0**31), 2.0**31 - 1)
    rows["predicted_minutes"] = np.where((seen["n"] < 2) | (seen["sxx"] == 0), prediction.NO_PREDICTION, minutes).astype("int32")
    yield rows.loc[~ends, ["ride_id", "predicted_minutes", "file_name", "line_no"]]


def prediction_stream(events: DataFrame, out_dir: str, checkpoint: str, run: Run = Run()) -> StreamingQuery:
    """Predict travel times as typed events arrive, learning from finished trips in
    arrival order (file_name, line_no).

    The models are Spark's keyed state, stored in the checkpoint with the read
    position: after a restart the job goes on as if it had never stopped, and no
    prediction is lost or emitted twice. A model has its number, ``8 * cell +
    bucket``, and three sums, so the state is bounded by the grid."""
    # Executors run the state function from this module; ship it by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    features = prediction.trip_features(cleansing.cleanse_rides(events))
    model = F.col("dropoff_cell").cast("long") * 8 + F.col("bucket")
    slim = features.select(
        F.pmod(F.xxhash64("dropoff_cell"), F.lit(CELL_GROUPS)).alias("cells"), model.alias("model"),
        "file_name", "line_no", "ride_id", "is_start", "distance_km", "travel_minutes",
    )
    predicted = slim.groupBy("cells").applyInPandasWithState(
        learn_and_predict, PREDICTION_SCHEMA, MODEL_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = predicted.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return finish(start(writer, checkpoint, run), run)
