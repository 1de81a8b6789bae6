"""Ride jobs over a ride log table ``ride_log (file_name, line_no, value)``.

Every job starts from the same validated events: malformed lines are set aside
(see ``ride_log_quarantine``), never fatal. Cleansed events are those inside
the city box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.grid import in_box
from eventflow.functions.ridelines import format_ride_line
from eventflow.operators import audits, cells, cleansing, fleet, prediction, routes
from eventflow.operators.scans import running_max_before
from eventflow.session import new_work_dir, read_table, use_utc
from eventflow.sources import rides as ride_source
from eventflow.sources.sinks import write_lines
from eventflow.sources.topics import Transport, publish, read_messages, ride_messages


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ride_log")


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return ride_source.ride_events(_lines(spark, folder))


def _cleansed(spark: SparkSession, folder: str) -> DataFrame:
    return cleansing.cleanse_rides(_events(spark, folder))


def ride_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ride events of every valid log line, stored as a table with the
    malformed lines apart."""
    table = new_work_dir(spark, "ride-log")
    ride_source.ingest_ride_log(_lines(spark, folder), table)
    return ride_source.read_ingested_events(spark, table)


def load_ride_logs(spark: SparkSession, logs: str, table: str) -> DataFrame:
    """Load a folder of raw log files, gzipped or plain, into a new ``table``.

    The lines are parsed once and stored by ``outcome``: ``stored`` holds the events
    inside the city box, ``outside`` those that the box leaves out, and ``rejected``
    the malformed lines with the rule that each breaks. Returns, for the path of
    each file with lines, ``file_name, lines, rejected, outside, stored``."""
    use_utc(spark)
    inside = in_box("start_lon", "start_lat") & in_box("end_lon", "end_lat")
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(inside, "stored").otherwise("outside")
    parsed = ride_source.parse_ride_log(ride_source.read_ride_log_files(spark, logs, full_names=True))
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(table)
    loaded = spark.read.schema(ride_source.INGESTED_SCHEMA).parquet(table)
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in ("rejected", "outside", "stored")]
    return loaded.groupBy("file_name").agg(F.count("*").alias("lines"), *counts)


def ride_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected log lines with the first rule each breaks."""
    return ride_source.ride_quarantine(_lines(spark, folder))


def ride_log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per validation outcome ('ok' or a rejection reason)."""
    parsed = ride_source.parse_ride_log(_lines(spark, folder))
    return parsed.groupBy(F.coalesce(F.col("reason"), F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def ride_event_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Ride events carried by more than one line (replays, conflicting copies)."""
    parsed = ride_source.parse_ride_log(_lines(spark, folder)).filter(F.col("reason").isNull())
    return audits.event_repeats(parsed)


def ride_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per ride: START/END counts, agreement of their facts, completeness."""
    return audits.ride_pairs(_events(spark, folder))


def ride_event_late_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Events arriving more than 60 s behind an event already received. The
    parsed event columns are checkpointed so both passes of the blocked scan
    read them instead of parsing the log twice."""
    events = _events(spark, folder).select("file_name", "line_no", "ride_id", "is_start", "event_time").checkpoint()
    return audits.late_events(events)


def ride_cleansing(spark: SparkSession, folder: str) -> DataFrame:
    """Events whose start and end both lie in the city box."""
    return _cleansed(spark, folder)


def ride_box_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Events dropped by the box filter and which end lies outside."""
    return cleansing.box_rejects(_events(spark, folder))


def ride_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed events as log lines, also written as text files."""
    lines = _cleansed(spark, folder).select("file_name", "line_no", format_ride_line().alias("value"))
    write_lines(lines, new_work_dir(spark, "ride-lines"))
    return lines


def ride_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish cleansed events to a new cleansedRides topic, one unkeyed log line per
    event, and return its messages."""
    topic = Transport("parquet", path=new_work_dir(spark, "ride-topic"))
    publish(ride_messages(_cleansed(spark, folder)), topic)
    return read_messages(spark, topic)


def ride_grid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Event, pickup and dropoff cells of every cleansed event."""
    return cells.assign_cells(_cleansed(spark, folder)).select(
        "file_name", "line_no", "ride_id", "is_start", "event_time", "event_cell", "pickup_cell", "dropoff_cell"
    )


def cell_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Centre coordinates and event count of every cell holding events."""
    counted = (
        cells.assign_cells(_cleansed(spark, folder))
        .groupBy(F.col("event_cell").alias("cell"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return cells.with_cell_centers(counted).select("cell", "lon", "lat", "events")


def cell_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed events per event cell per 15-minute window sliding by 5."""
    placed = cells.assign_cells(_cleansed(spark, folder)).withColumn("cell", F.col("event_cell"))
    return cells.sliding_counts(placed, ["cell"])


def popular_places(spark: SparkSession, folder: str, threshold: int = cells.POPULAR_THRESHOLD) -> DataFrame:
    """Cells with at least ``threshold`` starts or ends in a sliding window,
    shown by their centre coordinates."""
    placed = cells.assign_cells(_cleansed(spark, folder)).withColumn("cell", F.col("event_cell"))
    popular = cells.keep_popular(cells.sliding_counts(placed, ["cell"]), threshold)
    return cells.with_cell_centers(popular).select("lon", "lat", "window_end", "cnt")


def popular_places_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places that a continuous job may undercount or miss, as some of
    their events arrive after it has closed the window."""
    columns = ("file_name", "line_no", "is_start", "event_time", "start_lon", "start_lat", "end_lon", "end_lat")
    events = _events(spark, folder).select(*columns).checkpoint()
    seen = running_max_before(events, [], ["file_name"], "line_no", "event_time", "latest_before")
    placed = cells.assign_cells(cleansing.cleanse_rides(seen)).withColumn("cell", F.col("event_cell"))
    late = cells.late_changes(placed, audits.DISORDER_BOUND_S)
    return cells.with_cell_centers(late).select("lon", "lat", "window_end", "on_time", "cnt")


def rides_under_way(spark: SparkSession, folder: str) -> DataFrame:
    """Rides started, and the most under way at once, in each hour."""
    return fleet.rides_under_way(_cleansed(spark, folder))


def cell_type_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed starts and ends per pickup cell per sliding window."""
    placed = cells.assign_cells(_cleansed(spark, folder)).withColumn("cell", F.col("pickup_cell"))
    return cells.sliding_counts(placed, ["cell", "is_start"]).select("cell", "is_start", "window_end", "cnt")


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.trip_features(_cleansed(spark, folder))


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, direction, bucket and minutes of every finished trip."""
    return (
        _features(spark, folder)
        .filter(~F.col("is_start"))
        .select(
            "file_name",
            "line_no",
            "ride_id",
            "dropoff_cell",
            "distance_km",
            "distance_true_km",
            "direction",
            "bucket",
            "travel_minutes",
        )
    )


def travel_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares minutes-per-km through the origin per cell and bucket."""
    return prediction.fit_travel_time(_features(spark, folder))


# Columns the ordered scans read; checkpointed once, read by both passes.
ONLINE_COLUMNS = (
    "file_name", "line_no", "ride_id", "is_start", "event_time",
    "dropoff_cell", "bucket", "distance_km", "travel_minutes",
)


def taxis_due(spark: SparkSession, folder: str) -> DataFrame:
    """How many taxis are predicted to become free per dropoff cell and window, and how
    many did: ``cell, window_start, due, arrived``. The forecast is stored."""
    features = _features(spark, folder).select(*ONLINE_COLUMNS, "start_time").checkpoint()
    starts = prediction.predict_online(features, block_seconds=prediction.choose_block_seconds(features, 1.0))
    forecast = new_work_dir(spark, "taxis-due")
    fleet.taxis_due(starts, features.filter(~F.col("is_start"))).write.parquet(forecast)
    return spark.read.schema("cell int, window_start timestamp, due long, arrived long").parquet(forecast)


def _online(spark: SparkSession, folder: str, order: str) -> DataFrame:
    """Online predictions. The blocked scan passes over its input twice (rows,
    then block totals); the parsed feature columns are checkpointed to the
    shared checkpoint folder first, so the log is parsed once and the
    lineage is cut before the scan."""
    features = _features(spark, folder).select(*ONLINE_COLUMNS).checkpoint()
    if order == "event_time":
        return prediction.predict_online(features, order=order, block_seconds=prediction.choose_block_seconds(features, 1.0))
    return prediction.predict_online(features, order=order)


def travel_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction for every start from trips that finished before it."""
    return _online(spark, folder, "event_time").select("ride_id", "predicted_minutes")


def travel_time_prediction_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """As ``travel_time_prediction`` but learning in log order, as a stream
    does; the batch answer a streaming run must reproduce."""
    return _online(spark, folder, "arrival").select("ride_id", "predicted_minutes")


def travel_time_offline_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Every start scored against the model fitted on all finished trips."""
    features = _features(spark, folder)
    model = prediction.fit_travel_time(features)
    starts = features.filter(F.col("is_start"))
    return prediction.predict_offline(starts, model).select("file_name", "line_no", "ride_id", "predicted_minutes")


def travel_time_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket: starts, unpredicted starts and mean absolute error."""
    return prediction.prediction_error(_online(spark, folder, "event_time"))


def _route_source(spark: SparkSession, folder: str) -> DataFrame:
    """Start events of cleansed trips. Lines that can't hold one are dropped by their
    text, before they are parsed."""
    lines = _lines(spark, folder).filter(F.col("value").contains(",START,"))
    return cleansing.cleanse_rides(ride_source.ride_events(lines)).filter(F.col("is_start"))


def trip_route_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells crossed by every cleansed trip, by the default stepping rule."""
    return routes.route_cells(_route_source(spark, folder))


def trip_route_cells_symmetric(spark: SparkSession, folder: str) -> DataFrame:
    """Cells crossed by every cleansed trip, every move a single step."""
    return routes.route_cells(_route_source(spark, folder), symmetric=True)


def route_cell_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rides whose route crosses each cell."""
    rides = routes.distinct_routes(_route_source(spark, folder))
    return routes.route_cell_traffic(routes.route_cells(rides, columns=("ride_id", "several"), steps=False))
