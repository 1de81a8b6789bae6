"""Jobs over the ride topic ``ride_topic`` (records of the cleansedRides topic)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import cells
from eventflow.operators.cleansing import cleanse_rides
from eventflow.session import new_work_dir, read_table, use_utc
from eventflow.sources.rides import ingest_ride_log, read_ingested_events
from eventflow.sources.topics import Transport, decode_ride_messages, publish, read_topic, ride_message_quarantine, ride_messages


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ride_topic")


def ride_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ride events of every decodable topic record."""
    return decode_ride_messages(_records(spark, folder))


def ride_topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that do not decode, with partition, offset and reason."""
    return ride_message_quarantine(_records(spark, folder))


def _popular_by_type(records: DataFrame, location: str, threshold: int) -> DataFrame:
    events = cells.assign_cells(decode_ride_messages(records))
    placed = events.withColumn("cell", cells.cell_for(location))
    popular = cells.keep_popular(cells.sliding_counts(placed, ["cell", "is_start"]), threshold)
    return cells.with_cell_centers(popular).select("lon", "lat", "window_end", "is_start", "cnt")


def popular_places_by_type(
    spark: SparkSession, folder: str, location: str = "pickup", threshold: int = cells.POPULAR_THRESHOLD
) -> DataFrame:
    """Cells with at least ``threshold`` starts, or ends, per sliding window.

    The producer already filtered to the box, so no second filter is applied.
    ``location="pickup"`` places both event types at the start point (the
    topic job's behaviour); ``"event"`` places END events at their dropoff."""
    return _popular_by_type(_records(spark, folder), location, threshold)


def popular_places_by_type_event(spark: SparkSession, folder: str) -> DataFrame:
    """As ``popular_places_by_type`` with END events at their dropoff point."""
    return popular_places_by_type(spark, folder, location="event")


def ride_topic_relay(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic job on a new topic: store the ride log with its malformed
    lines set apart, publish the cleansed events, read the topic from its start, and
    find popular pickup cells per event type."""
    use_utc(spark)
    work = new_work_dir(spark, "topic-relay")
    ingest_ride_log(read_table(spark, folder, "ride_log"), f"{work}/log")
    topic = Transport("parquet", path=f"{work}/topic")
    publish(ride_messages(cleanse_rides(read_ingested_events(spark, f"{work}/log"))), topic)
    return _popular_by_type(read_topic(spark, topic), "pickup", cells.POPULAR_THRESHOLD)
