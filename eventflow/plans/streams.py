"""Streaming jobs over a folder of input tables, run until caught up.

Each function streams one input table through its continuous job - with a
checkpoint and an exactly-once sink in a fresh folder under the session's
``spark.checkpoint.dir`` - and returns what the job stored. Run the
``eventflow.streaming`` functions directly with ``Run(until_caught_up=False)``
to keep a job running on new files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.cleansing import cleanse_rides
from eventflow.plans.signals import topic_extent
from eventflow.session import child_folders, new_work_dir, read_table, table_stream_path, use_utc
from eventflow.sources.rides import ingest_ride_log, read_ingested_events
from eventflow.sources.timeseries import read_points
from eventflow.sources.topics import Transport, point_message_quarantine, publish, read_topic, ride_message_quarantine, ride_messages
from eventflow.streaming import rides as ride_streams
from eventflow.streaming import series as series_streams
from eventflow.streaming import signals as signal_streams
from eventflow.streaming import text as text_streams
from eventflow.streaming import topics as topic_streams
from eventflow.streaming.common import Run, append_stream, file_stream, read_batches

SERIES_SCHEMA = "measurement string, key string, ts timestamp, value double, written_at timestamp"
RIDE_EVENT_SCHEMA = (
    "file_name string, line_no long, ride_id long, is_start boolean, start_time timestamp, end_time timestamp, "
    "start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, event_time timestamp"
)
TOPIC_EVENT_SCHEMA = (
    "partition int, offset long, timestamp timestamp, ride_id long, is_start boolean, start_time timestamp, "
    "end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
    "event_time timestamp"
)
TEXT_SCHEMA = "arrival_time timestamp, value string"

# What Spark writes in a folder's name for a null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _run() -> Run:
    return Run(until_caught_up=True)


def _lines(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    use_utc(spark)
    return ride_streams.ride_log_stream(spark, table_stream_path(spark, folder, "ride_log"), run)


def _topic(spark: SparkSession, folder: str, name: str, run: Run) -> DataFrame:
    use_utc(spark)
    options = {"maxFilesPerTrigger": str(run.max_files_per_trigger)} if run.max_files_per_trigger else {}
    transport = Transport("parquet", options, table_stream_path(spark, folder, name))
    return read_topic(spark, transport, streaming=True)


def ride_cleansing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed events stored by the continuous cleansing job."""
    work = new_work_dir(spark, "ride-cleansing")
    run = _run()
    ride_streams.cleanse_stream(_lines(spark, folder, run), f"{work}/out", f"{work}/checkpoint", run)
    return read_batches(spark, f"{work}/out/events", RIDE_EVENT_SCHEMA).drop("batch")


def _ingested(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Typed events of the ride log, stored once by a stream that sets malformed lines
    apart, as a stream of their own."""
    run = _run()
    ride_streams.ingest_stream(_lines(spark, folder, run), f"{work}/log", f"{work}/checkpoint-log", run)
    return ride_streams.ingested_events(spark, f"{work}/log")


def popular_places_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Popular places emitted by the continuous job (windows the watermark closed)."""
    work = new_work_dir(spark, "popular-places")
    ride_streams.popular_places_stream(_ingested(spark, folder, work), f"{work}/out", f"{work}/checkpoint", _run())
    return spark.read.parquet(f"{work}/out")


def travel_time_prediction_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the continuous, stateful prediction job."""
    work = new_work_dir(spark, "travel-time")
    ride_streams.prediction_stream(_ingested(spark, folder, work), f"{work}/out", f"{work}/checkpoint", _run())
    return spark.read.schema(ride_streams.PREDICTION_SCHEMA).parquet(f"{work}/out").select("ride_id", "predicted_minutes")


def ride_topic_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed events stored by the continuous topic consumer."""
    work = new_work_dir(spark, "ride-topic")
    run = _run()
    topic_streams.ingest_topic_stream(_topic(spark, folder, "ride_topic", run), f"{work}/out", f"{work}/checkpoint", run)
    return read_batches(spark, f"{work}/out/events", TOPIC_EVENT_SCHEMA).drop("batch")


def popular_places_by_type_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Popular pickup cells per type emitted by the continuous topic job; messages
    that don't decode are stored apart."""
    work = new_work_dir(spark, "popular-by-type")
    run = _run()
    records = _topic(spark, folder, "ride_topic", run)
    append_stream(ride_message_quarantine(records), f"{work}/quarantine", f"{work}/checkpoint-quarantine", run)
    topic_streams.popular_by_type_stream(records, f"{work}/out", f"{work}/checkpoint", run)
    return spark.read.parquet(f"{work}/out")


def _stored_days(spark: SparkSession, path: str) -> list[str]:
    """The days of a table partitioned by ``date``, in order. Each has a folder, so
    listing them answers this without reading a row."""
    days = (f.rpartition("/date=")[2] for f in child_folders(spark, path))
    return sorted(d for d in days if d and d != NO_VALUE)


def ride_topic_daily_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What the topic's consumer takes in on each day: ``event_date, messages,
    first_offset, last_offset``.

    A new topic gets the cleansed events of one date at a time. After each of these
    publishes the consumer resumes from its checkpoint and appends what is new to its
    table of events."""
    use_utc(spark)
    work = new_work_dir(spark, "daily-feed")
    ingest_ride_log(read_table(spark, folder, "ride_log"), f"{work}/log")
    events = cleanse_rides(read_ingested_events(spark, f"{work}/log"))
    events.withColumn("date", F.to_date("event_time")).write.partitionBy("date").parquet(f"{work}/days")
    days = spark.read.schema(f"{RIDE_EVENT_SCHEMA}, date date").parquet(f"{work}/days")
    topic, run = Transport("parquet", path=f"{work}/topic"), _run()
    for day in _stored_days(spark, f"{work}/days"):
        publish(ride_messages(days.filter(F.col("date") == F.lit(day).cast("date"))), topic)
        topic_streams.ingest_topic_stream(read_topic(spark, topic, streaming=True), f"{work}/consumed", f"{work}/checkpoint", run)
    events = read_batches(spark, f"{work}/consumed/events", TOPIC_EVENT_SCHEMA)
    return events.groupBy("batch").agg(
        F.to_date(F.min("event_time")).alias("event_date"), F.count("*").alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
    ).drop("batch")


def series_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The store written by the continuous upsert job."""
    use_utc(spark)
    work = new_work_dir(spark, "series-store")
    run = _run()
    writes = file_stream(spark, table_stream_path(spark, folder, "series_points"), SERIES_SCHEMA, run)
    series_streams.upsert_stream(writes, f"{work}/store", f"{work}/checkpoint", run)
    return read_points(spark, f"{work}/store")


def word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-window word counts of the continuous word-count job."""
    use_utc(spark)
    work = new_work_dir(spark, "word-count")
    run = _run()
    lines = file_stream(spark, table_stream_path(spark, folder, "text_lines"), TEXT_SCHEMA, run)
    text_streams.word_count_stream(lines, f"{work}/out", f"{work}/checkpoint", run)
    return text_streams.read_word_counts(spark, f"{work}/out")


def _summed(spark: SparkSession, store: str) -> DataFrame:
    return (
        read_points(spark, store)
        .filter(F.col("measurement") == signal_streams.SUMMED_MEASUREMENT)
        .select("key", "ts", "value")
    )


def wave_sums_stream(spark: SparkSession, folder: str) -> DataFrame:
    """4-second sums stored by the continuous generator job; the series is
    sized and placed by the point topic's records."""
    use_utc(spark)
    n, t0_ms = topic_extent(read_table(spark, folder, "point_topic"))
    work = new_work_dir(spark, "wave-sums")
    if n == 0:
        return spark.createDataFrame([], "key string, ts timestamp, value double")
    points = signal_streams.sawtooth_stream(spark, t0_ms, n)
    signal_streams.store_waves(points, f"{work}/store", f"{work}/checkpoint", Run(until_caught_up=True), signal_streams.ORDERED)
    return _summed(spark, f"{work}/store")


def _topic_sums(spark: SparkSession, folder: str, partitions: Sequence[int] = ()) -> DataFrame:
    work = new_work_dir(spark, "wave-sums-topic")
    run = _run()
    records = _topic(spark, folder, "point_topic", run)
    append_stream(point_message_quarantine(records), f"{work}/quarantine", f"{work}/checkpoint-quarantine", run)
    points = signal_streams.decoded_point_stream(records)
    signal_streams.store_waves(points, f"{work}/store", f"{work}/checkpoint", run, signal_streams.ORDERED, partitions)
    return _summed(spark, f"{work}/store")


def wave_sums_from_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """4-second sums stored by the continuous topic consumer: those of the windows
    that every partition has passed. Messages that don't decode are stored apart."""
    partitions = read_table(spark, folder, "point_topic").select("partition").distinct().collect()
    return _topic_sums(spark, folder, sorted(r[0] for r in partitions))


def closed_wave_sums_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The sums of all windows that any partition has passed. The recorded messages
    are one micro-batch, so no partition lags behind."""
    return _topic_sums(spark, folder)
