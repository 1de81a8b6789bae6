"""Message topics: ride lines and signal points carried as message values.

A topic table has the columns of Spark's Kafka source: ``key, value`` (binary),
``topic, partition, offset, timestamp, timestampType``. :func:`read_topic`
reads one through a *transport* - a Spark format name and its options - so
the same job consumes a live Kafka topic (``format="kafka"``) or a recorded
copy of one in Parquet files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.points import format_point, parse_point
from eventflow.functions.ridelines import RIDE_EVENT_COLUMNS, format_ride_line, parse_ride_text
from eventflow.session import child_folders, new_work_dir, path_exists, remove_own_folder

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# Topic names of the ride and signal jobs.
RIDES_TOPIC = "cleansedRides"
POINTS_TOPIC = "sawtoothWaves"

# Folders of a topic recorded in files: one per publish, named after its last offset.
PUBLISHED = "last_offset="


@dataclass(frozen=True)
class Transport:
    """Where messages live: a Spark source/sink format with its options.

    ``Transport("kafka", {"kafka.bootstrap.servers": ..., "subscribe": "cleansedRides"})``
    reads a live topic (the Kafka connector must be on the classpath);
    ``Transport("parquet", path="/data/topics/cleansedRides")`` a recorded one.
    """

    format: str
    options: dict = field(default_factory=dict)
    path: str | None = None


def read_topic(
    spark: SparkSession, transport: Transport, streaming: bool = False, start_at: str = "earliest"
) -> DataFrame:
    """Read topic records. A stream with no position stored in its checkpoint
    starts at ``start_at``: ``earliest`` (the ride consumer) or ``latest``
    (the signal consumer, which only follows new points)."""
    options = dict(transport.options)
    if transport.format == "kafka":
        options.setdefault("startingOffsets", start_at)
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(transport.format).options(**options)
    if transport.format != "kafka":
        reader = reader.schema(TOPIC_SCHEMA)
    records = reader.load(transport.path) if transport.path else reader.load()
    # A recorded topic may sit in per-batch folders; keep the record columns.
    return records.select(*TOPIC_COLUMNS)


def read_messages(spark: SparkSession, transport: Transport) -> DataFrame:
    """The ``(topic, value)`` of a topic's messages, values as text."""
    return read_topic(spark, transport).select("topic", F.col("value").cast("string").alias("value"))


def _decoded_text() -> F.Column:
    text = F.col("value").cast("string")
    return F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), text)


def parse_ride_messages(records: DataFrame) -> DataFrame:
    """Decode every record's value as a ride line; ``reason`` is null for a
    decoded record, else ``null``, ``utf8`` or the line rule it breaks."""
    texts = records.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        _decoded_text().alias("_text"),
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("utf8"))
        .alias("_bad"),
    )
    parsed = parse_ride_text(texts, "_text")
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        "value",
        F.coalesce(F.col("_bad"), F.col("reason")).alias("reason"),
        *RIDE_EVENT_COLUMNS,
    )


def decode_ride_messages(records: DataFrame) -> DataFrame:
    """Typed ride events of the decodable records; retries appear again."""
    return parse_ride_messages(records).filter(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", *RIDE_EVENT_COLUMNS
    )


def ride_message_quarantine(records: DataFrame) -> DataFrame:
    """Undecodable ride records with partition, offset and the reason."""
    return parse_ride_messages(records).filter(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "value", "reason"
    )


def parse_point_messages(records: DataFrame) -> DataFrame:
    """Decode every record's value as a point; ``point`` is null when it fails."""
    text = _decoded_text()
    return records.select("partition", "offset", "timestamp", "value", parse_point(text).alias("point"))


def decode_point_messages(records: DataFrame) -> DataFrame:
    """Points ``(partition, offset, timestamp, ts, value)`` of decodable records."""
    return parse_point_messages(records).filter(F.col("point").isNotNull()).select(
        "partition", "offset", "timestamp", "point.ts", "point.value"
    )


def point_message_quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is not a point, with partition and offset."""
    return parse_point_messages(records).filter(F.col("point").isNull()).select(
        "partition", "offset", "timestamp", "value"
    )


def ride_messages(rides: DataFrame, topic: str = RIDES_TOPIC) -> DataFrame:
    """One unkeyed message per ride event: ``(topic, value)`` with the log line
    as value (a string; cast to binary for a byte-valued sink)."""
    return rides.select(F.lit(topic).alias("topic"), format_ride_line().alias("value"))


def point_messages(points: DataFrame, topic: str = POINTS_TOPIC) -> DataFrame:
    """One unkeyed message per point, ``(millis,value)``."""
    return points.select(F.lit(topic).alias("topic"), format_point().alias("value"))


def as_topic_records(messages: DataFrame, partition: Column, offset: Column) -> DataFrame:
    """``(topic, value)`` messages as topic records with the Kafka source's
    columns, for transports that record a topic in files."""
    return messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        "topic",
        partition.alias("partition"),
        offset.alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def next_offset(spark: SparkSession, path: str) -> int:
    """The offset that the next message of a topic recorded in files gets. Each
    finished publish has a folder named after its last offset, so listing them
    answers this, however many messages the topic holds."""
    published = [f for f in child_folders(spark, path) if PUBLISHED in f]
    return 1 + max((int(f.rpartition("=")[2]) for f in published if path_exists(spark, f"{f}/_SUCCESS")), default=-1)


def _record_in_files(messages: DataFrame, transport: Transport) -> None:
    spark, path = messages.sparkSession, transport.path.rstrip("/")
    staged = new_work_dir(spark, "messages")
    # The number of the writing task, then the message's place in it, from 0.
    messages.select("topic", "value", F.monotonically_increasing_id().alias("row")).write.parquet(staged)
    rows = spark.read.schema("topic string, value string, row long").parquet(staged)
    rows = rows.withColumn("task", F.shiftright("row", 33))
    tasks = rows.groupBy("task").agg(F.count("*").alias("n")).orderBy("task").collect()  # one row per task
    first = next_offset(spark, path)
    begins = list(accumulate((r["n"] for r in tasks), initial=first))
    if tasks:
        starts = spark.createDataFrame([(r["task"], b) for r, b in zip(tasks, begins)], "task long, begin long")
        offset = F.col("begin") + F.col("row").bitwiseAND((1 << 33) - 1)
        records = as_topic_records(rows.join(F.broadcast(starts), "task"), F.lit(0), offset)
        records.write.format(transport.format).options(**transport.options).mode("append").save(f"{path}/{PUBLISHED}{begins[-1] - 1}")
    remove_own_folder(spark, staged)


def publish(messages: DataFrame, transport: Transport) -> None:
    """Append ``(topic, value)`` messages to a topic through a transport (batch): to
    Kafka, or as records in files that :func:`read_topic` reads back.

    A topic in files has one partition. Its offsets start at 0 and go on from one
    publish to the next without gaps, so a consumer can resume from the last one it
    saw. Only one job may publish to it at a time."""
    if transport.format == "kafka":
        writer = messages.write.format("kafka").options(**transport.options)
        writer.save(transport.path) if transport.path else writer.save()
    else:
        _record_in_files(messages, transport)
