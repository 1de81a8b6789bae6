"""Signal jobs over the point topic ``point_topic`` (records of sawtoothWaves)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import signals
from eventflow.operators.series import dashboard_data
from eventflow.session import new_work_dir, read_table, use_utc
from eventflow.sources.timeseries import read_points, write_points
from eventflow.sources.topics import Transport, decode_point_messages, point_message_quarantine, point_messages, publish, read_messages


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "point_topic")


def topic_extent(records: DataFrame) -> tuple[int, int | None]:
    """``(n, t0_ms)``: the number of records and their earliest publish time
    floored to a whole second (None when there are no records)."""
    row = records.agg(
        F.count(F.lit(1)).alias("n"),
        F.floor(F.unix_millis(F.min("timestamp")) / F.lit(1000)).alias("t0_s"),
    ).first()
    if row is None or row["n"] == 0:
        return 0, None
    return int(row["n"]), int(row["t0_s"]) * 1000


def sawtooth_series(spark: SparkSession, folder: str) -> DataFrame:
    """A sawtooth with as many points as the topic has records, starting at
    the second of its first publish time."""
    n, t0_ms = topic_extent(_records(spark, folder))
    return signals.sawtooth_series(spark, t0_ms or 0, n)


def _stored_series(spark: SparkSession, store: str, measurement: str) -> DataFrame:
    return read_points(spark, store).filter(F.col("measurement") == measurement).select("key", "ts", "value")


def wave_points(spark: SparkSession, folder: str) -> DataFrame:
    """The sawtooth and its sine as keyed points, stored as measurement ``sensors``."""
    store = f"{new_work_dir(spark, 'waves')}/store"
    write_points(signals.sawtooth_and_sine(sawtooth_series(spark, folder)), "sensors", store)
    return _stored_series(spark, store, "sensors")


def wave_sums(spark: SparkSession, folder: str) -> DataFrame:
    """4-second sums of both keyed series, stored as measurement ``sensors-summed``
    beside their points."""
    store = f"{new_work_dir(spark, 'waves')}/store"
    store_wave_sums(spark, folder, store)
    return _stored_series(spark, store, "sensors-summed")


def sawtooth_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the generated series to a new sawtoothWaves topic, a message
    ``(millis,value)`` per point, and return its messages."""
    topic = Transport("parquet", path=new_work_dir(spark, "point-topic"))
    publish(point_messages(sawtooth_series(spark, folder)), topic)
    return read_messages(spark, topic)


def point_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every decodable point-topic record."""
    return decode_point_messages(_records(spark, folder))


def point_topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Point-topic records that do not decode, with partition and offset."""
    return point_message_quarantine(_records(spark, folder))


def wave_sums_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Sawtooth and sine 4-second sums from the decoded topic points, stored beside
    these. Messages that don't decode are stored apart."""
    work = new_work_dir(spark, "topic-waves")
    point_topic_quarantine(spark, folder).write.parquet(f"{work}/quarantine")
    store_wave_sums(spark, folder, f"{work}/store", from_topic=True)
    return _stored_series(spark, f"{work}/store", "sensors-summed")


def point_disorder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Points arriving behind a later point of the same producer."""
    return signals.disorder_audit(decode_point_messages(_records(spark, folder)))


def point_window_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and repeated points per producer and 4-second window."""
    return signals.window_completeness(decode_point_messages(_records(spark, folder)))


def store_wave_sums(spark: SparkSession, folder: str, store: str, from_topic: bool = False) -> None:
    """Run the wave job and store its results: the keyed points as measurement
    ``sensors`` and their 4-second sums as ``sensors-summed``. The points come
    from the generator, or from the decoded topic with ``from_topic``."""
    if from_topic:
        points = signals.sawtooth_and_sine(decode_point_messages(_records(spark, folder)))
    else:
        points = signals.sawtooth_and_sine(sawtooth_series(spark, folder))
    write_points(points, "sensors", store, tag="sensors")
    write_points(signals.window_sums(points), "sensors-summed", store, tag="sensors-summed")


def wave_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The wave job from signal to dashboard: raw and summed waves go to a new
    store, and every panel is computed from what the store holds."""
    store = f"{new_work_dir(spark, 'wave-dashboard')}/store"
    store_wave_sums(spark, folder, store)
    return dashboard_data(read_points(spark, store), spark.read.parquet(f"{folder.rstrip('/')}/panels.parquet"))
