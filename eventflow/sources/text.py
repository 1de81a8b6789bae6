"""Text line sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.topics import Transport


def read_lines(spark: SparkSession, transport: Transport, streaming: bool = True) -> DataFrame:
    """Text lines ``(arrival_time, value)`` from a socket (``format="socket"``
    with host and port options - the job connects as a client), from text
    files, or from a table that already records arrival times.

    Sources without an arrival time get the processing time at which Spark
    reads the line, so windows over it are processing-time windows."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(transport.format).options(**transport.options)
    if transport.format not in ("socket", "text"):
        reader = reader.schema("arrival_time timestamp, value string")
    df = reader.load(transport.path) if transport.path else reader.load()
    if "arrival_time" not in df.columns:
        df = df.select(F.current_timestamp().alias("arrival_time"), "value")
    return df
