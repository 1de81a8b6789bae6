"""Ride event logs: read log lines, validate them, set malformed lines aside.

Input is a table of log lines ``(file_name, line_no, value)`` - one row per
line of an hourly log file, ``line_no`` counting from 1 in arrival order. Use
:func:`read_ride_log_files` to build it from raw (gzipped) text files, or read
an existing table of that shape with ``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.ridelines import RIDE_EVENT_COLUMNS, parse_ride_text

LOG_LINE_SCHEMA = "file_name string, line_no bigint, value string"
EVENT_COLUMNS = ("file_name", "line_no") + RIDE_EVENT_COLUMNS
# A log written with the outcome of each line.
INGESTED_SCHEMA = (
    "file_name string, line_no bigint, value string, reason string, ride_id bigint, is_start boolean, "
    "start_time timestamp, end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, "
    "passenger_cnt smallint, event_time timestamp, outcome string"
)


def scanned_lines(texts: DataFrame) -> DataFrame:
    """The lines of a text source with the file and split that each was read from."""
    return texts.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """:func:`scanned_lines` in scan order -> ``(file_name, line_no, value)``.

    A split is read by one task, line after line, so its lines get consecutive
    scan ids. A line's number is its place in its split, plus the lines of the
    file's earlier splits. Only one row per split is joined back, so no task has
    to hold or sort a whole file."""
    split = ["file_path", "block_start"]
    ordered = lines.select(*split, "file_name", F.monotonically_increasing_id().alias("_pos"), "value")
    sizes = ordered.groupBy(*split).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    earlier = F.sum("_n").over(Window.partitionBy("file_path").orderBy("block_start")) - F.col("_n")
    numbered = ordered.join(sizes.withColumn("_earlier", earlier), on=split)
    return numbered.select(
        "file_name", (F.col("_pos") - F.col("_first") + F.col("_earlier") + 1).cast("bigint").alias("line_no"), "value"
    )


def read_ride_log_files(spark: SparkSession, path: str, full_names: bool = False) -> DataFrame:
    """Read raw ride log text files, gzipped or plain, into ``(file_name,
    line_no, value)``. Files of the same name in different folders are numbered
    apart; ``full_names`` gives their paths as names."""
    lines = scanned_lines(spark.read.text(path))
    return number_lines(lines.withColumn("file_name", F.col("file_path")) if full_names else lines)


def parse_ride_log(lines: DataFrame) -> DataFrame:
    """Validate every line. Returns all lines with ``reason`` (null for a valid
    line), the typed ride fields and the original ``value``."""
    return parse_ride_text(lines.select("file_name", "line_no", "value"), "value")


def ride_events(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed ride events of the valid lines; repeated lines give repeated rows.

    ``on_error="drop"`` sets malformed lines aside (see :func:`ride_quarantine`);
    ``on_error="fail"`` stops the job at the first malformed line, naming the
    file, line and rule."""
    parsed = parse_ride_log(lines)
    if on_error == "fail":
        failure = F.raise_error(
            F.concat(
                F.lit("malformed ride line "),
                F.col("file_name"),
                F.lit(":"),
                F.col("line_no").cast("string"),
                F.lit(" ("),
                F.col("reason"),
                F.lit(")"),
            )
        )
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return parsed.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def ride_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines, unchanged, with the first rule each breaks."""
    return parse_ride_log(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "value", "reason"
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """The parsed lines with their ``outcome``: ``ok`` or ``rejected``."""
    return parse_ride_log(lines).withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")))


def ingest_ride_log(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write typed events and the quarantine in one pass over the lines.

    The parsed lines go to ``path`` partitioned by ``outcome``: ``ok`` holds
    the events, ``rejected`` the quarantine. Read them back with
    :func:`read_ingested_events` and :func:`read_quarantine`."""
    with_outcome(lines).write.mode(mode).partitionBy("outcome").parquet(path)


def read_ingested_events(spark: SparkSession, path: str) -> DataFrame:
    """Typed events written by :func:`ingest_ride_log` (partition-pruned)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).filter(F.col("outcome") == "ok").select(*EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines written by :func:`ingest_ride_log` (partition-pruned)."""
    return (
        spark.read.schema(INGESTED_SCHEMA)
        .parquet(path)
        .filter(F.col("outcome") == "rejected")
        .select("file_name", "line_no", "value", "reason")
    )
