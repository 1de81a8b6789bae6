"""The time-series store: line-protocol export and an idempotent Parquet store.

Points are ``(measurement, key, ts, value)``: a measurement, one tag ``key``,
one field ``value`` and a millisecond time. Writing the same point again
replaces it.
"""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventflow.operators.series import current_points
from eventflow.session import child_folders, path_exists, remove_own_folder, touch


def _escape(c: F.Column, chars: str) -> F.Column:
    """Backslash-escape each of ``chars`` (line-protocol escaping)."""
    return F.regexp_replace(c, "([" + chars + "])", r"\\$1")


@F.pandas_udf(StringType())
def _plain(values: pd.Series) -> pd.Series:
    """The fewest digits that read back as the same double, without exponent. (The
    cast to string prints exponents, and on older JVMs more digits than needed.)"""
    return pd.Series([np.format_float_positional(v, trim="0") for v in values], dtype=object)


def line_protocol(points: DataFrame) -> DataFrame:
    """``measurement,key=<tag> value=<field> <epoch ms>`` per point.

    Commas and blanks are escaped in measurement names, and commas, equals
    signs and blanks in tag values. Points that line protocol can't carry are left
    out: values that are not finite, and names that are empty, end in a backslash or
    hold a line break, or make the line a comment."""
    names = [F.col(c).rlike(r"^[^\r\n]*[^\r\n\\]\z") for c in ("measurement", "key")]
    finite = ~F.isnan("value") & (F.abs("value") != F.lit(float("inf")))
    line = F.concat(
        _escape(F.col("measurement"), ", "),
        F.lit(",key="),
        _escape(F.col("key"), ",= "),
        F.lit(" value="),
        _plain("value"),
        F.lit(" "),
        F.unix_millis("ts").cast("string"),
    )
    kept = points.filter(finite & names[0] & names[1] & ~F.startswith("measurement", F.lit("#")))
    return kept.select("measurement", "key", "ts", line.alias("line"))


# Partition columns of the stored table.
PARTITIONS = ("measurement", "date", "hour")
STORED = "measurement string, key string, ts timestamp, value double, written_at timestamp"


def _stored(spark, path: str) -> DataFrame:
    """The stored table. A partition folder can't tell an empty name from none;
    points always have a name, so none is an empty one."""
    table = spark.read.schema(f"{STORED}, date date, hour int").parquet(path)
    return table.withColumn("measurement", F.coalesce("measurement", F.lit("")))


def write_points(
    points: DataFrame, measurement: str | None, path: str, batch_id: int | None = None, tag: str = "batch"
) -> None:
    """Store keyed points ``(key, ts, value)`` under a measurement, replacing
    points already stored at the same (measurement, key, ts).

    The table is partitioned by measurement and date, and by hour within a
    date. Only the hours the new points touch are rewritten: their stored
    rows and the new rows are resolved (newest write wins) into a fresh staging
    folder, which then replaces those partitions. Repeating a write - a
    retried micro-batch - changes nothing. Staged rows of a write that stopped
    while it replaced partitions are merged in by the next one."""
    spark = points.sparkSession
    columns = ["measurement", "key", "ts", "value", "written_at"]
    rows = points
    if measurement is not None:
        rows = rows.withColumn("measurement", F.lit(measurement))
    if "written_at" not in rows.columns:
        rows = rows.withColumn("written_at", F.current_timestamp())
    rows = rows.select(columns)
    parent = f"{path.rstrip('/')}_staging"
    unfinished = [f for f in child_folders(spark, parent) if path_exists(spark, f"{f}/_SUCCESS") and not path_exists(spark, f"{f}/_MERGED")]
    for folder in unfinished:
        rows = rows.unionByName(spark.read.schema(STORED).parquet(folder).select(columns))
    rows = current_points(rows).withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts"))
    if path_exists(spark, path):
        # The days that the rows span reach the scan as literals; the join then
        # picks the hours.
        first, last = rows.agg(F.min("date"), F.max("date")).first()
        old = _stored(spark, path).filter(F.col("date").between(F.lit(first), F.lit(last)))
        if measurement is not None and not unfinished:
            old = old.filter(F.col("measurement") == measurement)
        old = old.join(rows.select(*PARTITIONS).distinct(), on=list(PARTITIONS), how="left_semi")
        rows = current_points(old.select(columns).unionByName(rows.select(columns))).withColumn("date", F.to_date("ts")).withColumn("hour", F.hour("ts"))
    staging = f"{parent}/{tag}-{batch_id if batch_id is not None else 0}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(staging)
    (
        spark.read.schema(f"{STORED}, date date, hour int").parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )
    for folder in unfinished:
        touch(spark, f"{folder}/_MERGED")
    remove_own_folder(spark, staging)


def read_points(spark, path: str, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The stored points ``(measurement, key, ts, value, written_at)``; empty
    when nothing has been stored yet. With ``days``, a first and a last one, only the
    partitions of these are read."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED)
    table = _stored(spark, path)
    if days:
        table = table.filter(F.col("date").between(*map(F.lit, days)))
    return table.select("measurement", "key", "ts", "value", "written_at")
