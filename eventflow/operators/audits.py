"""Data-quality audits of ride events: repeats, incomplete rides, late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scans import running_max_before

# Disorder the event-time jobs tolerate, in seconds.
DISORDER_BOUND_S = 60

RIDE_FACTS = ("start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt")


def event_repeats(events_with_lines: DataFrame) -> DataFrame:
    """Events ``(ride_id, is_start)`` carried by more than one line, with the
    number of lines and of distinct line texts. Needs the ``value`` column.

    One scan: lines are counted by identity and checksum, then by identity."""
    ids = ["ride_id", "is_start"]
    texts = events_with_lines.groupBy(*ids, F.sha2("value", 256).alias("text")).agg(F.count("*").alias("n"))
    return texts.groupBy(*ids).agg(F.sum("n").alias("copies"), F.count("*").alias("variants")).filter("copies > 1")


def ride_pairs(events: DataFrame) -> DataFrame:
    """Per ride: START and END counts, whether all events agree on the ride
    facts (NaN equal to NaN), and whether both events are present.

    Each fact's smallest and largest value are kept as columns of their own, so
    that Spark can hash instead of sorting all events."""
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in RIDE_FACTS for f in (F.min, F.max)]
    # A fact that only some of a ride's events have is a disagreement too.
    known = [F.count(c).alias(f"known_{c}") for c in RIDE_FACTS]
    pairs = events.groupBy("ride_id").agg(
        F.count(F.when(F.col("is_start"), F.lit(1))).alias("start_events"),
        F.count(F.when(~F.col("is_start"), F.lit(1))).alias("end_events"),
        *ends,
        *known,
    )
    total = F.col("start_events") + F.col("end_events")
    same = [F.col(f"min_{c}").eqNullSafe(F.col(f"max_{c}")) & F.col(f"known_{c}").isin(F.lit(0), total) for c in RIDE_FACTS]
    return pairs.select(
        "ride_id",
        "start_events",
        "end_events",
        reduce(Column.__and__, same).alias("agree"),
        ((F.col("start_events") >= 1) & (F.col("end_events") >= 1)).alias("complete"),
    )


def late_events(events: DataFrame, bound_s: int = DISORDER_BOUND_S, block_rows: int = 1 << 20) -> DataFrame:
    """Events whose time is more than ``bound_s`` behind the latest event time
    on any strictly earlier line (arrival order: file_name, line_no).

    The running maximum is a blocked scan (see ``scans``), so one huge log file
    does not land in one task."""
    scanned = running_max_before(
        events,
        group_cols=[],
        major_cols=["file_name"],
        seq_col="line_no",
        value_col="event_time",
        out_col="_seen",
        block_rows=block_rows,
    )
    lateness = F.unix_seconds(F.col("_seen")) - F.unix_seconds(F.col("event_time"))
    return scanned.withColumn("lateness_s", lateness).filter(F.col("lateness_s") > bound_s).select(
        "file_name", "line_no", "ride_id", "is_start", "event_time", "lateness_s"
    )
