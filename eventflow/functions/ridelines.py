"""The ride log line format, as Column expressions.

A line holds nine comma-separated fields, without header or quoting::

    ride_id,START|END,this event's time,the other time,
    start_lon,start_lat,end_lon,end_lat,passenger_cnt

Trailing commas are ignored. Times are ``yyyy-MM-dd HH:mm:ss`` UTC; on END
lines the two times come in the order end, start. Coordinates are 32-bit
floats in decimal form, with or without exponent; an empty coordinate means
0.0, ``NaN`` is NaN, and only coordinates may carry surrounding white space.

Validation is strict and ordered: a rejected line gets the first rule it
breaks as its ``reason``. Spark's own casts are lenient (they trim blanks and
accept ``1.5f`` or ``Infinity``), so each field is checked against a pattern
before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Field patterns of a ride line (Java regex, \z = true end of input).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A decimal number, with or without an exponent.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# An empty field, or a number or NaN between white space.
COORDINATE_PATTERN = rf"^(\s*(NaN|{NUMBER})\s*)?\z"

# Rejection reasons, in the order the rules are checked.
REASONS = ("field_count", "ride_id", "event_type", "time", "coordinate", "passenger_cnt")

RIDE_EVENT_COLUMNS = (
    "ride_id",
    "is_start",
    "start_time",
    "end_time",
    "start_lon",
    "start_lat",
    "end_lon",
    "end_lat",
    "passenger_cnt",
    "event_time",
)


def _coord_value(text: Column) -> Column:
    # The cast itself ignores white space around a number.
    return F.when(text == "", F.lit(0.0).cast("float")).otherwise(text.try_cast("float"))


def parse_ride_text(df: DataFrame, text_col: str) -> DataFrame:
    """Validate and type the ride line in ``text_col``.

    Adds ``reason`` (null when the line is valid, else the first rule it
    breaks) and the typed ride fields (null for a rejected line). The checks
    run in successive projections so that each field is split, cast and
    tested once per row."""
    keep = list(df.columns)
    fields = F.split(F.rtrim(F.col(text_col), F.lit(",")), ",", -1)
    split = df.select(*keep, fields.alias("_f"))
    f = [F.get(F.col("_f"), i) for i in range(9)]
    typed = split.select(
        *keep,
        (F.col(text_col).isNotNull() & (F.size("_f") == 9)).alias("_count_ok"),
        *[f[i].alias(f"_f{i}") for i in range(9)],
    ).select(
        *keep,
        "_count_ok",
        F.col("_f0").try_cast("bigint").alias("_id"),
        (F.col("_f0").rlike(INTEGER_PATTERN)).alias("_id_ok"),
        F.col("_f1").isin("START", "END").alias("_type_ok"),
        (F.col("_f1") == "START").alias("_is_start"),
        F.try_to_timestamp(F.col("_f2"), F.lit(TIME_FORMAT)).alias("_t_this"),
        F.try_to_timestamp(F.col("_f3"), F.lit(TIME_FORMAT)).alias("_t_other"),
        (F.col("_f2").rlike(TIME_PATTERN) & F.col("_f3").rlike(TIME_PATTERN)).alias("_t_text_ok"),
        (
            F.col("_f4").rlike(COORDINATE_PATTERN)
            & F.col("_f5").rlike(COORDINATE_PATTERN)
            & F.col("_f6").rlike(COORDINATE_PATTERN)
            & F.col("_f7").rlike(COORDINATE_PATTERN)
        ).alias("_coords_ok"),
        _coord_value(F.col("_f4")).alias("_slon"),
        _coord_value(F.col("_f5")).alias("_slat"),
        _coord_value(F.col("_f6")).alias("_elon"),
        _coord_value(F.col("_f7")).alias("_elat"),
        F.col("_f8").try_cast("smallint").alias("_pc"),
        F.col("_f8").rlike(INTEGER_PATTERN).alias("_pc_ok"),
    )
    reason = (
        F.when(~F.coalesce(F.col("_count_ok"), F.lit(False)), F.lit("field_count"))
        .when(~(F.col("_id_ok") & F.col("_id").isNotNull()), F.lit("ride_id"))
        .when(~F.col("_type_ok"), F.lit("event_type"))
        .when(~(F.col("_t_text_ok") & F.col("_t_this").isNotNull() & F.col("_t_other").isNotNull()), F.lit("time"))
        .when(~F.col("_coords_ok"), F.lit("coordinate"))
        .when(~(F.col("_pc_ok") & F.col("_pc").isNotNull()), F.lit("passenger_cnt"))
    )
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    start_time = F.when(F.col("_is_start"), F.col("_t_this")).otherwise(F.col("_t_other"))
    end_time = F.when(F.col("_is_start"), F.col("_t_other")).otherwise(F.col("_t_this"))
    result = F.struct(
        F.col("reason"),
        F.when(ok, F.col("_id")).alias("ride_id"),
        F.when(ok, F.col("_is_start")).alias("is_start"),
        F.when(ok, start_time).alias("start_time"),
        F.when(ok, end_time).alias("end_time"),
        F.when(ok, F.col("_slon")).alias("start_lon"),
        F.when(ok, F.col("_slat")).alias("start_lat"),
        F.when(ok, F.col("_elon")).alias("end_lon"),
        F.when(ok, F.col("_elat")).alias("end_lat"),
        F.when(ok, F.col("_pc")).alias("passenger_cnt"),
        F.when(ok, F.col("_t_this")).alias("event_time"),
    )
    # The one-row ``inline`` is a plan boundary: filters on ``reason`` stay
    # above it instead of being rewritten into the whole validation
    # expression, which would repeat it and outgrow generated code.
    return checked.select(*keep, F.inline(F.array(result)))


def format_ride_line(
    ride_id: Column | str = "ride_id",
    is_start: Column | str = "is_start",
    start_time: Column | str = "start_time",
    end_time: Column | str = "end_time",
) -> Column:
    """Write a ride row back as a log line (the inverse of ``parse_ride_line``).

    Coordinates print as the shortest decimal that reads back as the same
    32-bit float; the session time zone must be UTC."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    start_first = c(is_start)
    first = F.when(start_first, c(start_time)).otherwise(c(end_time))
    second = F.when(start_first, c(end_time)).otherwise(c(start_time))
    return F.concat_ws(
        ",",
        c(ride_id).cast("string"),
        F.when(start_first, F.lit("START")).otherwise(F.lit("END")),
        F.date_format(first, TIME_FORMAT),
        F.date_format(second, TIME_FORMAT),
        F.col("start_lon").cast("string"),
        F.col("start_lat").cast("string"),
        F.col("end_lon").cast("string"),
        F.col("end_lat").cast("string"),
        F.col("passenger_cnt").cast("string"),
    )
