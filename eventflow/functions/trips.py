"""Trip features used by the travel-time model.

The formulas follow the ride model's conventions exactly, quirks included:

* the latitude and longitude differences are taken in 32-bit floats;
* the east-west difference is scaled by ``cos(end_lat)`` with the latitude
  used as radians unconverted (``true_scale=True`` converts it);
* the direction is the whole-degree angle from the destination towards the
  origin, shifted by 179 so that it lies in 0..359 inside the city box;
* a zero-length trip has an east-west difference of ``-0.0`` (because the
  cosine is negative), for which the angle is 180 degrees, not 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres per degree of latitude used by the distance formula.
KM_PER_DEGREE = 110.25
# Width of a direction bucket in degrees: 8 buckets over the compass.
BUCKET_DEGREES = 45


def _lat_lon_deltas(true_scale: bool) -> tuple[Column, Column, Column]:
    dy = (F.col("start_lat") - F.col("end_lat")).cast("double")
    dx0 = (F.col("start_lon") - F.col("end_lon")).cast("double")
    end_lat = F.col("end_lat").cast("double")
    cos_lat = F.cos(F.radians(end_lat)) if true_scale else F.cos(end_lat)
    return dy, dx0, cos_lat


def distance_km(true_scale: bool = False) -> Column:
    """Planar start-to-end distance in km of a ride row."""
    dy, dx0, cos_lat = _lat_lon_deltas(true_scale)
    dx = dx0 * cos_lat
    return F.lit(KM_PER_DEGREE) * F.sqrt(dy * dy + dx * dx)


def direction() -> Column:
    """Whole-degree direction from destination to origin, plus 179.

    Spark's atan2 drops the sign of zero arguments; the only case where that
    changes the result is a zero-length trip, whose east-west difference is
    ``-0.0`` whenever the (radian) cosine of the end latitude is negative.
    """
    dy, dx0, cos_lat = _lat_lon_deltas(False)
    dx = dx0 * cos_lat
    angle = F.degrees(F.atan2(dy, dx))
    zero_length = (dy == 0) & (dx0 == 0)
    angle = F.when(zero_length & (cos_lat < 0), F.lit(180.0)).otherwise(angle)
    return angle.cast("int") + F.lit(179)


def bucket_of(direction_col: Column) -> Column:
    """The 45-degree bucket (0..7 inside the box): integer division truncating
    toward zero."""
    return (direction_col / F.lit(BUCKET_DEGREES)).cast("int")


def travel_minutes() -> Column:
    """Trip length in fractional minutes: (end_time - start_time) / 60000 ms."""
    return (F.unix_millis(F.col("end_time")) - F.unix_millis(F.col("start_time"))) / F.lit(60000.0)


def truncate_to_int(value: Column) -> Column:
    """Truncate toward zero and saturate to the 32-bit range (a Java int cast)."""
    return (
        F.when(F.isnan(value), F.lit(0))
        .when(value >= F.lit(2147483647.0), F.lit(2147483647))
        .when(value <= F.lit(-2147483648.0), F.lit(-2147483648))
        .otherwise(value.cast("int"))
    )

