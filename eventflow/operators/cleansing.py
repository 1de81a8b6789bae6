"""Keep ride events inside the city box, or report which end lies outside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.grid import NYC, Grid, in_box


def start_inside(grid: Grid = NYC) -> F.Column:
    return in_box("start_lon", "start_lat", grid)


def end_inside(grid: Grid = NYC) -> F.Column:
    return in_box("end_lon", "end_lat", grid)


def cleanse_rides(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Events whose start and end both lie in the box (bounds included, NaN
    and 0.0 outside). Each event is judged alone; nothing is deduplicated."""
    return rides.filter(start_inside(grid) & end_inside(grid))


def box_rejects(rides: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Events the box filter drops, with ``outside`` = start, end or both."""
    s_in = start_inside(grid)
    e_in = end_inside(grid)
    return rides.filter(~(s_in & e_in)).select(
        "file_name",
        "line_no",
        "ride_id",
        "is_start",
        F.when(~s_in & ~e_in, F.lit("both"))
        .when(~s_in, F.lit("start"))
        .otherwise(F.lit("end"))
        .alias("outside"),
    )
