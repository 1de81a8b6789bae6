"""The city bounding box and the grid of cells laid over it.

The grid covers the box from its north-west corner. A cell is
``x + columns * y`` where ``x`` counts cell widths east of the west edge and
``y`` counts cell heights south of the north edge. All arithmetic widens the
stored 32-bit coordinates to double first, so a float that prints as
``-73.7`` but is slightly smaller than the double ``-73.7`` falls outside.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """Bounding box and cell size, in degrees."""

    west: float = -74.05
    east: float = -73.7
    south: float = 40.5
    north: float = 41.0
    cell_width: float = 0.0014
    cell_height: float = 0.00125
    columns: int = 250


# New York City: a 250 x 400 grid of 0.0014 x 0.00125 degree cells.
NYC = Grid()

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_box(lon: Column | str, lat: Column | str, grid: Grid = NYC) -> Column:
    """True when the point lies in the box, bounds included; NaN is outside."""
    lon_d = _col(lon).cast("double")
    lat_d = _col(lat).cast("double")
    inside = lon_d.between(F.lit(grid.west), F.lit(grid.east)) & lat_d.between(
        F.lit(grid.south), F.lit(grid.north)
    )
    return F.coalesce(inside, F.lit(False))


def _grid_index(offset: Column) -> Column:
    """floor() as a 32-bit int the way a Java (int) cast does it: NaN is 0 and
    values beyond the int range saturate. Points far outside the box therefore
    still get a defined cell instead of failing the job."""
    clamped = F.least(F.greatest(offset, F.lit(float(INT_MIN))), F.lit(float(INT_MAX)))
    return F.when(F.isnan(offset), F.lit(0)).otherwise(F.floor(clamped).cast("int"))


def grid_x(lon: Column | str, grid: Grid = NYC) -> Column:
    """Column index: whole cell widths east of the west edge."""
    return _grid_index((_col(lon).cast("double") - F.lit(grid.west)) / F.lit(grid.cell_width))


def grid_y(lat: Column | str, grid: Grid = NYC) -> Column:
    """Row index: whole cell heights south of the north edge."""
    return _grid_index((F.lit(grid.north) - _col(lat).cast("double")) / F.lit(grid.cell_height))


def cell_of_xy(x: Column, y: Column, grid: Grid = NYC) -> Column:
    """Cell id of grid coordinates. Rows past the grid (latitude exactly on the
    south edge lands in row 400) are kept, so ids may exceed the grid size."""
    wide = x.cast("long") + F.lit(grid.columns) * y.cast("long")
    # Wrap into 32 bits as int arithmetic does; only points far outside the
    # box get there.
    return (F.pmod(wide + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)).cast("int")


def cell_of(lon: Column | str, lat: Column | str, grid: Grid = NYC) -> Column:
    """Cell id of a point."""
    return cell_of_xy(grid_x(lon, grid), grid_y(lat, grid), grid)


def cell_center_lon(cell: Column | str, grid: Grid = NYC) -> Column:
    """Longitude of a cell's centre, rounded to a 32-bit float."""
    col = _col(cell).cast("long") % F.lit(grid.columns)
    west_abs = F.lit(-grid.west)
    return (-(west_abs - col * F.lit(grid.cell_width) - F.lit(grid.cell_width / 2))).cast("float")


def cell_center_lat(cell: Column | str, grid: Grid = NYC) -> Column:
    """Latitude of a cell's centre, rounded to a 32-bit float."""
    # Integer division truncating toward zero, as the cell id is an int.
    row = (_col(cell).cast("long") / F.lit(grid.columns)).cast("long")
    return (
        F.lit(grid.north) - row * F.lit(grid.cell_height) - F.lit(grid.cell_height / 2)
    ).cast("float")
