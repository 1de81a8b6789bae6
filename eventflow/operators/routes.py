"""Cells crossed by a trip's straight line, walked cell by cell.

The walk runs west to east: from the start point if its column is not east of
the end's, else from the end. With ``slope = dy / (dx + 1e-8)`` in grid units
it emits its first cell, then one cell per move until it reaches the target's
column and row. For a falling line the default rule may take a diagonal and
a second step in one move (it can skip a cell or overshoot the target column);
``symmetric=True`` makes every move a single step.

The walk depends on the line's height in the middle of each column only, so numpy finds
the cells of a whole batch of trips at once, in ``mapInPandas``. Python returns one row
per trip, with one bit for each move east and each move to another row; Spark counts
these bits to list the cells.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from eventflow.functions.grid import NYC, Grid, grid_x, grid_y

NEAR = 0.05
#: Trips walked together, few enough for their columns to stay in the processor's cache.
TRIPS_AT_ONCE = 1000
#: Cells whose moves fit into one long.
BLOCK = 64
#: What a block of cells is listed from: its first cell, and one bit per cell for a move
#: east to it, a move to another row, and a cell that the trip has crossed before.
BLOCK_VALUES = ("cell", "east", "rows", "again")


def walk_cells(
    sx: np.ndarray, sy: np.ndarray, ex: np.ndarray, ey: np.ndarray, columns: int, symmetric: bool
) -> list[np.ndarray]:
    """Walk every trip of a batch; returns one int array of cells per trip."""
    _, cells, begin, length, _ = _walk(sx, sy, ex, ey, columns, symmetric)
    return [cells[b : b + n] for b, n in zip(begin.tolist(), length.tolist(), strict=True)]


def _walk(sx, sy, ex, ey, columns: int, symmetric: bool) -> tuple[np.ndarray, ...]:
    """``(moves, cells, begin, length, down)``: the cells of all trips in a row, each with
    its distance from the one before; where each trip's cells begin, a multiple of
    ``BLOCK``; how many they are; and the distance of a move to another row.

    A walk never turns back, so the line's height in the middle of a column tells in
    which row the walk leaves that column, and thereby where it enters the next."""
    swap = sx > ex
    x0, y0, x1, y1 = (np.where(swap, a, b).astype(np.int64) for a, b in ((ex, sx), (ey, sy), (sx, ex), (sy, ey)))
    slope = (y1 - y0) / (x1 - x0 + 1e-8)
    # Falling lines are mirrored, so that rows count upwards for all.
    side = np.where(slope > 0, 1, -1)
    first, down, width = side * y0, side * columns, x1 - x0 + 1
    last = np.cumsum(width) - 1
    begin = last - width + 1
    x = np.arange(width.sum()) - np.repeat(begin, width)
    height = (x + 0.5) * np.repeat(np.abs(slope), width) + np.repeat(first, width) - 0.5
    corner = np.rint(height)
    off, corner = height - corner, corner.astype(np.int64)
    # The highest row in a column, and the row in which the walk enters the next one.
    top, leave = corner + (off >= NEAR), corner + (off > -NEAR)
    top[last] = side * y1
    passed = np.zeros(0, np.int64)
    if not symmetric:
        near = (np.abs(off) < NEAR) & np.repeat(side < 0, width)
        near[last] = False
        passed = _double_steps(np.flatnonzero(near), leave) + 1
        leave[passed] = leave[passed - 1]
    enter = np.roll(leave, 1)
    enter[begin] = first
    count = np.maximum(top - enter, 0) + 1
    # A double step passes over a column, or ends beyond the last one.
    beyond = last[np.searchsorted(last, passed)] == passed
    x[passed[beyond]] += 1
    count[passed[~beyond]] = 0
    length = np.add.reduceat(count, begin) if len(begin) else count
    # Walking on beyond the end fills a trip's last block.
    count[last] += -length % BLOCK
    blocks = length + -length % BLOCK
    start = x + np.repeat(x0, width) + np.repeat(down, width) * enter
    used = np.flatnonzero(count)
    place, stop = (np.cumsum(count) - count)[used], (start + np.repeat(down, width) * (count - 1))[used]
    moves = np.repeat(down.astype(np.int32), blocks)
    moves[place] = start[used] - np.concatenate(([0], stop))[:-1]
    return moves, np.cumsum(moves, dtype=np.int32), np.cumsum(blocks) - blocks, length, down


def _double_steps(near: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """The columns that a falling walk leaves by a diagonal and a second step, of those
    where the line is ``near`` a corner: the first at each corner, unless the walk has
    just passed over it."""
    next_to_last = np.diff(near, prepend=-2) == 1
    near = near[~(next_to_last & (np.diff(leave[near], prepend=0) == 0))]
    place = np.arange(len(near))
    chain = np.maximum.accumulate(np.where(np.diff(near, prepend=-2) == 1, 0, place))
    return near[(place - chain) % 2 == 0]


#: Columns of a ride that its cells are listed with.
RIDE_COLUMNS = ("file_name", "line_no", "ride_id")


def _packed(bits: np.ndarray) -> np.ndarray:
    """One long per block of cells; the first cell's bit is the lowest."""
    return np.packbits(bits, bitorder="little").view("<i8")


def _walk_batches(columns: int, repeats: bool, symmetric: bool):
    """Gives each trip's ``length``, the distance ``down`` to its next row and, for each
    block of its cells, the values of ``BLOCK_VALUES`` (the last one unless ``repeats``)."""

    def walk(batches):
        for batch in batches:
            for i in range(0, len(batch), TRIPS_AT_ONCE):
                pdf = batch[i : i + TRIPS_AT_ONCE]
                sx, sy, ex, ey = (pdf[c].to_numpy() for c in ("sx", "sy", "ex", "ey"))
                moves, cells, begin, length, down = _walk(sx, sy, ex, ey, columns, symmetric)
                stop = np.append(begin[1:], len(moves))
                east, rows = moves != np.repeat(down, stop - begin), moves != 1
                # The move to a block's first cell is not made within the block.
                east[::BLOCK] = rows[::BLOCK] = False
                values = [cells[::BLOCK], _packed(east), _packed(rows)]
                if not repeats:
                    wide = np.abs(ex.astype(np.int64) - sx) + 2 > columns
                    values.append(_packed(_crossed_again(cells, begin, length, wide)))
                flat = np.stack(values, axis=1).ravel().tolist()
                bounds = [(a // BLOCK * len(values)).tolist() for a in (begin, stop)]
                blocks = pd.Series([flat[a:b] for a, b in zip(*bounds, strict=True)], index=pdf.index, dtype=object)
                yield pdf.drop(columns=["sx", "sy", "ex", "ey"]).assign(length=length, down=down, blocks=blocks)

    return walk


def _crossed_again(cells: np.ndarray, begin: np.ndarray, length: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Which cells their trip has crossed before. Only trips as ``wide`` as the grid can
    do so, where a row's end and the next row's start share a number."""
    again = np.zeros(len(cells), bool)
    for trip in np.flatnonzero(wide):
        at = slice(begin[trip], begin[trip] + length[trip])
        again[at] = True
        again[begin[trip] + np.unique(cells[at], return_index=True)[1]] = False
    return again


def distinct_routes(rides: DataFrame) -> DataFrame:
    """Each ride's start and end points without repeats, and whether the ride has
    ``several`` of them."""
    ends = rides.select("ride_id", "start_lon", "start_lat", "end_lon", "end_lat").distinct()
    return ends.withColumn("several", F.count(F.lit(1)).over(Window.partitionBy("ride_id")) > 1)


def route_cells(
    rides: DataFrame, grid: Grid = NYC, symmetric: bool = False, columns: tuple[str, ...] = RIDE_COLUMNS, steps: bool = True
) -> DataFrame:
    """One row per crossed cell of every ride row: ``file_name, line_no,
    ride_id, step, cell`` (step 0 is the walk's first cell), or other ``columns``
    of the ride in place of the first three. Without ``steps``, a cell that a route
    crosses twice is listed once. Grid coordinates are computed in the JVM; only four
    ints per trip cross into Python, and a few bits per cell come back."""
    # Ship the walk with the task, so executors need no installed copy of
    # this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ends = rides.select(
        *columns,
        grid_x("start_lon", grid).alias("sx"),
        grid_y("start_lat", grid).alias("sy"),
        grid_x("end_lon", grid).alias("ex"),
        grid_y("end_lat", grid).alias("ey"),
    )
    values = BLOCK_VALUES[:3] if steps else BLOCK_VALUES
    schema = StructType(list(ends.select(*columns).schema)).add("length", IntegerType()).add("down", IntegerType())
    schema = schema.add("blocks", ArrayType(LongType(), False))
    walked = ends.mapInPandas(_walk_batches(grid.columns, steps, symmetric), schema)
    begins = F.sequence(F.lit(0), F.col("length") - 1, F.lit(BLOCK))
    blocks = walked.select("*", F.posexplode(begins).alias("block", "begin")).select(
        *columns,
        "down",
        "begin",
        F.least(F.lit(BLOCK), F.col("length") - F.col("begin")).alias("n"),
        *[F.get("blocks", F.col("block") * len(values) + i).alias(name) for i, name in enumerate(values)],
    )
    listed = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))

    def made(bits: Column) -> Column:
        """How many of the moves up to a cell are among ``bits``."""
        return F.bit_count(F.call_function("shiftleft", bits, F.lit(BLOCK - 1) - F.col("i")))

    cell = F.col("cell").cast("int") + made(F.col("east")) + F.col("down") * made(F.col("rows"))
    if not symmetric:
        # A falling line's diagonal takes a second step east.
        cell += F.when(F.col("down") < 0, made(F.col("east").bitwiseAND(F.col("rows")))).otherwise(0)
    if steps:
        return listed.select(*columns, (F.col("begin") + F.col("i")).alias("step"), cell.alias("cell"))
    return listed.filter(F.getbit("again", "i") == 0).select(*columns, cell.alias("cell"))


def route_cell_traffic(routes: DataFrame) -> DataFrame:
    """Distinct rides per crossed cell.

    Rides with a single route (``several`` is false) are added up where they are, so a
    busy cell ships partial counts, not ride ids; all others are told apart by their
    ids first. Without that column, any ride may have several routes."""
    several = F.col("several") if "several" in routes.columns else F.lit(True)
    told_apart = routes.select("cell", several.alias("several"), F.when(several, F.col("ride_id")).alias("ride_id"))
    found = told_apart.groupBy("cell", "several", "ride_id").agg(F.count(F.lit(1)).alias("n"))
    return found.groupBy("cell").agg(F.sum(F.when(F.col("several"), F.lit(1)).otherwise(F.col("n"))).alias("rides"))
