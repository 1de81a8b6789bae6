"""Ordered running aggregates that stay parallel when one group is huge.

A window function partitioned by a group key sends the whole group to one
task. Here each group's ordered rows are cut into *blocks*: block totals are
computed by an aggregate, turned into per-block offsets by a window over the
(much smaller) block table, and rows are then scanned within their block only.
A group holding a third of all rows is thus spread over many tasks, and no
task holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    group_cols: list[str],
    major_cols: list[str],
    seq_col: str,
    value_col: str,
    out_col: str,
    block_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows of the same group
    that come strictly earlier in the order ``major_cols, seq_col`` (rows with
    an equal position are not earlier). Null when there is none.

    ``seq_col`` must be integral; blocks are ``(major_cols, seq_col div
    block_rows)``. Equal positions can repeat (copies of one line), so the
    scan within a block uses a range frame ending one position back.

    Without group columns the order is global, and the block table - one row
    per major key and ``block_rows`` rows, e.g. one per log file of under a
    million lines - is ordered in a single task; the rows themselves are
    scanned in parallel."""
    blk = "_blk"
    keyed = df.withColumn(blk, F.floor(F.col(seq_col) / F.lit(block_rows)))
    block_keys = [*group_cols, *major_cols, blk]
    blocks = keyed.groupBy(*block_keys).agg(F.max(value_col).alias("_block_max"))
    prior_blocks = Window.partitionBy(*group_cols).orderBy(*major_cols, blk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(*block_keys, F.max("_block_max").over(prior_blocks).alias("_before_block"))
    within = Window.partitionBy(*block_keys).orderBy(F.col(seq_col)).rangeBetween(
        Window.unboundedPreceding, -1
    )
    scanned = keyed.withColumn("_before_row", F.max(value_col).over(within))
    joined = scanned.join(offsets, on=block_keys, how="left")
    return joined.withColumn(out_col, _greatest_nullable(F.col("_before_block"), F.col("_before_row"))).drop(
        blk, "_before_block", "_before_row"
    )


def _greatest_nullable(a: Column, b: Column) -> Column:
    # greatest() skips nulls, which is what an empty prefix needs.
    return F.greatest(a, b)


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    block_col: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums ``name -> expression`` per group in the
    given order. ``block_col`` must be non-decreasing in that order (e.g. a
    time bucket of the leading time column); it splits each group into blocks
    that are scanned in parallel."""
    blk = "_blk"
    keyed = df.withColumn(blk, block_col)
    block_keys = [*group_cols, blk]
    blocks = keyed.groupBy(*block_keys).agg(*[F.sum(expr).alias(f"_b_{name}") for name, expr in sums.items()])
    prior_blocks = Window.partitionBy(*group_cols).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *block_keys,
        *[F.coalesce(F.sum(f"_b_{name}").over(prior_blocks), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    within = Window.partitionBy(*block_keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    scanned = keyed.select("*", *[F.sum(expr).over(within).alias(f"_r_{name}") for name, expr in sums.items()])
    joined = scanned.join(offsets, on=block_keys, how="left")
    out = joined
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_r_{name}"))
    return out.drop(blk, *[f"_o_{n}" for n in sums], *[f"_r_{n}" for n in sums])
