"""Distributed running sums over long ordered sequences.

A running sum over the lines of one file is a window over that file.  When a
single file holds a large share of the corpus, such a window would put it in one
task.  ``running_offsets`` splits each sequence into blocks of ``block_size``
consecutive order values: the running sum inside a block is a window over at
most one block, and the block totals (one small row per block) get their own
running sum.  Both windows stay bounded whatever the size of a sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1024


def block_of(order_col: str, block_size: int = DEFAULT_BLOCK):
    """The block number of an integer order value."""
    return F.floor(F.col(order_col) / F.lit(block_size)).cast("long")


def running_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    offset_col: str = "offset",
    total_col: str | None = "total",
    block_col: str | None = None,
    block_size: int = DEFAULT_BLOCK,
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Adds ``offset_col``: the sum of ``value_col`` over the earlier rows of the
    same ``keys`` group in ``order_col`` order (ties broken by ``tie_cols``), and
    ``total_col``: the group's total.

    ``block_col`` names an existing block column (rows of a block share it and
    blocks follow ``order_col`` order); otherwise one is derived from
    ``order_col``.  Rows whose ``value_col`` is null count as 0.
    """
    keys = list(keys)
    blk = block_col or "_blk"
    d = df if block_col else df.withColumn(blk, block_of(order_col, block_size))
    val = F.coalesce(F.col(value_col).cast("long"), F.lit(0))

    within = (
        Window.partitionBy(*keys, blk)
        .orderBy(order_col, *tie_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    d = d.withColumn("_local", F.coalesce(F.sum(val).over(within), F.lit(0)))

    blocks = d.groupBy(*keys, blk).agg(F.sum(val).alias("_bsum"))
    earlier = (
        Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    )
    cols = [
        *keys,
        blk,
        F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_boff"),
    ]
    if total_col:
        cols.append(F.sum("_bsum").over(Window.partitionBy(*keys)).alias(total_col))
    blocks = blocks.select(*cols)

    out = d.join(blocks, [*keys, blk]).withColumn(
        offset_col, F.col("_boff") + F.col("_local")
    )
    drop = ["_local", "_boff"] + ([] if block_col else [blk])
    return out.drop(*drop)
