"""Joins that stay balanced when one key holds a large share of the rows.

``salted_self_join`` pairs the rows of each group with each other (the
co-occurrence join).  A group of ``h`` rows yields ``h * h`` pairs; a heavy group
is split into ``ceil(h / chunk)`` salted slices, each paired with the whole
group in its own task, so no task emits more than ``chunk * h`` pairs.

``grid_product`` builds every pair of a left and a right row for results that
are defined as a full grid (every user with every title).  Both sides are cut
into hash blocks and joined on the block pair, so the grid is produced by many
equal tasks and neither side is broadcast.

``salted_join`` joins two tables when some keys hold a large share of the first one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SELF_JOIN_CHUNK = 512
GRID_BLOCK_ROWS = 2048
MOST_GRID_TASKS = 2000
HEAVY_KEYS = 1000
HEAVY_CHUNK = 4096
MOST_SLICES = 1024


def salted_self_join(
    df: DataFrame,
    key: str,
    left_cols: dict[str, str],
    right_cols: dict[str, str],
    chunk: int = SELF_JOIN_CHUNK,
) -> DataFrame:
    """Every ordered pair of rows sharing ``key`` (a row pairs with itself too).

    ``left_cols`` / ``right_cols`` map input columns to their output names on
    each side of the pair.  Output: ``key`` plus both renamed column sets.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_h"))
    d = df.join(sizes, key).withColumn(
        "_slices", F.ceil(F.col("_h") / F.lit(chunk)).cast("int")
    )
    salt_src = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in left_cols])
    left = d.select(
        key,
        F.pmod(F.xxhash64(salt_src), F.col("_slices")).cast("int").alias("_salt"),
        *[F.col(c).alias(a) for c, a in left_cols.items()],
    )
    right = d.select(
        key,
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_salt"),
        *[F.col(c).alias(a) for c, a in right_cols.items()],
    )
    return left.join(right, [key, "_salt"]).drop("_salt")


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def grid_product(
    left: DataFrame,
    right: DataFrame,
    left_key: Sequence[str],
    right_key: Sequence[str],
    block_rows: int = GRID_BLOCK_ROWS,
    left_rows: int | None = None,
) -> DataFrame:
    """All pairs of a ``left`` row and a ``right`` row.

    Each side gets a hash block of its key; the left side is repeated once per
    right block and the right side once per left block, then the two are
    equi-joined on (left block, right block).  With both block sizes near
    ``block_rows`` every task emits about ``block_rows ** 2`` pairs and the
    shuffle carries ``|left| * |right| / block_rows`` rows, a small fraction of
    the grid itself.  Where right rows are large, bigger left blocks of
    ``left_rows`` repeat them less often.  The number of tasks follows the blocks, for
    the inputs are small where the grid is large.
    """
    n_left_blocks = _blocks(left.count(), left_rows or block_rows)
    n_right_blocks = _blocks(right.count(), block_rows)

    def hash_block(cols: Sequence[str], n: int):
        return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")

    lft = left.withColumn("_lb", hash_block(left_key, n_left_blocks)).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(n_right_blocks - 1)))
    )
    rgt = right.withColumn("_rb", hash_block(right_key, n_right_blocks)).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(n_left_blocks - 1)))
    )
    tasks = min(n_left_blocks * n_right_blocks, MOST_GRID_TASKS)
    if tasks > 1:
        lft, rgt = (side.repartition(tasks, "_lb", "_rb") for side in (lft, rgt))
    return lft.join(rgt, ["_lb", "_rb"]).drop("_lb", "_rb")


def heavy_keys(df: DataFrame, key: str, chunk: int = HEAVY_CHUNK) -> DataFrame:
    """``(key, _slices)`` for the keys that hold the most rows of ``df``, each more than
    ``chunk``, with the number of slices to cut them into.

    There are never more than ``HEAVY_KEYS``, so the table can always be broadcast; any
    other key holds less than one row in ``HEAVY_KEYS``.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_h")).orderBy(F.desc("_h")).limit(HEAVY_KEYS)
    slices = F.least(F.ceil(F.col("_h") / F.lit(chunk)), F.lit(MOST_SLICES)).cast("int")
    return sizes.where((F.col("_h") > chunk) & F.col(key).isNotNull()).select(key, slices.alias("_slices"))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", chunk: int = HEAVY_CHUNK) -> DataFrame:
    """Joins on ``key`` (``how``: inner, left or left_semi) and splits the heavy keys of ``big``.

    Heavy keys are looked up in a small broadcast table before anything is shuffled by
    ``key``.  Their rows are dealt over slices by a hash of the row, and the rows of ``small``
    with such a key are repeated once per slice; all other rows join as usual.
    """
    heavy = F.broadcast(heavy_keys(big, key, chunk))
    slices = F.coalesce("_slices", F.lit(1))
    row = F.xxhash64(*[F.col(c) for c in big.columns])
    left = big.join(heavy, key, "left").withColumn("_salt", F.pmod(row, slices).cast("int")).drop("_slices")
    right = small.join(heavy, key, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return left.join(right, [key, "_salt"], how).drop("_salt")
