"""Sparse matrix products as join, multiply, sum.

Matrices are coordinate cells ``(row, col, value)``; vectors are ``(idx,
value)``.  No shape is stored or checked; repeated cells each contribute.  A
column that holds a large share of the cells is split over many tasks
(``weft.plans.skew.salted_join``); the sums are partially aggregated before their
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.plans.skew import salted_join


def sum_entries(x: DataFrame) -> DataFrame:
    """One entry per index: repeated vector indices are summed."""
    return x.groupBy("idx").agg(F.sum("value").alias("value"))


def matvec_terms(a: DataFrame, x: DataFrame) -> DataFrame:
    """``A[i,j] * x[j]`` for each stored cell: ``(row, col, value)``.  A missing
    ``x[j]`` reads as 0 and the cell's row is still emitted."""
    xs = sum_entries(x).select(F.col("idx").alias("col"), F.col("value").alias("x"))
    j = salted_join(a, xs, "col", "left")
    return j.select("row", "col", (F.col("value") * F.coalesce(F.col("x"), F.lit(0.0))).alias("value"))


def matvec(a: DataFrame, x: DataFrame) -> DataFrame:
    """``y = A x`` as a vector ``(idx, value)``: one entry per row of ``A``
    with a stored cell, 0 when all its terms are 0 or missing."""
    return matvec_terms(a, x).groupBy(F.col("row").alias("idx")).agg(F.sum("value").alias("value"))


def matmul_terms(a: DataFrame, b: DataFrame) -> DataFrame:
    """``A[i,k] * B[k,j]`` for every pair of cells sharing ``k``:
    ``(row, k, col, value)``.  An index ``k`` present on one side only emits
    nothing."""
    left = a.select(F.col("row"), F.col("col").alias("k"), F.col("value").alias("av"))
    right = b.select(F.col("row").alias("k"), F.col("col"), F.col("value").alias("bv"))
    return salted_join(left, right, "k").select("row", "k", "col", (F.col("av") * F.col("bv")).alias("value"))


def matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """``C = A B`` as cells ``(row, col, value)``; cells summing to zero are
    kept, cells with no term are absent."""
    return matmul_terms(a, b).groupBy("row", "col").agg(F.sum("value").alias("value"))
