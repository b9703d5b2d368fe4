"""Sparse products over ``matrix_cells`` (A), ``factor_cells`` (B) and
``vector_entries`` (x)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import linalg
from weft.plans import jobs
from weft.plans.storage import new_run_dir
from weft.sources.tables import matrix_cells, read_table, vector_entries


def _a(spark, d):
    return matrix_cells(read_table(spark, d, "matrix_cells"))


def _b(spark, d):
    return matrix_cells(read_table(spark, d, "factor_cells"))


def _x(spark, d):
    return vector_entries(read_table(spark, d, "vector_entries"))


_XA = """WITH a AS (SELECT row_idx, col_idx, cell_value AS v FROM matrix_cells WHERE cell_value IS NOT NULL),
x AS (SELECT idx, sum(entry_value) AS x FROM vector_entries WHERE entry_value IS NOT NULL GROUP BY idx)"""


def matvec_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product term of every stored cell of A with x."""
    t = linalg.matvec_terms(_a(spark, tables_dir), _x(spark, tables_dir))
    return t.select(F.col("row").alias("row_idx"), F.col("col").alias("col_idx"), "value")


MATVEC_TERMS_SQL = _XA + """
SELECT row_idx, col_idx, v * coalesce(x, 0.0) AS value FROM a LEFT JOIN x ON a.col_idx = x.idx
"""


def matvec_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix-vector job: terms, then ``y = A x``, both written as text."""
    return jobs.matvec_job(_a(spark, tables_dir), _x(spark, tables_dir), new_run_dir(spark, "matvec"))


MATVEC_JOB_SQL = _XA + """
SELECT row_idx AS idx, sum(v * coalesce(x, 0.0)) AS value FROM a LEFT JOIN x ON a.col_idx = x.idx GROUP BY row_idx
"""

_AB = """WITH a AS (SELECT row_idx, col_idx, cell_value AS v FROM matrix_cells WHERE cell_value IS NOT NULL),
b AS (SELECT row_idx, col_idx, cell_value AS v FROM factor_cells WHERE cell_value IS NOT NULL)"""


def matmul_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product term ``A[i,k] * B[k,j]``."""
    t = linalg.matmul_terms(_a(spark, tables_dir), _b(spark, tables_dir))
    return t.select(F.col("row").alias("row_idx"), "k", F.col("col").alias("col_idx"), "value")


MATMUL_TERMS_SQL = _AB + """
SELECT a.row_idx, a.col_idx AS k, b.col_idx, a.v * b.v AS value FROM a JOIN b ON a.col_idx = b.row_idx
"""


def matmul_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix-matrix job: terms, then ``C = A B``, both written as text."""
    c = jobs.matmul_job(_a(spark, tables_dir), _b(spark, tables_dir), new_run_dir(spark, "matmul"))
    return c.select(F.col("row").alias("row_idx"), F.col("col").alias("col_idx"), "value")


MATMUL_JOB_SQL = _AB + """
SELECT a.row_idx, b.col_idx, sum(a.v * b.v) AS value FROM a JOIN b ON a.col_idx = b.row_idx
GROUP BY a.row_idx, b.col_idx
"""
