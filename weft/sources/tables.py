"""Loading the input tables and the cleaning every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.plans.prefix import DEFAULT_BLOCK, block_of


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def corpus_lines(article_lines: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct corpus lines: ``(file_name, line_no, line, line_block)``.

    A ``(file_name, line_no)`` pair always carries the same line, so a row
    delivered twice is read once.  The lines are hash-partitioned by file and
    block of ``block_size`` consecutive line numbers: the de-duplication and
    every later per-line window (running sums inside a block) run in this one
    shuffle, and a very large file is spread over many tasks.
    """
    d = article_lines.select("file_name", "line_no", "line").withColumn(
        "line_block", block_of("line_no", block_size)
    )
    return d.repartition("file_name", "line_block").dropDuplicates(
        ["file_name", "line_block", "line_no"]
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating: ``(user_id, item_id, rating)``.

    Rows with a null rating are dropped; every other row counts, repeats and
    out-of-range values included.
    """
    return ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "rating"
    )


def matrix_cells(cells: DataFrame) -> DataFrame:
    """Non-null coordinate cells ``(row, col, value)`` of a sparse matrix table
    with ``row_idx, col_idx, cell_value``."""
    return cells.where(F.col("cell_value").isNotNull()).select(
        F.col("row_idx").alias("row"),
        F.col("col_idx").alias("col"),
        F.col("cell_value").cast("double").alias("value"),
    )


def vector_entries(entries: DataFrame) -> DataFrame:
    """Non-null vector entries ``(idx, value)`` of a table with ``idx, entry_value``."""
    return entries.where(F.col("entry_value").isNotNull()).select(
        "idx", F.col("entry_value").cast("double").alias("value")
    )
