"""Intermediate tables of the operators in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weft.plans.storage import new_run_dir, save_and_reload


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared checkpoint folder
    and read back: later steps neither recompute it nor depend on the executors
    that made it."""
    return save_and_reload(df, new_run_dir(df.sparkSession, name))
