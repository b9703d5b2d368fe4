"""Where multi-stage jobs keep their intermediate and saved state.

Jobs write to the shared folder named by ``spark.checkpoint.dir`` so that saved
steps and checkpoints survive the loss of an executor.  Only a local session
(tests, a laptop) without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).  A
    local-mode session without one gets a new temporary folder, which is then
    registered as its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="weft-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet rows under ``path``, or none when nothing was ever written there.
    Any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage at ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the session's checkpoint folder and read
    back, so that plans using it several times compute it once and read only
    the columns they need."""
    return save_and_reload(df, new_run_dir(df.sparkSession, "stored"))
