"""Where jobs put what they write: the cluster's shared checkpoint folder.

Jobs that write tables, cut lineage or keep streaming progress need a folder that every
executor can reach. They use ``spark.checkpoint.dir`` from the session, never a
machine-local temporary folder, and each run writes into a fresh sub-folder of it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except PySparkException:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails if the cluster names none."""
    context = _context(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set: set it to a folder every executor can reach")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/marklake/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts lineage, so a lost executor costs at most one step, and lets later plans see the
    table's real size. A join of two stored tables shuffles both sides directly, which is
    what adaptive execution needs to split a hot key.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
