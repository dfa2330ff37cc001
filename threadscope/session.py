"""Session-level helpers: the shared checkpoint folder and job workspaces.

Iterative jobs cut their lineage with `DataFrame.checkpoint()`, which
writes to the folder the cluster names in `spark.checkpoint.dir`. That
folder must be on shared storage so a lost executor does not lose the
data. Only a local-mode session (tests, a laptop) may fall back to a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only in local mode if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before running "
                "iterative jobs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="threadscope-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_and_test(df: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """`checkpoint`, and whether any row meets the condition, found while writing."""
    seen = Observation()
    saved = checkpoint(df.observe(seen, F.bool_or(condition).alias("any")))
    return saved, bool(seen.get["any"])


def store_and_test(df: DataFrame, condition: Column) -> tuple[DataFrame, bool]:
    """As `checkpoint_and_test`, by way of a written table.

    A checkpoint keeps the size that Spark estimated for it, and a join's
    estimate is the product of its sides. In a loop that joins a table with
    itself the estimates outgrow any number and planning slows to a halt.
    A table read back has its true size.
    """
    seen, path = Observation(), workspace(df.sparkSession, "round")
    df.observe(seen, F.bool_or(condition).alias("any")).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), bool(seen.get["any"])


def workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written tables, beside the checkpoints.

    Each call returns a new, not yet existing path, so a run never
    overwrites another run's output.
    """
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "workspace", f"{job}-{uuid.uuid4().hex[:12]}")
