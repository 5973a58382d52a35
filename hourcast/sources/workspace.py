"""Where jobs keep the tables and models they write.

Stored stages need a folder every executor can reach. The session's
checkpoint folder (``spark.checkpoint.dir``) is that shared place on a
cluster, so run folders go beneath it. Only a local-mode session without a
checkpoint folder gets a fresh temporary one, set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "stored stages and checkpoints are written beneath it")
        root = tempfile.mkdtemp(prefix="hourcast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of ``name``; nothing else writes there."""
    return f"{work_root(spark)}/hourcast-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder, which is set if need be."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
