"""Where jobs write intermediate and published tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session).  Only when the session has none, and Spark runs in
local mode, is a private temporary folder created and registered; on a cluster
an unset checkpoint folder is an error, because a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up as described in the module docstring."""
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="subscope-")
        spark.conf.set(_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root (never reused)."""
    return os.path.join(checkpoint_root(spark), "subscope", job, uuid.uuid4().hex)


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Cuts the lineage at a durable, shared location, so later stages (and task
    retries after an executor loss) read the written files instead of
    recomputing the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
