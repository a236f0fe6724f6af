"""Where jobs put the tables they write.

Jobs that persist intermediate or output tables (the clean price CSV, the merged
price table, streaming state) write below the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder must be reachable from every executor
(HDFS, object storage or a shared mount), which is why a machine-local temporary
folder is only ever used for a local-mode session that has no setting at all.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="trendcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/trendcast/{purpose}/{uuid.uuid4().hex}"
