"""Where the packaged jobs write their tables.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and the driver can reach it), one fresh sub-folder per run so
concurrent runs never collide.  On a local master with no checkpoint folder
set, a new temporary folder is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by the driver and executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/dunning-{label}-{uuid.uuid4().hex[:12]}"
