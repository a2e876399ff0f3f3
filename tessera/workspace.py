"""Where jobs put the files they write when the caller names no folder.

On a cluster every executor must see the same folder, so the root is the
shared folder named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``).  Each run takes a fresh sub-folder, so a
job never has to delete anything it did not create itself.  Only a session in local mode,
where all tasks share one machine, may go without and gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a path every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has somewhere to write."""
    return shared_root(spark)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"
