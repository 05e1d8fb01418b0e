"""Where jobs write: the folder that all executors share."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in one process that names none gets a temporary one; on a cluster that is an error,
    since executors would not see each other's files.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share, "
                               "or pass an output path")
        root = tempfile.mkdtemp(prefix="wavelens-")
        context.setCheckpointDir(root)
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, data_dir: str) -> str:
    """A fresh output folder for ``job`` over the tables in ``data_dir``.

    No two calls share a folder, so a result stays readable when the job runs again.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/wavelens/{job}/{tag}-{uuid.uuid4().hex[:12]}"
