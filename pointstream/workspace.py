"""Where jobs keep their tables, checkpoints, quarantine and models.

Every path lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only a
local-mode session with neither set gets a fresh temporary folder, so tests and
laptops work while a cluster job never writes to a machine-local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                "before running pointstream jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="pointstream-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Run:
    """Folders of one job run: stored tables, checkpoints, quarantine, text sinks."""

    base: str

    def table(self, *parts: str) -> str:
        return "/".join([self.base, "tables", *parts])

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/checkpoints/{name}"

    def quarantine(self, name: str) -> str:
        return f"{self.base}/quarantine/{name}"

    def folder(self, name: str) -> str:
        return f"{self.base}/{name}"


def new_run(spark: SparkSession, job: str) -> Run:
    """A fresh run folder for ``job``; reruns never see each other's state."""
    return Run(f"{shared_root(spark)}/pointstream/{job}/{uuid.uuid4().hex}")


def model_folder(spark: SparkSession, name: str) -> str:
    """Folder for saved models, shared by training and scoring jobs."""
    return f"{shared_root(spark)}/pointstream/models/{name}"
