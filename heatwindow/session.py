"""Where jobs keep checkpoints and outputs when the caller names no folder.

The cluster names a shared folder in ``spark.checkpoint.dir``; every job run
takes a new sub-folder of it, so runs never share or overwrite each other's
state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``; an error when it is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
