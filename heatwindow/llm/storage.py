"""Shared folders for intermediate tables and for the files that jobs write.

Everything goes under the folder named in ``spark.checkpoint.dir``, which the
driver and all executors reach, so a lost executor never takes data with it.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from heatwindow.session import new_run_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name``; without a shared folder, a local session gets one of its machine."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"heatwindow-{name}-") + "/table"
    return new_run_folder(spark, name)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet and read back, which cuts its lineage."""
    spark = frame.sparkSession
    folder = new_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def passing(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """``frame`` as from ``materialize``, for a while: its new folder goes when the block ends."""
    spark = frame.sparkSession
    folder = new_folder(spark, name)
    frame.write.option("compression", "zstd").parquet(folder)
    try:
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        files, path = file_system(folder)
        files.delete_dir(path)


def spread(frame: DataFrame, *by) -> DataFrame:
    """``frame`` over all shuffle partitions.

    For small tables of large files: with a stated number, adaptive execution
    doesn't put rows that are small themselves into one task.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the folder's path in it; Spark's ``s3a`` is Arrow's ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))
