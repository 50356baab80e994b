"""Where jobs write their tables.

Written tables cut lineage and survive lost executors, so they go under the shared folder the
cluster names in ``spark.checkpoint.dir`` (for example an object-store prefix), never into a
machine-local temporary folder. The setting is read from the session; callers configure it.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return location.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/platewise/{label}-{uuid.uuid4().hex}"


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it, for tasks that write or read single files.

    Locations are plain paths or addresses of any storage that PyArrow can open."""
    if location.startswith("file:"):
        location = "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
