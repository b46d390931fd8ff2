"""Where jobs put the folders they write: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names shared storage that survives the
loss of an executor; every run takes a fresh sub-folder of it, because a
stream's checkpoint and its output folder belong together and must not be
reused by another run. A local session without the setting gets a private
folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a private one for local sessions."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    base = tempfile.mkdtemp(prefix="sitestream-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of an input table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
