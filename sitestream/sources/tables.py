"""Readers for the landed table, collector drops and the progress log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sitestream.schema import COMMITS_SCHEMA, DROPS_SCHEMA, LANDED_SCHEMA


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is one file and not a folder."""
    store, target = _in_store(spark, path)
    return store.exists(target) and store.getFileStatus(target).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path, in any store that Spark reads."""
    store, target = _in_store(spark, path)
    return store.exists(target)


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a Spark job has written to the end, in any store that Spark reads."""
    store, target = _in_store(spark, path)
    folders = [f.getPath() for f in store.listStatus(target)] if store.exists(target) else []
    return [f.getName() for f in folders if path_exists(spark, f"{f.toString()}/_SUCCESS")]


def _in_store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files with a fixed schema.

    A folder streams all its part files. For a single file, its folder is
    streamed with that name as the filter, since Spark's file source watches
    folders.
    """
    reader = spark.readStream.schema(schema)
    folder = path.rstrip("/")
    if is_file(spark, folder):
        folder, _, name = folder.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder or ".")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Landed events with the declared schema (``date`` stays text)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Collector drops: one row per shipped line (path, line, value)."""
    return spark.read.schema(DROPS_SCHEMA).parquet(path)


def stream_drops(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collector drops as a stream of new files."""
    return stream_table(spark, path, DROPS_SCHEMA, max_files_per_trigger)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Progress log of an earlier stream run."""
    return spark.read.schema(COMMITS_SCHEMA).parquet(path)
