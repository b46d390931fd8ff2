"""Per-row callback sinks that run on the executors.

``row_stream`` hands every row of a stream to a writer object with Spark's
``open``/``process``/``close`` protocol. Rows arrive as one JSON text each,
encoded in the JVM, so the Python side only moves text. Delivery is at least
once: after a failure Spark may hand a partition's rows to the writer again.
"""

from __future__ import annotations

import logging
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

# Writer options: instants as UTC ISO text with microseconds; nulls kept out.
ROW_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class LogRowWriter:
    """Logs each row, and the error a partition ends with, through ``logging``."""

    def __init__(self, logger_name: str = "sitestream.rows"):
        self.logger_name = logger_name

    def open(self, partition_id, epoch_id):
        self.log = logging.getLogger(self.logger_name)
        if not self.log.isEnabledFor(logging.INFO):  # a worker starts with warnings only; its error stream is the executor's log
            self.log.setLevel(logging.INFO)
            self.log.addHandler(logging.StreamHandler())
        self.partition_id = partition_id
        self.epoch_id = epoch_id
        return True

    def process(self, row):
        self.log.info("row %s/%s: %s", self.epoch_id, self.partition_id, row[0])

    def close(self, error):
        if error:
            self.log.error("partition %s of batch %s failed: %s", self.partition_id, self.epoch_id, error)


class JsonLinesRowWriter:
    """Writes each partition's rows of a batch to one JSON-lines file.

    The file is named by batch and partition, so a retried partition replaces
    its own file instead of adding a second copy. Any filesystem pyarrow can
    open (local, HDFS, S3) works.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id, epoch_id):
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(self.folder if "://" in self.folder else "file://" + self.folder.removeprefix("file:"))
        filesystem.create_dir(f"{root}/batch={epoch_id}", recursive=True)
        self.out = filesystem.open_output_stream(f"{root}/batch={epoch_id}/part-{partition_id:05d}.jsonl")
        return True

    def process(self, row):
        self.out.write(row[0].encode("utf-8") + b"\n")

    def close(self, error):
        self.out.close()
        if error:
            raise error


def row_stream(
    df: DataFrame, writer, checkpoint: str, trigger: dict | None = None, query_name: str | None = None
) -> DataStreamWriter:
    """Stream every row, as JSON text, to a per-row writer on the executors.

    The writer classes of this module travel by value to the Python workers,
    so executors need nothing installed beyond PySpark and pyarrow.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), ROW_JSON_OPTIONS).alias("row"))
    w = rows.writeStream.foreach(writer).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True}))


def read_row_files(spark, folder: str, schema):
    """Read back what ``JsonLinesRowWriter`` wrote: one row per line, every batch."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(folder)
