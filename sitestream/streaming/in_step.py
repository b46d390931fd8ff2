"""Several tables from one stream, in which readers always find the same batches.

Each micro-batch is written to a folder of its own in every table, and then
named as complete. Readers take complete batches only, so a batch that fails
between two tables shows in neither; its repeat replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.sinks.parquet import gather_dates
from sitestream.sources.tables import finished_folders
from sitestream.streaming.upsert import read_batches

BATCH = "batch_id"


class TablesInStep:
    """``foreachBatch`` function that files a batch in all tables under ``root``, and their reader.

    ``tables`` gives each table's rows from those of the stream. Rows without a ``date`` are left out.
    """

    def __init__(self, root: str, tables: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root, self.tables = root.rstrip("/"), tables

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()  # one micro-batch, parsed once for all tables
        try:
            for name, build in self.tables.items():
                dated = build(rows).where(F.col("date").isNotNull())
                gather_dates(dated).write.mode("overwrite").partitionBy("date").parquet(f"{self.root}/{name}/{BATCH}={batch_id}")
        finally:
            rows.unpersist()
        batch.sparkSession.range(0).write.mode("overwrite").parquet(f"{self.root}/_complete/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, schema: StructType) -> dict[str, DataFrame]:
        """All tables as of one moment. ``schema`` is that of the stream's rows."""
        last = max((int(n.partition("=")[2]) for n in finished_folders(spark, f"{self.root}/_complete")), default=-1)
        empty = spark.createDataFrame([], schema)
        return {
            name: read_batches(spark, f"{self.root}/{name}", StructType([*build(empty).schema]).add(BATCH, "long")).where(F.col(BATCH) <= last).drop(BATCH)
            for name, build in self.tables.items()
        }
