"""Keyed results kept up to date from a stream's update-mode output.

``KeyedBatches`` is a ``foreachBatch`` function. Each micro-batch's changed
rows go to a folder of their own, so its cost follows the batch and not the
table, and a retried batch only replaces its own folder. The current row of a
key is chosen when the table is read. Now and then the current rows are written
together, so a reader needs that folder and the few batches after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.sinks.parquet import gather_dates
from sitestream.sources.tables import finished_folders

BATCH = "_batch"


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Rows of all batch folders under ``root``; no rows if a stream has had no batch yet. Other failures are raised."""
    reader = spark.read.schema(schema)
    try:
        return reader.parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.parquet()


class KeyedBatches:
    """Changed rows by batch, read as one row for each key.

    The row of the latest batch counts. With ``prefer``, it is the row that
    sorts first by those columns, from whatever batch; a stream's raw rows can
    then be written directly and the table itself is the state. After every
    ``fold_every`` batches the current rows go to one folder.
    """

    def __init__(
        self, root: str, keys: list[str], schema: StructType, prefer: list[str] | None = None, partition_by: str | None = None, fold_every: int = 16
    ):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.prefer = prefer
        self.partition_by = partition_by
        self.fold_every = fold_every

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self._write(updates, self.root, batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self._write(self.read(updates.sparkSession, batch_id + 1), f"{self.root}-folded", batch_id)

    def _write(self, rows: DataFrame, root: str, batch_id: int) -> None:
        if self.partition_by:
            writer = gather_dates(rows, self.partition_by).write.mode("overwrite").partitionBy(self.partition_by)
        else:
            writer = rows.write.mode("overwrite")
        writer.parquet(f"{root}/{BATCH}={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current row of each key; no rows if no batch was written. Any other failure is raised.

        With ``before``, the rows as they were before that batch.
        """
        schema = StructType([*self.schema]).add(BATCH, "long")
        rows = read_batches(spark, self.root, schema)
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        numbers = [int(name.partition("=")[2]) for name in finished_folders(spark, f"{self.root}-folded")]
        if folded := [n for n in numbers if before is None or n < before - 1]:
            last = max(folded)
            together = read_batches(spark, f"{self.root}-folded", schema).where(F.col(BATCH) == last)
            rows = together.unionByName(rows.where(F.col(BATCH) > last))
        record = F.struct(*[F.col(c) for c in self.schema.names])
        order = F.struct(*[F.col(c) for c in self.prefer]) if self.prefer else -F.col(BATCH)
        return rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in self.keys]).agg(F.min_by(record, order).alias("_row")).select("_row.*")
