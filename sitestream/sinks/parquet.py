"""Date-partitioned Parquet file sink (exactly-once through its commit log)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

#: Tasks that write the rows of one date, and so the files it gets from a micro-batch, at most.
TASKS_PER_DATE = 8


def gather_dates(rows: DataFrame, partition_by: str = "date") -> DataFrame:
    """Bring the rows of each date to a few tasks before they are written by date.

    Each task writes a file for every date it has rows of. A stream with state
    spreads all dates over all its tasks, which would make tasks times dates files.
    """
    return rows.repartition(partition_by, F.spark_partition_id() % TASKS_PER_DATE)


def parquet_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: str | None = "date",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> DataStreamWriter:
    """Append a stream to Parquet under ``date=YYYY-MM-DD`` folders."""
    writer = (
        (gather_dates(df, partition_by) if partition_by else df)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True}))
