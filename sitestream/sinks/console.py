"""Console sink for debugging: prints the first rows of each micro-batch on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def console_stream(
    df: DataFrame,
    checkpoint: str,
    num_rows: int = 20,
    truncate: bool = False,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> DataStreamWriter:
    """Print up to ``num_rows`` rows of every batch, cells untruncated; only those reach the driver."""

    def preview(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            # The count reads the whole batch, which a stream with state needs to go on.
            print(f"Batch {batch_id}: {rows.count()} rows")
            rows.show(num_rows, truncate=truncate)
        finally:
            rows.unpersist()

    w = df.writeStream.foreachBatch(preview).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    return w.trigger(**(trigger or {"availableNow": True}))
