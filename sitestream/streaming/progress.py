"""Every micro-batch of a stream, however many: a query itself remembers only its latest."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener


class BatchLog(StreamingQueryListener):
    """Collects the batches of all queries that run inside its ``with`` block."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.batches: list[tuple[str, int, int]] = []
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def __enter__(self) -> BatchLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *failure) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        self.batches.append((str(p.runId), p.batchId, p.numInputRows))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def rows_per_batch(self, query, timeout: float = 60) -> DataFrame:
        """Rows that each batch of an ended query took in."""
        run = str(query.runId)
        with self._news:  # events arrive in order, a moment after the query has ended
            if not self._news.wait_for(lambda: run in self._ended, timeout):
                raise TimeoutError("the query's last batches were not reported in time")
        rows = [(query.name or str(query.id), batch, n) for r, batch, n in self.batches if r == run]
        return self.spark.createDataFrame(rows, "query string, batch_id long, input_rows long")
