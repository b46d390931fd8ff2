"""The ingest job: topic stream to the date-partitioned landed table.

``clean_stream`` is the transform chain (decode, parse, time, date, keep dated
records, drop exact copies). ``start_ingest`` declares the catalog table,
starts the Parquet sink and any extra sinks, each with its own checkpoint.
``await_queries`` waits for them and, if any fails, stops the rest and raises.
Late records need no watermark: each lands under its own event date whenever
it arrives, because the sink only appends.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitestream.operators.ingest import clean_topic, landed_rows
from sitestream.plans.catalog import declare_events_table, refresh_events_table
from sitestream.plans.committed import CommittedTable
from sitestream.schema import LANDED_COLUMNS, RECORD_KEY
from sitestream.sinks.parquet import parquet_stream
from sitestream.streaming.offsets import SeenOffsets

# An extra sink: given the cleaned stream and its own checkpoint, start a query.
ExtraSink = Callable[[DataFrame, str], StreamingQuery]


def clean_stream(source: DataFrame, fallback: bool = False, dedupe: bool = True) -> DataFrame:
    """Landed rows of a topic stream.

    ``dedupe`` drops exact copies of a record (same topic, partition, offset)
    with streaming state keyed by the record key alone. Kafka never repeats an
    offset, so a Kafka source can turn it off and keep no state at all.
    """
    if dedupe:
        # Copies are dropped before parsing, so the parse runs after the
        # state store's shuffle, spread over all its partitions.
        source = source.dropDuplicates(RECORD_KEY)
    timed = clean_topic(source, fallback=fallback, keep=RECORD_KEY)
    return landed_rows(timed).select(*LANDED_COLUMNS)


def start_ingest(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    checkpoint: str,
    table: str | None = None,
    database: str = "site",
    fallback: bool = False,
    dedupe: bool = True,
    extra_sinks: Sequence[ExtraSink] = (),
    trigger: dict | None = None,
    hive: bool = False,
) -> tuple[list[StreamingQuery], str | None]:
    """Start the ingest; return its queries and the qualified table name."""
    name = declare_events_table(spark, path, table, database, hive) if table else None
    cleaned = clean_stream(source, fallback=fallback, dedupe=dedupe)
    queries = [parquet_stream(cleaned, path, f"{checkpoint}/parquet", trigger=trigger).start()]
    try:
        for i, sink in enumerate(extra_sinks):
            queries.append(sink(cleaned, f"{checkpoint}/sink-{i}"))
    except Exception:
        stop_all(queries)
        raise
    return queries, name


def commit_stream(
    source: DataFrame,
    table: CommittedTable,
    checkpoint: str,
    fallback: bool = False,
    dedupe: bool = True,
    trigger: dict | None = None,
    writer: str = "ingest",
    on_commit: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """The ingest into a table that is maintained in between: each micro-batch is one commit to its current state.

    ``dedupe`` drops copies of records by ranges of offsets, kept beside the
    checkpoint, so the stream needs no state of its own.
    ``writer`` names the checkpoint to the table, which skips batches that it
    has from it already. ``on_commit`` is called after each batch, when readers
    see it; upkeep can run there while the stream goes on.
    """

    seen = SeenOffsets(f"{checkpoint.rstrip('/')}-seen")

    def append(rows: DataFrame, batch: int) -> None:
        new = seen.new_records(rows, batch) if dedupe else rows
        table.append(clean_stream(new, fallback=fallback, dedupe=False), writer, batch)
        if on_commit:
            on_commit()

    return source.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_queries(
    queries: Sequence[StreamingQuery], timeout: float | None = None, poll: float = 0.2, on_batch: Callable[[], None] | None = None
) -> None:
    """Wait until every query ends; on the first failure stop the others and raise.

    ``on_batch`` is called whenever the first query has finished another batch.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    seen = None
    while True:
        if on_batch and (done := queries[0].lastProgress) and done["batchId"] != seen:
            seen = done["batchId"]
            on_batch()
        for q in queries:
            err = q.exception()
            if err is not None:
                stop_all(queries)
                raise err
        if not any(q.isActive for q in queries):
            return
        if deadline is not None and time.monotonic() > deadline:
            stop_all(queries)
            raise TimeoutError("streaming queries did not finish in time")
        time.sleep(poll)


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    checkpoint: str,
    table: str | None = None,
    database: str = "site",
    fallback: bool = False,
    dedupe: bool = True,
    extra_sinks: Sequence[ExtraSink] = (),
    trigger: dict | None = None,
    hive: bool = False,
    timeout: float | None = None,
) -> tuple[list[StreamingQuery], str | None]:
    """Run the ingest until its input is exhausted (or it fails); the table shows each batch as it lands."""
    queries, name = start_ingest(
        spark, source, path, checkpoint, table, database, fallback, dedupe, extra_sinks, trigger, hive
    )
    await_queries(queries, timeout, on_batch=(lambda: refresh_events_table(spark, name, hive)) if name else None)
    if name:
        refresh_events_table(spark, name, hive)
    return queries, name
