"""Streaming jobs over a data folder: sinks, replays, publishing, stateful views.

Each run reads ``site_topic.parquet`` (or ``json_drops.parquet``) as a file
stream and writes into a fresh workspace folder; the returned DataFrame reads
what the run wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.operators import audit, typed
from sitestream.operators.ingest import clean_topic, landed_rows, parse_records, with_event_time
from sitestream.operators.repair import repaired_records
from sitestream.operators.unknown_keys import land_with_unknown_keys, unknown_values
from sitestream.plans.ingest import ingest_topic_folder
from sitestream.plans.workspace import fresh_folder, table_path
from sitestream.schema import LANDED_COLUMNS, LANDED_SCHEMA, RECORD_KEY
from sitestream.sinks.console import console_stream
from sitestream.sinks.parquet import parquet_stream
from sitestream.sinks.rows import JsonLinesRowWriter, LogRowWriter, read_row_files, row_stream
from sitestream.sinks.topic import publish_frame, publish_stream, topic_frame
from sitestream.sources.tables import read_commits, read_landed, stream_drops
from sitestream.sources.topic import stream_topic
from sitestream.streaming import stateful
from sitestream.streaming.in_step import TablesInStep
from sitestream.streaming.outcomes import REJECTED_SCHEMA, OutcomeBatches, outcome_stream
from sitestream.streaming.pipeline import await_queries, clean_stream
from sitestream.streaming.progress import BatchLog


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_topic(spark, table_path(folder, "site_topic"))


def _file_outcomes(spark: SparkSession, folder: str, job: str) -> tuple[str, OutcomeBatches]:
    """Ingest the topic with an account of every record; return the work folder and what was written."""
    work = fresh_folder(spark, job)
    sink = OutcomeBatches(f"{work}/ingest")
    await_queries([outcome_stream(_topic_stream(spark, folder), sink, f"{work}/checkpoints/ingest").start()])
    return work, sink


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Land valid records and write every other record, with reason and raw body, to a quarantine table."""
    _, sink = _file_outcomes(spark, folder, "quarantine_rejects")
    return sink.rejected(spark)


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Mend rejected records that allow it, and land them by date.

    The quarantine table is read as a stream with a checkpoint of its own, so
    another replay lands only what has been rejected since.
    """
    work, sink = _file_outcomes(spark, folder, "quarantine_replay")
    rejected = spark.readStream.schema(REJECTED_SCHEMA).parquet(sink.rejected_path)
    repaired = repaired_records(rejected.dropDuplicates(RECORD_KEY))
    await_queries([parquet_stream(repaired, f"{work}/repaired", f"{work}/checkpoints/repaired").start()])
    return spark.read.schema(repaired.schema).parquet(f"{work}/repaired")


def fan_out_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned stream to the Parquet table and a per-row file-writing callback; returns the callback's rows."""
    work = fresh_folder(spark, "fan_out_sinks")
    rows_dir = f"{work}/row_sink"

    def row_files(cleaned, checkpoint):
        return row_stream(cleaned, JsonLinesRowWriter(rows_dir), checkpoint).start()

    ingest_topic_folder(spark, table_path(folder, "site_topic"), "fan_out_sinks", extra_sinks=[row_files])
    return read_row_files(spark, rows_dir, LANDED_SCHEMA)


def _watched_ingest(spark: SparkSession, folder: str, job: str, start) -> DataFrame:
    """Ingest the topic with a debugging sink beside the table; return the rows that sink saw in each batch."""
    queries = []

    def sink(cleaned, checkpoint):
        queries.append(start(cleaned, checkpoint))
        return queries[-1]

    with BatchLog(spark) as log:
        ingest_topic_folder(spark, table_path(folder, "site_topic"), job, extra_sinks=[sink])
        return log.rows_per_batch(queries[0])


def row_log_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Log every landed row through a callback on the executors; returns rows seen per batch."""
    return _watched_ingest(spark, folder, "row_log_sink", lambda rows, checkpoint: row_stream(rows, LogRowWriter(), checkpoint).start())


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print each micro-batch of landed rows, untruncated, 20 rows a batch; returns rows seen per batch."""
    return _watched_ingest(spark, folder, "console_preview", lambda rows, checkpoint: console_stream(rows, checkpoint).start())


def file_drop_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream collector JSON-lines drops into a landed table; a (path, line) lands once."""
    work = fresh_folder(spark, "file_drop_ingest")
    # A re-shipped file repeats (path, line); each lands once.
    drops = stream_drops(spark, table_path(folder, "json_drops")).dropDuplicates(["path", "line"])
    timed = with_event_time(parse_records(drops, text=F.col("value"), keep=["path", "line"]))
    landed = landed_rows(timed).select(*LANDED_COLUMNS)
    q = parquet_stream(landed, f"{work}/landed", f"{work}/checkpoints/landed").start()
    await_queries([q])
    return read_landed(spark, f"{work}/landed")


def resume_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic from each partition's last committed end offset onward."""
    work = fresh_folder(spark, "resume_from_commits")
    resume = audit.resume_offsets(read_commits(spark, table_path(folder, "ingest_commits")))
    source = _topic_stream(spark, folder)
    # One row per topic partition: a stream-static join against a broadcast
    # of bounded size. Offsets below the topic's earliest are simply absent.
    taken = source.join(F.broadcast(resume), ["topic", "partition"], "left").where(
        F.col("committed_end").isNull() | (F.col("offset") >= F.col("committed_end"))
    )
    q = parquet_stream(clean_stream(taken.drop("committed_end")), f"{work}/landed", f"{work}/checkpoints/landed").start()
    await_queries([q])
    return read_landed(spark, f"{work}/landed")


def publish_events(spark: SparkSession, folder: str, target: str = "site.replay") -> DataFrame:
    """Publish landed events as keyless JSON messages to a (file-backed) topic; returns the messages."""
    work = fresh_folder(spark, "publish_events")
    messages = topic_frame(read_landed(spark, table_path(folder, "site_landed")), target)
    publish_frame(messages, path=f"{work}/topic")
    return spark.read.parquet(f"{work}/topic")


def republish_clean_stream(spark: SparkSession, folder: str, target: str = "site.clean") -> DataFrame:
    """Clean the raw topic stream as the ingest does and publish each landed row to a clean topic."""
    work = fresh_folder(spark, "republish_clean_stream")
    messages = topic_frame(clean_stream(_topic_stream(spark, folder)), target)
    q = publish_stream(messages, f"{work}/checkpoints/publish", path=f"{work}/topic").start()
    await_queries([q])
    return spark.read.parquet(f"{work}/topic")


TYPED = {
    "user_click": typed.click_events,
    "product_interaction": typed.product_interactions,
    "conversion_event": typed.conversions_typed,
    "user_signup": typed.signups_typed,
    "session_data": typed.sessions_typed,
}


def keep_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Land events with the keys that the schema does not know, and read those keys back from the landed table."""
    work = fresh_folder(spark, "keep_unknown_keys")
    rows = land_with_unknown_keys(_topic_stream(spark, folder).dropDuplicates(RECORD_KEY))
    await_queries([parquet_stream(rows, f"{work}/landed", f"{work}/checkpoints").start()])
    return unknown_values(spark.read.schema(rows.schema).parquet(f"{work}/landed"))


def typed_stream(source: DataFrame) -> DataFrame:
    """A topic stream as classified records, each once, for the typed tables."""
    return typed.classified_records(source.dropDuplicates(RECORD_KEY))


def typed_tables_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five typed tables, dated rows only, each partitioned by date; summarise what was written."""
    work = fresh_folder(spark, "typed_tables_landing")
    records, sink = typed_stream(_topic_stream(spark, folder)), TablesInStep(f"{work}/tables", TYPED)
    await_queries([records.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoints").trigger(availableNow=True).start()])
    counts = [
        rows.groupBy(F.col("date").cast("string").alias("date")).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("event_kind"), "date", "rows")
        for kind, rows in sink.read(spark, records.schema).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _stateful_start(spark: SparkSession, folder: str, job: str, build, keys: list[str]):
    """Start a stateful view of the cleaned stream, upserted by ``keys`` as batches arrive."""
    work = fresh_folder(spark, job)
    view = build(clean_stream(_topic_stream(spark, folder)))
    sink = stateful.KeyedBatches(f"{work}/result", keys, view.schema)
    q = stateful.update_writer(view, sink, f"{work}/checkpoints/state", None).start()
    return q, sink


def _stateful_run(spark: SparkSession, folder: str, job: str, build, keys: list[str]):
    q, sink = _stateful_start(spark, folder, job, build, keys)
    await_queries([q])
    return sink.read(spark)


def stream_windowed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per kind in five-minute event-time windows, kept up to date as the stream runs."""
    return _stateful_run(
        spark, folder, "stream_windowed_counts", stateful.windowed_kind_counts, ["window_start", "event_kind"]
    )


def stream_hourly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct users per event-time hour, from two stateful queries on the stream."""
    q1, rows_sink = _stateful_start(spark, folder, "stream_hourly_rows", stateful.hourly_rows, ["hour"])
    q2, users_sink = _stateful_start(spark, folder, "stream_hourly_users", stateful.hourly_users, ["hour"])
    await_queries([q1, q2])
    rows, users = rows_sink.read(spark), users_sink.read(spark)
    return rows.join(users, "hour", "left").select("hour", "rows", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def stream_running_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running conversion totals per user, upserted as batches arrive."""
    return _stateful_run(spark, folder, "stream_running_user_totals", stateful.user_conversion_totals, ["user_id"])


def stream_session_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user sessions from the stream, closed after 30 minutes without events."""
    from sitestream.operators.sessions import activity_windows

    slots = _stateful_run(spark, folder, "stream_session_windows", stateful.user_slots, ["user_id", "slot"])
    return activity_windows(slots)


def stream_dedup_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Landed records with producer retries removed: per body, the earliest-arriving record."""
    work = fresh_folder(spark, "stream_dedup_bodies")
    source = _topic_stream(spark, folder).dropDuplicates(RECORD_KEY).withColumnRenamed("timestamp", "broker_time")
    timed = clean_topic(
        source.select(*RECORD_KEY, "broker_time", "value", F.sha2("value", 256).alias("digest")),
        keep=RECORD_KEY + ["broker_time", "digest"],
    )
    keyed = landed_rows(timed, extra=RECORD_KEY + ["broker_time", "digest"])
    # Rows are only ever appended, by date; the earliest record of each body
    # digest is chosen when the table is read.
    sink = stateful.KeyedBatches(f"{work}/result", ["digest"], keyed.schema, prefer=["broker_time", "partition", "offset"], partition_by="date")
    q = (
        keyed.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{work}/checkpoints/state")
        .trigger(availableNow=True)
        .start()
    )
    await_queries([q])
    return sink.read(spark).select(*RECORD_KEY, *LANDED_COLUMNS)


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as an unbounded table: raw source rows streamed untouched into Parquet."""
    work = fresh_folder(spark, "stream_source")
    q = parquet_stream(_topic_stream(spark, folder), f"{work}/raw", f"{work}/checkpoints/raw", partition_by=None).start()
    await_queries([q])
    return spark.read.parquet(f"{work}/raw")
