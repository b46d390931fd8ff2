"""Streaming ingest jobs over a data folder holding ``site_topic.parquet``.

Every run writes into a fresh workspace folder: the landed table, the
checkpoints of its queries and a uniquely named catalog table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.operators.maintenance import file_layout
from sitestream.plans.catalog import read_events_table
from sitestream.plans.workspace import fresh_folder, table_path
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import stream_topic
from sitestream.streaming.pipeline import run_ingest

DATABASE = "site"


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ingest_topic_folder(
    spark: SparkSession,
    topic_path: str,
    job: str,
    fallback: bool = False,
    extra_sinks=(),
    database: str = DATABASE,
) -> tuple[str, str, str]:
    """Stream a file-backed topic through the ingest; return (work, landed path, table)."""
    work = fresh_folder(spark, job)
    landed = f"{work}/landed"
    _, name = run_ingest(
        spark,
        stream_topic(spark, topic_path),
        landed,
        f"{work}/checkpoints",
        table=_table_name("website_events"),
        database=database,
        fallback=fallback,
        extra_sinks=extra_sinks,
    )
    return work, landed, name


def topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into the landed table; return the table's rows through the catalog."""
    _, _, name = ingest_topic_folder(spark, table_path(folder, "site_topic"), "topic_ingest")
    return read_events_table(spark, name)


def topic_ingest_session_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with the start_time fallback on, so session records land dated by start."""
    _, landed, _ = ingest_topic_folder(
        spark, table_path(folder, "site_topic"), "topic_ingest_fallback", fallback=True
    )
    return read_landed(spark, landed)


def declare_events_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the table before landing, land every date, and read it all back through SQL."""
    _, _, name = ingest_topic_folder(spark, table_path(folder, "site_topic"), "declare_events_table")
    return spark.sql(f"SELECT * FROM {name}")


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many events landed each day, counted through the declared table."""
    _, _, name = ingest_topic_folder(spark, table_path(folder, "site_topic"), "daily_event_counts")
    return spark.table(name).groupBy("date").agg(F.count(F.lit(1)).alias("n_events"))


def landed_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows of each date the ingest has landed, to see when compaction is due."""
    _, landed, _ = ingest_topic_folder(spark, table_path(folder, "site_topic"), "landed_file_layout")
    return file_layout(read_landed(spark, landed))
