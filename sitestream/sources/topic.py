"""Topic sources.

A topic is read either from Kafka or from Parquet files holding the same
columns as Spark's Kafka source (key, value, topic, partition, offset,
timestamp, timestampType). Both give the same DataFrame, so every transform
downstream is source-agnostic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from sitestream.schema import TOPIC_SCHEMA
from sitestream.sources.tables import stream_table

#: Kafka's number for the earliest record that a partition still holds.
EARLIEST_OFFSET = -2

#: A topic of fewer splits than this is small enough to be shuffled before parsing.
SMALL_SPLITS = 8


def kafka_options(
    bootstrap_servers: str,
    security_protocol: str | None = None,
    ssl: dict[str, str] | None = None,
) -> dict[str, str]:
    """Connection options shared by the Kafka reader and the Kafka sink.

    ``ssl`` maps client settings without their ``ssl.`` prefix, for example
    ``{"truststore.type": "PEM", "truststore.location": ...}``.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if security_protocol:
        opts["kafka.security.protocol"] = security_protocol
    for k, v in (ssl or {}).items():
        opts[f"kafka.ssl.{k}"] = v
    return opts


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    max_offsets_per_trigger: int | None = None,
    security_protocol: str | None = None,
    ssl: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic as an unbounded table; lost offsets are skipped."""
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, security_protocol, ssl)
    )
    reader = reader.option("subscribe", topic).option("startingOffsets", starting_offsets)
    reader = reader.option("failOnDataLoss", str(fail_on_data_loss).lower())
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    security_protocol: str | None = None,
    ssl: dict[str, str] | None = None,
) -> DataFrame:
    """Read a bounded range of a Kafka topic as a batch table."""
    return (
        spark.read.format("kafka")
        .options(**kafka_options(bootstrap_servers, security_protocol, ssl))
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a file-backed topic (a Parquet file or folder).

    A topic of a few splits is small, and is spread round-robin first so that
    parsing uses more cores. Anything larger is parsed where it is read.
    """
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    cores = min(spark.sparkContext.defaultParallelism, SMALL_SPLITS)
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """File-backed topic as a stream: each new Parquet file is read once."""
    return stream_table(spark, path, TOPIC_SCHEMA, max_files_per_trigger)


def starting_offsets_json(positions: DataFrame) -> str:
    """Kafka ``startingOffsets`` text for restart positions (``topic``, ``partition``, ``start_offset``).

    There is one row per topic partition, so the rows are collected. Kafka
    wants every partition of the subscribed topics named. With
    ``failOnDataLoss`` off, a position whose records the broker has dropped
    starts at the earliest one still held.
    """
    offsets: dict[str, dict[str, int]] = {}
    for r in positions.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = r["start_offset"]
    return json.dumps(offsets, sort_keys=True)
