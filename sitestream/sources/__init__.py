"""Readers: topics (Kafka or file-backed), dropped JSON-lines files, landed tables."""

from sitestream.sources.topic import kafka_options, read_kafka, read_topic, stream_kafka, stream_topic
from sitestream.sources.tables import read_commits, read_drops, read_landed, stream_drops, stream_table

__all__ = [
    "kafka_options",
    "read_kafka",
    "read_topic",
    "stream_kafka",
    "stream_topic",
    "read_commits",
    "read_drops",
    "read_landed",
    "stream_drops",
    "stream_table",
]
