"""Kafka connection options, shared by the reader and the sink."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitestream.operators.audit import restart_positions
from sitestream.schema import COMMITS_SCHEMA, TOPIC_SCHEMA
from sitestream.sources.topic import kafka_options, starting_offsets_json, stream_kafka


def test_options_map_tls_settings():
    # Paths made up for the test.
    opts = kafka_options(
        "b1:9093,b2:9093",
        security_protocol="SSL",
        ssl={"truststore.type": "PEM", "truststore.location": "/etc/ca.pem", "keystore.type": "PEM"},
    )
    assert opts == {
        "kafka.bootstrap.servers": "b1:9093,b2:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.location": "/etc/ca.pem",
        "kafka.ssl.keystore.type": "PEM",
    }
    assert kafka_options("b:9092") == {"kafka.bootstrap.servers": "b:9092"}


def test_stream_needs_the_connector(spark):
    try:
        df = stream_kafka(spark, "localhost:1", "site.activity")
    except Exception as e:
        if "kafka" in str(e).lower():
            pytest.skip("Kafka connector not on the classpath")
        raise
    assert df.isStreaming
    assert [f.name for f in df.schema.fields][:2] == ["key", "value"]


def test_starting_offsets_name_every_partition(spark):
    # Offsets made up for the test: partition 0 committed, 1 planned only, 2 unknown to the log.
    t = dt.datetime(2026, 3, 1)
    commits = spark.createDataFrame(
        [("c", 0, "a", 0, 0, 7, t, t), ("c", 1, "a", 0, 7, 9, t, None), ("d", 0, "a", 0, 0, 5, t, t), ("c", 0, "a", 1, 0, 4, t, None)],
        COMMITS_SCHEMA,
    )
    topic = spark.createDataFrame([(None, b"", "a", p, 0, t, 0) for p in (0, 2)], TOPIC_SCHEMA)
    positions = restart_positions(commits, topic)
    assert json.loads(starting_offsets_json(positions)) == {"a": {"0": 7, "1": -2, "2": -2}}
