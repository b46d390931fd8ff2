"""Stream scenarios on real file streams with availableNow triggers."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.operators.ingest import land_topic, parse_records, with_event_time, landed_rows
from sitestream.plans.catalog import declare_events_table, refresh_events_table
from sitestream.schema import LANDED_SCHEMA, RECORD_KEY, TOPIC_SCHEMA
from sitestream.sinks.rows import JsonLinesRowWriter, read_row_files, row_stream
from sitestream.sinks.topic import topic_frame
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import read_topic, stream_topic
from sitestream.streaming.pipeline import run_ingest


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="sitestream-stream-")


@pytest.fixture(scope="module")
def topic_path(sf001):
    return os.path.join(sf001, "site_topic.parquet")


def test_restart_in_portions_equals_one_run(spark, work, topic_path):
    topic = read_topic(spark, topic_path)
    expected = rows_of(land_topic(topic))
    # Newer broker times first, then the older half: late dates still land.
    cutoff = topic.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    src, out, ck = f"{work}/topic", f"{work}/landed", f"{work}/ck"
    topic.where(F.col("timestamp") > F.lit(cutoff)).write.parquet(src)
    run_ingest(spark, stream_topic(spark, src), out, ck)
    first = read_landed(spark, out).count()
    topic.where(F.col("timestamp") <= F.lit(cutoff)).write.mode("append").parquet(src)
    run_ingest(spark, stream_topic(spark, src), out, ck)
    assert read_landed(spark, out).count() > first
    assert rows_of(read_landed(spark, out)) == expected
    # An idle restart writes nothing.
    files_before = set(read_landed(spark, out).inputFiles())
    run_ingest(spark, stream_topic(spark, src), out, ck)
    assert set(read_landed(spark, out).inputFiles()) == files_before


def test_failing_sink_stops_every_query(spark, work, topic_path):
    class Boom:
        def open(self, partition_id, epoch_id):
            return True

        def process(self, row):
            raise RuntimeError("sink failure made up for the test")

        def close(self, error):
            pass

    def failing(cleaned, checkpoint):
        return row_stream(cleaned, Boom(), checkpoint).start()

    with pytest.raises(Exception):
        run_ingest(spark, stream_topic(spark, topic_path), f"{work}/landed", f"{work}/ck", extra_sinks=[failing])
    assert not [q for q in spark.streams.active]


def test_fan_out_row_sink_equals_table(spark, work, topic_path):
    rows_dir = f"{work}/rows"

    def row_files(cleaned, checkpoint):
        return row_stream(cleaned, JsonLinesRowWriter(rows_dir), checkpoint).start()

    run_ingest(spark, stream_topic(spark, topic_path), f"{work}/landed", f"{work}/ck", extra_sinks=[row_files])
    table = rows_of(read_landed(spark, f"{work}/landed"))
    assert rows_of(read_row_files(spark, rows_dir, LANDED_SCHEMA)) == table
    assert table == rows_of(land_topic(read_topic(spark, topic_path)))


def test_declared_table_sees_dates_written_later(spark, work, topic_path):
    topic = read_topic(spark, topic_path)
    dates = sorted(r.date for r in land_topic(topic).select("date").distinct().collect())
    src, out, ck = f"{work}/topic", f"{work}/landed", f"{work}/ck"
    name = declare_events_table(spark, out, "events_later", database="scenario")
    # Declaring again keeps the definition.
    assert declare_events_table(spark, out, "events_later", database="scenario") == name
    landed_all = land_topic(topic)
    first_day = dates[len(dates) // 2]
    keys = topic.select(*RECORD_KEY, "value")
    timed = with_event_time(parse_records(keys, keep=RECORD_KEY))
    early = landed_rows(timed, extra=RECORD_KEY).where(F.col("date") <= first_day).select(*RECORD_KEY)
    topic.join(early, RECORD_KEY, "left_semi").write.parquet(src)
    run_ingest(spark, stream_topic(spark, src), out, ck)
    refresh_events_table(spark, name)
    assert spark.table(name).where(F.col("date") > first_day).count() == 0
    topic.join(early, RECORD_KEY, "left_anti").write.mode("append").parquet(src)
    run_ingest(spark, stream_topic(spark, src), out, ck)
    refresh_events_table(spark, name)
    assert rows_of(spark.table(name)) == rows_of(landed_all)
    assert dict(spark.table(name).dtypes)["date"] == "string"
    plan = spark.table(name).where(F.col("date") == dates[0])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_publish_round_trip(spark, sf001):
    landed = read_landed(spark, os.path.join(sf001, "site_landed.parquet"))
    messages = topic_frame(landed, "site.replay")
    assert messages.where(F.col("key").isNotNull()).count() == 0
    topic = messages.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = landed_rows(with_event_time(parse_records(topic, keep=[])))
    assert rows_of(back) == rows_of(landed)
    # Keys are exactly the row's non-null fields.
    sample = messages.limit(50).collect()
    for m in sample:
        assert all(v is not None for v in json.loads(bytes(m.value).decode("utf-8")).values())


def test_edge_payloads(spark, work):
    # Bodies made up for the test, one change each from a valid click.
    base = {"event_id": "1", "user_id": "u1", "page_url": "/p", "timestamp": "2024-03-01T10:00:00.123456",
            "event_type": "click", "referrer": ""}
    cases = {
        "micro": (json.dumps(base), "2024-03-01"),
        "offset": (json.dumps({**base, "timestamp": "2024-03-01T23:30:00-05:00"}), "2024-03-02"),
        "date_only": (json.dumps({**base, "timestamp": "2024-03-01"}), "2024-03-01"),
        "bare_time": (json.dumps({**base, "timestamp": "10:00:00"}), None),
        "epoch": (json.dumps({**base, "timestamp": "1709287200"}), None),
        "upper_key": (json.dumps({k if k != "timestamp" else "Timestamp": v for k, v in base.items()}), None),
        "extra_key": (json.dumps({**base, "app_ver": "4.9.0", "geo": {"cc": "DE"}}), "2024-03-01"),
        "single_quotes": (json.dumps(base).replace('"', "'"), "2024-03-01"),
        "bad_money": (json.dumps({**base, "conversion_value": "abc"}), "2024-03-01"),
        "array": ("[" + json.dumps(base) + "]", None),
        "empty": ("", None),
    }
    rows = [(None, v.encode("utf-8"), "t", 0, i, None, 0) for i, (v, _) in enumerate(cases.values())]
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    landed = with_event_time(parse_records(topic, keep=["offset"])).collect()
    by_offset = {r.offset: r for r in landed}
    for i, (name, (_, want_date)) in enumerate(cases.items()):
        assert by_offset[i].date == want_date, name
    assert by_offset[0].referrer == ""
    assert by_offset[list(cases).index("bad_money")].conversion_value is None
    assert by_offset[list(cases).index("bad_money")].event_id == "1"
