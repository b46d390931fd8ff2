"""Topics stored as folders, and bodies that producers should not send. All bodies here are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.operators import commerce, propensity, sampling, typed
from sitestream.operators.ingest import land_topic, parse_records
from sitestream.plans import ingest, streams
from sitestream.schema import LANDED_SCHEMA, TOPIC_SCHEMA
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import read_topic


def topic_of(spark, bodies):
    rows = [(None, b.encode(), "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_streams_read_a_table_that_is_a_folder(spark, sf001, tmp_path):
    want = rows_of(land_topic(read_topic(spark, os.path.join(sf001, "site_topic.parquet"))))
    for name in ("site_topic", "json_drops"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows_of(ingest.topic_ingest(spark, str(tmp_path))) == want
    assert rows_of(streams.file_drop_ingest(spark, str(tmp_path))) == rows_of(streams.file_drop_ingest(spark, sf001))
    assert rows_of(streams.stream_windowed_counts(spark, str(tmp_path))) == rows_of(streams.stream_windowed_counts(spark, sf001))


def test_an_empty_topic_gives_no_rows(spark, tmp_path):
    topic_of(spark, []).write.parquet(str(tmp_path / "site_topic.parquet"))
    assert streams.stream_running_user_totals(spark, str(tmp_path)).count() == 0
    assert streams.typed_tables_landing(spark, str(tmp_path)).count() == 0


def test_one_object_and_real_numbers_only(spark):
    good = '{"event_id": "1", "timestamp": "2026-03-01T10:00:00"}'
    bodies = [good, f"{good} junk", good + good, f" {good}\n", "{'event_id': '1'}", "", '{"conversion_id": "2", "conversion_value": "NaN"}', '{"conversion_value": "Infinity"}']
    rows = parse_records(topic_of(spark, bodies)).orderBy("offset").collect()
    assert [r.event_id for r in rows] == ["1", None, None, "1", "1", None, None, None]
    assert [r.malformed for r in rows[:6]] == [False, True, True, False, False, False] and rows[5].empty_body
    assert all(r.conversion_value is None for r in rows)


def test_oversized_amounts_fail_nothing(spark):
    session = '{"session_id": "1", "start_time": "2026-03-01T10:00:00", "end_time": "2026-03-01T10:00:05", "duration": 1e20}'
    timing = typed.session_timing(typed.sessions_typed(typed.classified_records(topic_of(spark, [session])))).collect()
    assert [(r.derived_end, r.seconds, r.consistent) for r in timing] == [(None, 5.0, False)]
    row = {f.name: None for f in LANDED_SCHEMA} | {"conversion_id": "1", "campaign_id": "c", "conversion_value": 5e10, "timestamp": dt.datetime(2026, 3, 1), "date": "2026-03-01"}
    table = spark.createDataFrame([tuple(row[f.name] for f in LANDED_SCHEMA)], LANDED_SCHEMA)
    assert [r.n for r in commerce.conversion_value_stats_by_campaign(table).collect()] == [1]
    assert [r.valued for r in commerce.campaign_daily_revenue(table).collect()] == [1]


def test_sample_does_not_depend_on_splits(spark, sf01):
    table = read_landed(spark, os.path.join(sf01, "site_landed.parquet"))
    one = rows_of(sampling.sample_rows(table, 0.05))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        again = rows_of(sampling.sample_rows(read_landed(spark, os.path.join(sf01, "site_landed.parquet")), 0.05))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert one == again and 0.03 * table.count() < len(one) < 0.07 * table.count()


def test_propensity_is_better_than_chance_without_the_label_in_it(spark, sf01):
    sessions = typed.sessions_typed(typed.classified_records(read_topic(spark, os.path.join(sf01, "site_topic.parquet"))))
    table = read_landed(spark, os.path.join(sf01, "site_landed.parquet"))
    scored, area = propensity.conversion_propensity(table, sessions)
    assert 0.4 < area <= 1 and scored.where("score < 0 or score > 1").count() == 0
    no_conversions = table.withColumn("conversion_id", F.lit(None).cast("string"))
    assert propensity.user_features(no_conversions, sessions).where("label > 0").count() == 0
