"""Streaming jobs compared with batch statements of the same result."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.functions.kinds import event_kind
from sitestream.functions.money import cents
from sitestream.operators import audit, typed
from sitestream.operators.ingest import land_topic, rejected_records, parse_records, with_event_time, landed_rows
from sitestream.plans import ingest, streams
from sitestream.schema import LANDED_COLUMNS, RECORD_KEY
from sitestream.sinks.topic import topic_frame
from sitestream.sources.tables import read_commits, read_drops
from sitestream.sources.topic import read_topic


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return read_topic(spark, os.path.join(sf001, "site_topic.parquet"))


@pytest.fixture(scope="module")
def landed(topic):
    return land_topic(topic).cache()


def test_topic_ingest_through_table(spark, sf001, landed):
    assert rows_of(ingest.topic_ingest(spark, sf001)) == rows_of(landed)
    counts = rows_of(ingest.daily_event_counts(spark, sf001))
    assert counts == rows_of(landed.groupBy("date").agg(F.count(F.lit(1)).alias("n_events")))


def test_session_fallback_lands_sessions(spark, sf001, topic, landed):
    got = ingest.topic_ingest_session_fallback(spark, sf001)
    plain = {r for r in rows_of(landed)}
    fallback_rows = rows_of(got)
    assert plain <= set(fallback_rows)
    extra = [r for r in fallback_rows if r not in plain]
    assert extra and all(r[LANDED_COLUMNS.index("session_id")] is not None for r in extra)


def test_quarantine_equals_rejects(spark, sf001, topic):
    assert rows_of(streams.quarantine_rejects(spark, sf001)) == rows_of(rejected_records(topic))


def test_windowed_counts(spark, sf001, landed):
    w = F.window("timestamp", "5 minutes")
    want = landed.withColumn("k", event_kind()).groupBy(w.alias("w"), "k").agg(F.count(F.lit(1)).alias("rows"))
    want = want.select(F.col("w.start"), F.col("w.end"), "k", "rows")
    assert rows_of(streams.stream_windowed_counts(spark, sf001)) == rows_of(want)


def test_hourly_active_users(spark, sf001, landed):
    hour = F.window("timestamp", "1 hour").start
    want = landed.groupBy(hour.alias("h")).agg(F.count(F.lit(1)), F.countDistinct("user_id"))
    assert rows_of(streams.stream_hourly_active_users(spark, sf001)) == rows_of(want)


def test_running_user_totals(spark, sf001, landed):
    conv = landed.where(
        F.col("event_id").isNull() & F.col("interaction_id").isNull() & F.col("conversion_id").isNotNull()
        & F.col("user_id").isNotNull()
    )
    want = conv.groupBy("user_id").agg(
        F.count(F.lit(1)),
        F.coalesce(F.sum(cents("conversion_value")), F.lit(0).cast("decimal(18,2)")),
        F.max("timestamp"),
    )
    assert rows_of(streams.stream_running_user_totals(spark, sf001)) == rows_of(want)


def test_session_windows_match_gap_rule(spark, sf001, landed):
    by_user = collections.defaultdict(list)
    for r in landed.where(F.col("user_id").isNotNull()).select("user_id", "timestamp").collect():
        by_user[r.user_id].append(r.timestamp)
    want = []
    gap = dt.timedelta(minutes=30)
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                want.append((u, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((u, start, prev + gap, n))
    got = rows_of(streams.stream_session_windows(spark, sf001))
    assert got == sorted(want, key=repr)


def test_dedup_bodies_keeps_earliest(spark, sf001, topic):
    keyed = topic.select(*RECORD_KEY, F.col("timestamp").alias("bt"), "value")
    timed = with_event_time(parse_records(keyed, keep=RECORD_KEY + ["bt", "value"]))
    rows = landed_rows(timed, extra=RECORD_KEY + ["bt", "value"]).distinct()
    w = Window.partitionBy("value").orderBy("bt", "partition", "offset")
    want = rows.withColumn("rn", F.row_number().over(w)).where("rn = 1").select(*RECORD_KEY, *LANDED_COLUMNS)
    assert rows_of(streams.stream_dedup_bodies(spark, sf001)) == rows_of(want)


def test_file_drop_ingest(spark, sf001):
    drops = read_drops(spark, os.path.join(sf001, "json_drops.parquet")).dropDuplicates(["path", "line"])
    want = landed_rows(with_event_time(parse_records(drops, text=F.col("value"), keep=[])))
    assert rows_of(streams.file_drop_ingest(spark, sf001)) == rows_of(want)


def test_resume_from_commits(spark, sf001, topic):
    resume = {(r.topic, r.partition): r.committed_end for r in
              audit.resume_offsets(read_commits(spark, os.path.join(sf001, "ingest_commits.parquet"))).collect()}
    keys = [(t, p, o) for t, p, o in topic.select(*RECORD_KEY).distinct().collect()
            if (t, p) not in resume or o >= resume[(t, p)]]
    taken = topic.join(spark.createDataFrame(keys, "topic string, partition int, offset long"), RECORD_KEY, "left_semi")
    assert rows_of(streams.resume_from_commits(spark, sf001)) == rows_of(land_topic(taken))


def test_republish_and_typed_landing(spark, sf001, topic, landed):
    messages = streams.republish_clean_stream(spark, sf001)
    assert [r for r in messages.select("topic", "key").distinct().collect()] == [("site.clean", None)]
    assert rows_of(messages.select("value")) == rows_of(topic_frame(landed, "site.clean").select("value"))
    records = typed.classified_records(topic)
    want = {
        (kind, r.date): r["count"]
        for kind, build in streams.TYPED.items()
        for r in build(records).where("date IS NOT NULL").groupBy("date").count().collect()
    }
    assert {(r.event_kind, r.date): r.rows for r in streams.typed_tables_landing(spark, sf001).collect()} == want


def test_stream_source_keeps_every_row(spark, sf001, topic):
    assert rows_of(streams.stream_source(spark, sf001)) == rows_of(topic)
