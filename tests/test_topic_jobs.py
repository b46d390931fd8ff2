"""Topic jobs checked record by record against the plain-Python rules."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import parse_rules as R
from helpers import norm, rows_of
from sitestream.operators.ingest import land_topic, rejected_records
from sitestream.plans import topic
from sitestream.sources.topic import read_topic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def records(folder):
    """Distinct records with the Python parse of each."""
    out = {}
    for r in pq.read_table(os.path.join(folder, "site_topic.parquet")).to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        body = R.decode(r["value"])
        empty, malformed, fields = R.parse(body)
        t = R.event_time(fields["timestamp"])
        out[key] = dict(row=r, body=body, empty=empty, malformed=malformed, fields=fields, time=t)
    return out


def _utc(t):
    return None if t is None else t.replace(tzinfo=None)


def test_classify_events(spark, folder, records):
    got = {(r.topic, r.partition, r.offset): r.event_kind for r in topic.classify_events(spark, folder).collect()}
    assert len(got) == len(records)
    for k, rec in records.items():
        assert got[k] == R.kind(rec["fields"]), rec["body"]


def test_reject_reasons_partition_the_records(spark, folder, records):
    rejected = {
        (r.topic, r.partition, r.offset): (r.reason, r.body)
        for r in rejected_records(read_topic(spark, os.path.join(folder, "site_topic.parquet"))).collect()
    }
    landed = 0
    for k, rec in records.items():
        want = R.reason(rec["empty"], rec["malformed"], rec["fields"], rec["time"])
        if want is None:
            landed += 1
            assert k not in rejected
        else:
            assert rejected[k] == (want, rec["body"]), rec["body"]
    got_landed = land_topic(read_topic(spark, os.path.join(folder, "site_topic.parquet"))).count()
    assert got_landed == landed
    assert got_landed + len(rejected) == len(records)


def test_landed_rows_equal_python_rules(spark, folder, records):
    want = []
    for rec in records.values():
        if rec["time"] is None or rec["empty"] or (rec["malformed"] and all(v is None for v in rec["fields"].values())):
            continue
        f = dict(rec["fields"])
        f["timestamp"] = rec["time"]
        want.append(tuple(norm(f[c]) for c in R.FIELDS) + (rec["time"].date().isoformat(),))
    got = rows_of(land_topic(read_topic(spark, os.path.join(folder, "site_topic.parquet"))))
    want = sorted(want, key=repr)
    # 32-bit floats: compare the parsed values at float precision.
    assert len(got) == len(want)
    assert [g[:12] + g[13:18] + g[19:] for g in got] == [w[:12] + w[13:18] + w[19:] for w in want]


def test_event_time_parse_examples(spark):
    from pyspark.sql import functions as F

    from sitestream.functions.times import event_time, utc_date

    cases = {
        "2026-03-01T23:30:00-05:00": dt.datetime(2026, 3, 2, 4, 30),
        "2026-03-01": dt.datetime(2026, 3, 1),
        "2026-03-01T10:00:00": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00:00.123456": dt.datetime(2026, 3, 1, 10, 0, 0, 123456),
        "2026-03-01 10:00": dt.datetime(2026, 3, 1, 10),
        "2026-03-01T10:00Z": dt.datetime(2026, 3, 1, 10),
        "2026-03-04T20:39:58.610082Z": dt.datetime(2026, 3, 4, 20, 39, 58, 610082),
        "10:00:00": None,
        "1772323200": None,
        "2026-02-30T00:00:00": None,
        "": None,
        "2026/03/05 12:00:43": None,
        "not-a-time": None,
        "2026-03-01T10:00:00.1234567": None,
        " 2026-03-01": None,
        "2026-03-01\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    out = df.select("t", event_time(F.col("t")).alias("e"), utc_date(event_time(F.col("t"))).alias("d")).collect()
    for r in out:
        want = cases[r.t]
        assert norm(r.e) == want, r.t
        assert r.d == (None if want is None else want.date().isoformat())


def test_typed_tables_cover_their_kinds(spark, folder, records):
    kinds = collections.Counter(R.kind(rec["fields"]) for rec in records.values())
    assert topic.click_events(spark, folder).count() == kinds["user_click"]
    assert topic.product_interactions(spark, folder).count() == kinds["product_interaction"]
    assert topic.conversions_typed(spark, folder).count() == kinds["conversion_event"]
    assert topic.signups_typed(spark, folder).count() == kinds["user_signup"]
    assert topic.sessions_typed(spark, folder).count() == kinds["session_data"]


def test_sessions_typed_values(spark, folder, records):
    got = {(r.topic, r.partition, r.offset): r for r in topic.sessions_typed(spark, folder).collect()}
    for k, rec in records.items():
        f = rec["fields"]
        if R.kind(f) != "session_data":
            continue
        r = got[k]
        start = R.event_time(f["start_time"])
        assert _utc(norm(r.start_time)) == start
        assert norm(r.end_time) == R.event_time(f["end_time"])
        try:
            pages = int(f["pages_viewed"]) if f["pages_viewed"] is not None else None
        except ValueError:
            pages = None
        assert r.pages_viewed == pages, f["pages_viewed"]
        assert (r.actions is None) == (f["actions"] is None)
        assert r.date == (None if start is None else start.date().isoformat())


def test_conversions_are_cents(spark, folder, records):
    from decimal import ROUND_HALF_UP, Decimal

    got = {(r.topic, r.partition, r.offset): r.conversion_value for r in topic.conversions_typed(spark, folder).collect()}
    import struct

    for k, rec in records.items():
        f = rec["fields"]
        if R.kind(f) != "conversion_event":
            continue
        v = f["conversion_value"]
        if v is None or abs(v) > 9e9:
            continue
        v32 = struct.unpack("f", struct.pack("f", v))[0]
        want = Decimal(repr(v32)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[k] == want, (v, got[k])


def test_click_and_signup_values_as_sent(spark, folder, records):
    clicks = {(r.topic, r.partition, r.offset): r for r in topic.click_events(spark, folder).collect()}
    signups = {(r.topic, r.partition, r.offset): r for r in topic.signups_typed(spark, folder).collect()}
    for k, rec in records.items():
        f = rec["fields"]
        kind = R.kind(f)
        date = None if rec["time"] is None else rec["time"].date().isoformat()
        if kind == "user_click":
            g = clicks[k]
            assert (g.event_id, g.user_id, g.page_url, g.event_type, g.referrer) == (
                f["event_id"], f["user_id"], f["page_url"], f["event_type"], f["referrer"])
            assert (norm(g.event_time), g.date) == (rec["time"], date)
        elif kind == "user_signup":
            g = signups[k]
            assert (g.signup_id, g.user_id, g.email, g.signup_source) == (
                f["signup_id"], f["user_id"], f["email"], f["signup_source"])
            assert (norm(g.event_time), g.date) == (rec["time"], date)
