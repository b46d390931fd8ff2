"""Session-record and lateness jobs against brute-force Python over the topic."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

import parse_rules as R
from helpers import norm
from sitestream.plans import topic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def records(folder):
    out = {}
    for r in pq.read_table(os.path.join(folder, "site_topic.parquet")).to_pylist():
        key = (r["topic"], r["partition"], r["offset"])
        empty, malformed, f = R.parse(R.decode(r["value"]))
        out[key] = dict(row=r, empty=empty, malformed=malformed, fields=f, time=R.event_time(f["timestamp"]))
    return out


def _int(text):
    try:
        return int(text) if text is not None else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def sessions(records):
    out = {}
    for k, rec in records.items():
        f = rec["fields"]
        if R.kind(f) != "session_data":
            continue
        start = R.event_time(f["start_time"])
        out[k] = dict(
            session_id=f["session_id"], start=start, end=R.event_time(f["end_time"]), duration=f["duration"],
            pages=_int(f["pages_viewed"]), actions=f["actions"], date=None if start is None else start.date().isoformat(),
        )
    return out


def test_session_summary_daily(spark, folder, sessions):
    by_date = collections.defaultdict(list)
    for s in sessions.values():
        if s["date"] is not None:
            by_date[s["date"]].append(s)

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    want = {
        d: (len(ss), mean([s["duration"] for s in ss]), mean([s["pages"] for s in ss]),
            sum(len(s["actions"]) for s in ss if s["actions"] is not None),
            len([s for s in ss if s["actions"] == []]))
        for d, ss in by_date.items()
    }
    got = {r.date: (r.sessions, r.mean_duration, r.mean_pages, r.actions, r.empty_actions)
           for r in topic.session_summary_daily(spark, folder).collect()}
    assert set(got) == set(want)
    for d, w in want.items():
        g = got[d]
        assert (g[0], g[3], g[4]) == (w[0], w[3], w[4])
        for a, b in [(g[1], w[1]), (g[2], w[2])]:
            assert (a is None and b is None) or abs(a - b) < 1e-3


def test_session_action_counts(spark, folder, sessions):
    want = collections.Counter()
    for s in sessions.values():
        if s["date"] is None or s["actions"] is None:
            continue
        for i, a in enumerate(s["actions"]):
            want[(s["date"], a, min(i + 1, 10))] += 1
    got = {(r.date, r.action, r.position): r.occurrences for r in topic.session_action_counts(spark, folder).collect()}
    assert got == dict(want)


def test_session_timing(spark, folder, sessions):
    got = {(r.topic, r.partition, r.offset): r for r in topic.session_timing(spark, folder).collect()}
    import struct

    want_keys = {k for k, s in sessions.items() if s["start"] and s["end"] and s["duration"] is not None}
    assert set(got) == want_keys
    for k in want_keys:
        s, g = sessions[k], got[k]
        d32 = struct.unpack("f", struct.pack("f", s["duration"]))[0]
        seconds = (s["end"] - s["start"]) / dt.timedelta(seconds=1)
        assert abs(g.seconds - seconds) < 1e-9
        assert abs((norm(g.derived_end) - s["start"]) / dt.timedelta(seconds=1) - d32) <= 0.0005 + 1e-9
        assert g.consistent == (abs(seconds - d32) <= 0.001)


def test_session_interaction_rollup(spark, folder, records, sessions):
    session_ids = {s["session_id"] for s in sessions.values() if s["session_id"] is not None}
    groups = collections.defaultdict(list)
    for rec in records.values():
        f = rec["fields"]
        if R.kind(f) == "product_interaction" and f["session_id"] is not None:
            groups[f["session_id"]].append(rec)
    got = {r.session_id: r for r in topic.session_interaction_rollup(spark, folder).collect()}
    assert set(got) == set(groups)
    for sid, recs in groups.items():
        g = got[sid]
        times = [r["time"] for r in recs if r["time"] is not None]
        assert g.interactions == len(recs)
        assert g.products == len({r["fields"]["product_id"] for r in recs if r["fields"]["product_id"] is not None})
        assert g.carts == len([r for r in recs if r["fields"]["interaction_type"] == "add_to_cart"])
        assert g.purchases == len([r for r in recs if r["fields"]["interaction_type"] == "purchase"])
        assert norm(g.first_time) == (min(times) if times else None)
        assert norm(g.last_time) == (max(times) if times else None)
        assert g.has_session_record == (sid in session_ids)


def _broker_date(rec):
    return rec["row"]["timestamp"].astimezone(dt.timezone.utc).date().isoformat()


def _lands(rec):
    return rec["time"] is not None and not rec["empty"]


def test_event_lag_stats(spark, folder, records):
    lags = collections.defaultdict(list)
    for rec in records.values():
        if _lands(rec):
            broker = rec["row"]["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            lags[_broker_date(rec)].append((broker - rec["time"]) / dt.timedelta(seconds=1))
    got = {r.broker_date: r for r in topic.event_lag_stats(spark, folder).collect()}
    assert set(got) == set(lags)
    for d, xs in lags.items():
        g = got[d]
        assert (g.records, g.over_hour, g.ahead) == (len(xs), len([x for x in xs if x > 3600]), len([x for x in xs if x < 0]))
        assert abs(g.min_lag - min(xs)) < 1e-6 and abs(g.max_lag - max(xs)) < 1e-6
        assert abs(g.mean_lag - sum(xs) / len(xs)) < 1e-6


def test_late_rows_and_reject_counts(spark, folder, records):
    late = collections.Counter()
    rejects = collections.Counter()
    for rec in records.values():
        bd = _broker_date(rec)
        if _lands(rec):
            ed = rec["time"].date().isoformat()
            if ed < bd:
                late[(ed, bd)] += 1
        else:
            rejects[(bd, R.reason(rec["empty"], rec["malformed"], rec["fields"], rec["time"]))] += 1
    assert {(r.event_date, r.broker_date): r.records for r in topic.late_rows_by_date(spark, folder).collect()} == dict(late)
    assert {(r.broker_date, r.reason): r.records for r in topic.reject_reason_counts(spark, folder).collect()} == dict(rejects)
