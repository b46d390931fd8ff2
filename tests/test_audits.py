"""Topic and progress-log audits against brute-force Python over the same tables."""

from __future__ import annotations

import collections
import hashlib
import os

import pyarrow.parquet as pq
import pytest

import parse_rules as R
from helpers import norm
from sitestream.plans import topic

DOMAINS = {
    "event_type": {"click", "view"},
    "interaction_type": {"view", "add_to_cart", "purchase"},
    "signup_source": {"organic", "ad_campaign", "referral"},
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def raw(folder):
    return pq.read_table(os.path.join(folder, "site_topic.parquet")).to_pylist()


@pytest.fixture(scope="module")
def records(raw):
    out = {}
    for r in raw:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def _parsed(rec):
    return R.parse(R.decode(rec["value"]))


def test_offset_gaps(spark, folder, records):
    by_part = collections.defaultdict(set)
    for t, p, o in records:
        by_part[(t, p)].add(o)
    want = set()
    for (t, p), offs in by_part.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                want.add((t, p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in topic.offset_gaps(spark, folder).collect()}
    assert got == want


def test_partition_offset_summary(spark, folder, raw, records):
    rows = collections.Counter((r["topic"], r["partition"]) for r in raw)
    want = {}
    for (t, p, o), r in records.items():
        w = want.setdefault((t, p), [0, o, o, r["timestamp"], r["timestamp"], 0])
        w[0] += 1
        w[1], w[2] = min(w[1], o), max(w[2], o)
        w[3], w[4] = min(w[3], r["timestamp"]), max(w[4], r["timestamp"])
        w[5] += r["value"] is None
    got = {(r.topic, r.partition): r for r in topic.partition_offset_summary(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.records, g.copies, g.min_offset, g.max_offset, g.null_values) == (w[0], rows[k] - w[0], w[1], w[2], w[5])
        assert norm(g.first_time) == norm(w[3]) and norm(g.last_time) == norm(w[4])


def test_duplicate_bodies(spark, folder, records):
    groups = collections.defaultdict(list)
    for k, r in records.items():
        if r["value"] is not None:
            groups[r["value"]].append((k, r["timestamp"]))
    want = {
        v: (len(g), len({k[1] for k, _ in g}), norm(min(t for _, t in g)), norm(max(t for _, t in g)))
        for v, g in groups.items() if len(g) >= 2
    }
    got = {bytes(r.value): (r.records, r.partitions, norm(r.first_time), norm(r.last_time))
           for r in topic.duplicate_bodies(spark, folder).collect()}
    assert got == want


def test_id_collisions(spark, folder, records):
    groups = collections.defaultdict(lambda: [set(), 0])
    for k, r in records.items():
        empty, malformed, f = _parsed(r)
        kind = R.kind(f)
        if kind == "unknown":
            continue
        own = f[dict(R.KIND_FIELDS)[kind]]
        g = groups[(kind, own)]
        g[0].add(hashlib.sha256(r["value"]).hexdigest())
        g[1] += 1
    want = {k: (len(b), n) for k, (b, n) in groups.items() if len(b) >= 2}
    got = {(r.event_kind, r.own_id): (r.bodies, r.records) for r in topic.id_collisions(spark, folder).collect()}
    assert got == want


def test_schema_drift_keys(spark, folder, records):
    want = {}
    for k, r in records.items():
        body = R.decode(r["value"])
        obj = None if body is None else R.load_object(body)
        if obj is None:
            continue
        for key in set(obj) - set(R.FIELDS):
            n, t = want.get(key, (0, r["timestamp"]))
            want[key] = (n + 1, min(t, r["timestamp"]))
    got = {r.key_name: (r.records, norm(r.first_time)) for r in topic.schema_drift_keys(spark, folder).collect()}
    assert got == {k: (n, norm(t)) for k, (n, t) in want.items()}


def test_field_type_violations(spark, folder, records):
    want = collections.Counter()
    for r in records.values():
        body = R.decode(r["value"])
        obj = None if body is None else R.load_object(body)
        if obj is None:
            continue
        for f in ("conversion_value", "duration"):
            v = obj.get(f)
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                want[f] += 1
        if obj.get("actions") is not None and not isinstance(obj["actions"], list):
            want["actions"] += 1
    got = {r.field: r.records for r in topic.field_type_violations(spark, folder).collect()}
    assert got == dict(want)


def test_value_domain_report(spark, folder, records):
    want = collections.Counter()
    for r in records.values():
        _, _, f = _parsed(r)
        for field, domain in DOMAINS.items():
            if f[field] is not None and f[field] not in domain:
                want[(field, f[field])] += 1
    got = {(r.field, r.value): r.records for r in topic.value_domain_report(spark, folder).collect()}
    assert got == dict(want)


def test_payload_size_by_kind(spark, folder, records):
    sizes = collections.defaultdict(list)
    for r in records.values():
        if r["value"] is None:
            continue
        empty, malformed, f = _parsed(r)
        sizes[R.kind(f)].append(len(r["value"]))
    got = {r.event_kind: r for r in topic.payload_size_by_kind(spark, folder).collect()}
    assert set(got) == set(sizes)
    for k, s in sizes.items():
        g = got[k]
        assert (g.records, g.min_bytes, g.max_bytes, g.total_bytes) == (len(s), min(s), max(s), sum(s))
        assert abs(g.mean_bytes - sum(s) / len(s)) < 1e-9


def test_progress_log_reports(spark, folder, records):
    commits = pq.read_table(os.path.join(folder, "ingest_commits.parquet")).to_pylist()
    offsets = collections.defaultdict(set)
    for t, p, o in records:
        offsets[(t, p)].add(o)
    ends = {}
    for c in commits:
        key = (c["topic"], c["partition"])
        ends.setdefault(key, None)
        if c["committed_at"] is not None:
            ends[key] = max(ends[key] or c["end_offset"], c["end_offset"])
    got = {(r.topic, r.partition): r for r in topic.offset_loss_report(spark, folder).collect()}
    assert set(got) == set(ends)
    for key, end in ends.items():
        offs = offsets.get(key, set())
        earliest = min(offs) if offs else None
        lost = earliest - end if end is not None and earliest is not None and earliest > end else 0
        pending = len([o for o in offs if end is None or o >= end])
        g = got[key]
        assert (g.committed_end, g.earliest, g.lost, g.pending) == (end, earliest, lost, pending)
    open_batches = {
        (r.consumer, r.batch_id, r.topic, r.partition): r.records
        for r in topic.uncommitted_batches(spark, folder).collect()
    }
    want = {
        (c["consumer"], c["batch_id"], c["topic"], c["partition"]): len(
            [o for o in offsets.get((c["topic"], c["partition"]), ()) if c["start_offset"] <= o < c["end_offset"]]
        )
        for c in commits if c["committed_at"] is None
    }
    assert open_batches == want


def test_drop_file_summary(spark, folder):
    drops = pq.read_table(os.path.join(folder, "json_drops.parquet")).to_pylist()
    by_path = collections.defaultdict(list)
    for d in drops:
        by_path[d["path"]].append(d)
    want = {}
    for p, rows in by_path.items():
        lines = {d["line"]: d["value"] for d in rows}
        blank = len([ln for ln, v in lines.items() if v.strip(" \t\r\n\x0b\x0c") == ""])
        mx = max(lines)
        want[p] = (len(lines), len(rows) - len(lines), blank, mx, mx - len(lines))
    got = {r.path: (r.lines, r.repeats, r.blank, r.max_line, r.missing) for r in topic.drop_file_summary(spark, folder).collect()}
    assert got == want
