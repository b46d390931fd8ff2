"""Iterative and approximate jobs against brute-force statements on small tables."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sitestream.plans import landed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def rows(folder):
    return pq.read_table(os.path.join(folder, "site_landed.parquet")).to_pylist()


def kind(r):
    for k, f in [("user_click", "event_id"), ("product_interaction", "interaction_id"),
                 ("conversion_event", "conversion_id"), ("user_signup", "signup_id"), ("session_data", "session_id")]:
        if r[f] is not None:
            return k
    return "unknown"


def test_identity_components_match_union_find(spark, folder, rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = set()
    for r in rows:
        if kind(r) != "user_signup" or r["user_id"] is None or r["email"] is None:
            continue
        norm = r["email"].strip().lower()
        if not norm:
            continue
        users.add(r["user_id"])
        a, b = find(("u", r["user_id"])), find(("e", norm))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(list)
    for u in users:
        groups[find(("u", u))].append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    got = {r.user_id: (r.component, r.size) for r in landed.identity_components(spark, folder).collect()}
    assert got == want


def test_page_rank_matches_power_iteration(spark, folder, rows):
    clicks = [r for r in rows if kind(r) == "user_click" and r["user_id"] is not None and r["page_url"] is not None]
    by_user = collections.defaultdict(list)
    for r in clicks:
        by_user[r["user_id"]].append((r["timestamp"], r["event_id"], r["page_url"].split("?", 1)[0]))
    nodes = sorted({c[2] for c in sum(by_user.values(), [])})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for seq in by_user.values():
        seq.sort()
        for a, b in zip(seq, seq[1:]):
            if a[2] != b[2]:
                w[idx[a[2]], idx[b[2]]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = s[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (s[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        s = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.path: r.score for r in landed.page_transition_rank(spark, folder).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for p in nodes:
        assert math.isclose(got[p], s[idx[p]], rel_tol=1e-6, abs_tol=1e-12), p


def test_approx_distinct_users_within_bounds(spark, folder, rows):
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r["date"]]
        if r["user_id"] is not None:
            exact[r["date"]].add(r["user_id"])
    got = {r.date: r.users for r in landed.approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, users in exact.items():
        assert abs(got[d] - len(users)) <= max(1, 0.05 * len(users))


def test_approx_quantiles_within_rank_error(spark, folder, rows):
    import struct

    groups = collections.defaultdict(list)
    for r in rows:
        if kind(r) == "conversion_event" and r["conversion_value"] is not None:
            groups[r["campaign_id"]].append(r["conversion_value"])
    got = {r.campaign_id: r for r in landed.approx_conversion_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        values = sorted(struct.unpack("f", struct.pack("f", v))[0] for v in values)
        n = len(values)
        assert got[c].n == n
        for q, v in [(0.5, got[c].p50), (0.9, got[c].p90), (0.99, got[c].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (c, q, v)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_sample_is_fair_and_reproducible(spark, folder, rows):
    a = landed.sample_events_by_kind(spark, folder)
    b = landed.sample_events_by_kind(spark, folder)
    ra, rb = a.collect(), b.collect()
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))
    counts = collections.Counter(kind(r) for r in rows)
    kept = collections.Counter(kind(r.asDict()) for r in ra)
    for k, n in counts.items():
        f = 0.01
        assert abs(kept[k] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    source = collections.Counter(repr(tuple(sorted(r.items()))) for r in rows)
    assert sum(kept.values()) <= sum(counts.values())
    assert len(source) > 0


def test_repeat_signup_emails(spark, folder, rows):
    groups = collections.defaultdict(list)
    for r in rows:
        if kind(r) == "user_signup" and r["user_id"] is not None and r["email"] is not None:
            norm = r["email"].strip().lower()
            if norm:
                groups[norm].append(r)
    want = {e: (len({r["user_id"] for r in g}), len(g)) for e, g in groups.items() if len({r["user_id"] for r in g}) >= 2}
    got = {r.email_norm: (r.users, r.signups) for r in landed.repeat_signup_emails(spark, folder).collect()}
    assert got == want


def test_approx_page_uniques_within_bounds(spark, folder, rows):
    exact = collections.defaultdict(set)
    for r in rows:
        if kind(r) == "user_click" and r["page_url"] is not None and r["user_id"] is not None:
            exact[(r["date"], r["page_url"].split("?", 1)[0])].add(r["user_id"])
    got = {(r.date, r.path): r.users for r in landed.approx_page_uniques(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        assert abs(got[k] - len(users)) <= max(1, 0.05 * len(users))
