from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestream.llm import line_dedup
from sitestream.llm.frames import read_documents

NOTICE = "All rights reserved by the publisher."


def brute(rows, min_docs=3, min_chars=20):
    def key(line):
        line = line.strip(" \t\n\r\x0b\x0c")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def check(docs):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == brute(rows)
    return got


@pytest.fixture(params=[line_dedup.SENT_LINES, 0], ids=["lines sent to texts", "lines listed by document"], autouse=True)
def sent_lines(request, monkeypatch):
    monkeypatch.setattr(line_dedup, "SENT_LINES", request.param)


def test_equals_counting_by_hand(make_docs, odd_texts):
    long_word = "ä" * 19
    notices = [f"text {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n{long_word}\n{NOTICE}" for i in range(9)]
    got = check(make_docs([*odd_texts, *notices, *odd_texts, *odd_texts]))
    assert sum(n for _, n, _ in got.values()) > 16


def test_columns_stay_and_clashing_ones_give_way(make_docs):
    docs = make_docs([NOTICE] * 4).withColumn("N_LINES", F.lit("x")).withColumn("line_keys", F.lit(1))
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns[:5] == docs.columns[:5] and out.columns[-2:] == ["n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text) for r in out.collect()) == [(0, ""), (1, ""), (2, ""), (3, NOTICE)]


def test_empty_table(make_docs):
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0


def test_rows_without_an_id_lose_the_line(make_docs):
    docs = make_docs([NOTICE] * 3).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {None: "", 1: "", 2: NOTICE}


def test_a_full_filter_loses_nothing(make_docs, monkeypatch):
    """With hardly any bits, every line is suspected and the exact count decides alone."""
    monkeypatch.setattr(line_dedup, "AGAIN_BITS", 8)
    keys = [line_dedup.line_key(f"{NOTICE} {i}".encode(), 20) for i in range(50)]
    full = np.full((line_dedup.SLICES, 1), 255, dtype=np.uint8)
    assert line_dedup._suspected(full, keys) == keys


def test_slices_follow_the_size_of_the_corpus(make_docs, monkeypatch):
    assert [line_dedup.slices_for(n) for n in (0, 10**9, 10**14)] == [64, 64, 262_144]
    monkeypatch.setattr(line_dedup, "SLICE_BYTES", 10)
    monkeypatch.setattr(line_dedup, "MOST_AGAIN_BITS", 1 << 16)
    check(make_docs([f"{NOTICE}\n{NOTICE} {i % 40}" for i in range(200)]))


def test_report(spark, sf001):
    """Every column of the report against the documents' lines counted by hand."""
    rows = [(r.doc_id, r.text) for r in read_documents(spark, sf001).collect()]
    want = {i: (n, gone, sha256(text.encode()).hexdigest()) for i, (n, gone, text) in brute(rows).items()}
    report = line_dedup.repeated_line_report(spark, sf001)
    assert report.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == want and any(gone for _, gone, _ in want.values())
