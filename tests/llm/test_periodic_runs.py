import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestream.llm import periodic_runs


def brute(words, least=12):
    """All runs as (start, length, period), from every period and start."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(seed):
    """Made-up texts of few different words, of repeated pieces, and of repeats within repeats."""
    draw = random.Random(seed)
    out = []
    for size in (1, 2, 2, 2, 3, 5, 40):
        some = [f"w{i}" for i in range(size)]
        out.append([draw.choice(some) for _ in range(draw.randrange(400))])
    for _ in range(25):
        words = []
        while len(words) < 300:
            piece = [draw.choice("abcdefg") for _ in range(draw.randrange(1, 40))]
            times = draw.choice([1, 1, 2, 3, 9])
            words += (piece * times)[: max(1, len(piece) * times - draw.randrange(len(piece)))]
            if draw.random() < 0.3:
                words += words[-draw.randrange(1, len(words) + 1) :]
        out.append(words[:900])
    fibonacci = ["a", "ab"]
    while len(fibonacci) < 14:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    return [*out, list(fibonacci[-1]), list("ababababaabababab" * 3), list("aab" * 30 + "aabaab" * 4)]


@pytest.mark.parametrize("seed", range(4))
def test_equals_trying_every_period(make_docs, odd_texts, seed):
    texts = [" ".join(t) for t in repetitive(seed)] + [t if t is None else t[:2500] for t in odd_texts]
    out = periodic_runs.collapse_runs(make_docs(texts)).collect()
    assert len(out) == len(texts)
    for row in out:
        words = (row.text or "").split()
        want = brute(words)
        assert [tuple(r) for r in row.runs] == want, row.text
        assert row.collapsed == collapsed(words, want)


def test_order_statistics_of_ranges():
    draw = np.random.default_rng(2)
    values = draw.permutation(300)
    tree = periodic_runs.WaveletTree(values, 9)
    low = draw.integers(0, 299, 500)
    high = np.minimum(low + draw.integers(1, 300, 500), 300)
    bound, rank = draw.integers(0, 301, 500), draw.integers(0, 10**6, 500) % (high - low)
    assert tree.count_below(low, high, bound).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, bound)]
    assert tree.smallest(low, high, rank).tolist() == [int(np.sort(values[a:b])[k]) for a, b, k in zip(low, high, rank)]


def test_case_counts_and_long_texts_work(make_docs):
    piece = [f"w{i}" for i in range(50_000)]
    out = periodic_runs.collapse_runs(make_docs(["A a " * 10, "A b " * 3 + "a b " * 3, " ".join(piece * 3)])).collect()
    assert [[tuple(r) for r in row.runs] for row in out] == [[(0, 20, 2)], [], [(0, 150_000, 50_000)]]


def test_report(make_docs):
    texts = [None, "x " * 12 + "y " + "p q r " * 4, "one two"]
    rows = periodic_runs.run_report(make_docs(texts)).orderBy("doc_id").collect()
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (0, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[1]) == (1, 2, 0, 12, 1, 12000, digest("0,12,1\n13,12,3\n"), digest("x y p q r"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest("one two"))


def test_empty_table_clashing_columns_and_short_limits(make_docs):
    assert periodic_runs.collapse_runs(make_docs([])).count() == 0
    docs = make_docs(["z " * 15]).withColumn("RUNS", F.lit(1))
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == [*docs.columns[:-1], "runs", "collapsed"] and out.first().collapsed == "z"
    with pytest.raises(ValueError, match="at least"):
        periodic_runs.collapse_runs(docs, 5)
