import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitestream.llm import repeated_passages
from sitestream.llm.words import WHITE_SPACE, hash_words


def brute(rows, size=13):
    """Kept words of each row, with the first document of every window known."""
    first = {}
    last = 1 << 63
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            first[window] = min(first.get(window, last), last - 1 if i is None else i)
    out = []
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < (last - 1 if i is None else i):
                gone.update(range(k, k + size))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def check(docs, size=13):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in repeated_passages.drop_repeated_passages(docs, size).collect()]
    assert sorted(got, key=str) == brute(rows, size)
    return sum(r[2] for r in got)


def passages(seed):
    """Made-up texts that share passages of all lengths, in many surroundings, whole copies and texts of few words."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    shared = [[word() for _ in range(n)] for n in (12, 13, 14, 20, 25, 60, 200)]
    out = []
    for _ in range(150):
        words = [word() for _ in range(draw.randrange(30))]
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            a = draw.randrange(len(passage))
            words += passage[a if draw.random() < 0.5 else 0 :] + [word() for _ in range(draw.choice([0, 1, 3, 40]))]
        out.append(" ".join(words))
    few = [" ".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(20)]
    return [*out, *few, *out[:10], out[3].upper()]


@pytest.mark.parametrize(("seed", "size", "slices"), [(1, 13, 4), (2, 13, 1), (3, 5, 3), (4, 2, 3), (5, 1, 3)])
def test_equals_comparing_all_windows(make_docs, odd_texts, seed, size, slices):
    texts = [*passages(seed), *odd_texts]
    random.Random(seed).shuffle(texts)
    assert check(make_docs(texts).repartition(slices), size) > 1000


def test_small_loads_and_joins_by_shuffle_change_nothing(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GATHERED", 50)
    monkeypatch.setattr(repeated_passages, "BROADCAST_HASHES", -1)
    assert check(make_docs(passages(6)).repartition(5)) > 1000


def test_repeated_and_missing_ids(make_docs):
    docs = make_docs(passages(7)).withColumn("doc_id", F.when(F.col("doc_id") % 5 != 0, F.floor(F.col("doc_id") / 3).cast("long")))
    assert check(docs) > 1000


def test_columns_stay_and_clashing_ones_give_way(make_docs):
    text = " ".join(f"w{i}" for i in range(13))
    docs = make_docs([text, "x " + text, None]).withColumn("N_WORDS", F.lit("x")).withColumn("repeated", F.lit(1))
    out = repeated_passages.drop_repeated_passages(docs)
    assert out.columns == [*make_docs([]).columns, "repeated", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.text, r.repeated) for r in out.collect()) == [(0, text, 1), (1, "x", 1), (2, "", 1)]


def test_empty_table_and_short_texts(make_docs):
    assert repeated_passages.drop_repeated_passages(make_docs([])).count() == 0
    assert check(make_docs(["a b c"] * 5)) == 0


def test_each_window_is_in_one_path():
    words = hash_words(pa.array(passages(8)), WHITE_SPACE, any_case=False)
    paths, _ = repeated_passages.cut_paths(words, 13)
    held = np.concatenate([np.arange(a, a + n) for a, n in zip(paths.start, paths.count)])
    want = [k for a, b in zip(words.first, words.first[1:]) for k in range(a, b - 12)]
    assert held.tolist() == want and paths.count.max() <= 8
