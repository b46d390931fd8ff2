import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestream.llm import jaccard_join
from sitestream.llm.components import components


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(sets, percent):
    """Component and set size of each document, from all pairs."""
    label = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def texts(seed):
    """Made-up texts: groups whose members differ from a centre by more or less than the threshold, chains, and shared passages."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(4000)}"
    out, passage = [], [word() for _ in range(60)]
    for _ in range(6):
        centre = [word() for _ in range(draw.choice([8, 30, 120, 300]))]
        for _ in range(9):
            copy = list(centre)
            for _ in range(draw.randrange(1 + len(copy) // 25)):
                copy[draw.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    chain = [word() for _ in range(150)]
    for i in range(12):
        out.append(" ".join(chain[6 * i :] + [f"n{k}" for k in range(6 * i)]))
    out += [" ".join(passage + [word() for _ in range(n)]) for n in (1, 4, 5, 9, 40, 40, 80)]
    out += [" ".join(f"x{k}" for k in range(n)) for n in range(1, 16)]
    draw.shuffle(out)
    return out


@pytest.mark.parametrize(("size", "percent", "seed"), [(4, 85, 1), (5, 80, 2)])
def test_equals_comparing_all_pairs(make_docs, odd_texts, size, percent, seed):
    rows = [*texts(seed), *odd_texts]
    got = jaccard_join.near_copies(make_docs(rows), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute([shingles(t, size) for t in rows], percent)


def test_search_joins_every_two_groups_that_a_pair_links():
    draw = random.Random(4)
    for percent in (80, 85, 50):
        base = [draw.randrange(10**6) for _ in range(40)]
        sets = [set(draw.sample(base, draw.randint(25, 40))) | {draw.randrange(10**6) for _ in range(draw.randrange(4))} for _ in range(60)]
        ids = np.arange(60)
        links = jaccard_join.search(ids, ids.copy(), [np.array(sorted(s)) for s in sets], percent)
        want = {i: g for i, (_, g) in brute(sets, percent).items()}
        label = list(range(60))
        for a, b in links:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        assert dict(enumerate(label)) == want


def test_one_of_each_group_stays(make_docs):
    same = " ".join(f"w{i}" for i in range(40))
    docs = make_docs([None, same, same + " more", "another text", same, None]).withColumn("gone", F.lit(1))
    assert sorted(r.doc_id for r in jaccard_join.keep_one_of_each(docs).collect()) == [0, 1, 3, 5]


def test_empty_table_and_missing_ids(make_docs):
    assert jaccard_join.near_copies(make_docs([])).count() == 0
    docs = make_docs(["a b c"] * 3).withColumn("doc_id", F.when(F.col("doc_id") != 1, F.col("doc_id")))
    assert sorted((r.doc_id is None, r.component_id) for r in jaccard_join.near_copies(docs).collect()) == [(False, 0), (False, 0), (True, 0)]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 30)]
    found = {r.id: r.component for r in components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)}
