import math
from collections import Counter

import numpy as np
import pytest

from sitestream.llm import kneser_ney


def tokens(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    return [w for w in words.split(" ") if w] + ["</s>"]


def by_hand(train, order):
    """A function that gives the log10 probabilities of a text from plain dictionaries of counts."""
    words, grams = Counter(), {k: Counter() for k in range(2, order + 1)}
    ending_at = lambda seq, i, k: tuple(seq[i - k + 1 : i + 1])
    for t in train:
        words.update(tokens(t))
        seq = ["</s>", *tokens(t)]
        for k in grams:
            grams[k].update(ending_at(seq, i, k) for i in range(k - 1, len(seq)))
    lefts = {k: Counter(g[1:] for g in grams[k + 1]) for k in range(1, order)}
    kinds = len(grams[2])
    for k in range(2, order):
        grams[k] = Counter({g: lefts[k][g] or c for g, c in grams[k].items()})
    off = lambda counts: kneser_ney._discounts(np.array([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)]))
    e, d = off(lefts[1]), {k: off(grams[k]) for k in grams}
    after = {k: {} for k in grams}
    for k in grams:
        for g, c in grams[k].items():
            after[k].setdefault(g[:-1], []).append(c)
    size, spread = len(words) + 1, sum(e[min(c, 3)] for c in lefts[1].values()) / kinds

    def score(text):
        base = score = 0.0
        seq = ["</s>", *tokens(text)]
        for i in range(1, len(seq)):
            base += math.log10((words[seq[i]] + 1) / (sum(words.values()) + size))
            n = lefts[1][(seq[i],)]
            chance = max(n - e[min(n, 3)], 0) / kinds + spread / size
            for k in range(2, min(order, i + 1) + 1):
                gram = ending_at(seq, i, k)
                if follow := after[k].get(gram[:-1]):
                    c = grams[k][gram]
                    chance = max(c - d[k][min(c, 3)], 0) / sum(follow) + sum(d[k][min(c, 3)] for c in follow) / sum(follow) * chance
            score += math.log10(chance)
        return len(seq) - 1, sum(words[t] > 0 for t in seq[1:]), base, score

    return score


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_counting_by_hand(make_docs, odd_texts, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "SHARD_BYTES", 4000)
    train = [*odd_texts[:40], "the cat sat on the mat", "a cat sat on a mat", "the cat ran"]
    model = kneser_ney.train(make_docs(train).select("text"), order)
    expected = by_hand(train, order)
    assert model.shards > 1
    texts = ["the cat sat on the rug", "unknown words only", None, "", "THE\ncat", *odd_texts[5:20]]
    got = {r.doc_id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in kneser_ney.score(make_docs(texts), model).collect()}
    for i, text in enumerate(texts):
        assert np.allclose(got[i], expected(text), rtol=1e-5), text


def test_nothing_to_learn_from(make_docs):
    model = kneser_ney.train(make_docs([]).select("text"))
    rows = kneser_ney.score(make_docs(["a b", None]), model).collect()
    assert sorted(r.score for r in rows) == [0.0, 0.0] and all(r.n_known == 0 for r in rows)


def test_held_out_texts_are_likelier_than_by_words_alone(spark, sf01):
    rows = kneser_ney.perplexity_report(spark, sf01).where("held_out").collect()
    assert len(rows) > 100 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
