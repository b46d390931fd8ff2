import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from sitestream.llm import language

#: Made-up syllables of three languages in two scripts.
SYLLABLES = {"aa": "ka lo mi nu".split(), "bb": "sch tei ver ung".split(), "cc": "при вет мир дом".split()}


def text(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 4))) for _ in range(n))


def test_best_path_equals_trying_all():
    draw = np.random.default_rng(1)
    first = np.array([0, 5, 5, 6, 12])
    scores = draw.normal(size=(12, 3)).astype(np.float32)
    path = language.best_path(scores, first, 1.0)

    def total(labels, rows):
        return sum(rows[i, x] for i, x in enumerate(labels)) - sum(a != b for a, b in zip(labels, labels[1:]))

    for a, b in zip(first, first[1:]):
        best = max(total(labels, scores[a:b]) for labels in itertools.product(range(3), repeat=b - a))
        assert abs(total(path[a:b].tolist(), scores[a:b]) - best) < 1e-5


def test_learns_and_labels_spans(make_docs):
    draw = random.Random(5)
    langs = [draw.choice(list(SYLLABLES)) for _ in range(200)]
    model = language.train(make_docs([text(draw, x, 30) for x in langs], langs))
    assert model.languages == ["aa", "bb", "cc"]
    assert model.looked_at[language.SCRIPTS.index("cyrillic")].tolist() == [False, False, True]
    mixed = text(draw, "aa", 12) + ". " + text(draw, "bb", 20) + "!"
    new = [text(draw, "aa", 9), text(draw, "bb", 9), text(draw, "cc", 9), mixed, None, "", "12 + 3 = 15", "世界"]
    rows = {r.doc_id: r for r in language.label_languages(make_docs(new), model).collect()}
    assert [rows[i].lang_pred for i in range(7)] == ["aa", "bb", "cc", "bb", "und", "und", "und"]
    assert [(s["lang"], s["first"], s["last"]) for s in rows[3].lang_spans] == [("aa", 0, 11), ("bb", 12, 31)]
    assert rows[0].score == 1.0 and rows[4].score == 0.0 and 0.5 < rows[3].score < 1


def test_memory_follows_words_not_characters():
    draw = random.Random(3)
    texts = [text(draw, "aa", 40_000) for _ in range(40)]  # about 10 MB
    model = language.Model(["aa"], np.zeros((1, language.BUCKETS), np.float32), np.ones((len(language.SCRIPTS), 1), bool))
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    language.scored_words(batch.slice(0, 1), "text", model)  # fills the tables of characters
    tracemalloc.start()
    scores, letters, counts = language.scored_words(batch, "text", model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [40_000] * 40 and len(scores) == len(letters) == counts.sum()
    assert letters.sum() == sum(len(t) - t.count(" ") for t in texts)
    assert peak < 14 * sum(map(len, texts))


def test_nothing_to_learn_from(make_docs):
    model = language.train(make_docs(["some words", None], [None, "en"]))
    assert [r.lang_pred for r in language.label_languages(make_docs(["some words"]), model).collect()] == ["und"]


def test_held_out_documents_are_recognised(spark, sf01):
    from sitestream.llm.frames import read_documents

    found = language.language_report(spark, sf01).join(read_documents(spark, sf01).select("doc_id", "lang"), "doc_id")
    rows = [r for r in found.where("held_out and lang is not null").collect() if r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 100
