"""Rows that the tests of the text operators build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts; ids count from 0."""

    def make(texts, langs=None):
        langs = langs or [None] * len(texts)
        rows = [(i, t, lang, "src", None if t is None else len(t)) for i, (t, lang) in enumerate(zip(texts, langs))]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with the odd cases: null, empty, blank, one word, repeats, long and non-Latin ones."""
    draw = random.Random(7)
    some = [" ".join(draw.choice("red green blue Rouge vert süß 世界 42 a b c".split()) for _ in range(draw.randint(1, 60))) for _ in range(40)]
    return [None, "", " \t\n", "\n\n", "word", "...", "a\x0bb\x0cc", *some, *some[:5], "same " * 3000, "\n".join(some), "😀 é" * 50]
