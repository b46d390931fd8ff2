"""Label the language of every word of a text, and of the text.

Training counts letter trigrams by language over all labelled texts. A word's
score for a language is the sum of its trigrams' log probabilities there. The
script of its letters first narrows which languages are looked at. A Viterbi
pass over the words, with a penalty for each change of language, then gives
the likeliest labelling, so a stray foreign word does not break a sentence but
a quoted passage gets its own span.

The model is one array of fixed size for each language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, lists, read_documents, remainder, returns_memory, sum_arrays, with_columns
from sitestream.llm.words import slices

#: First code points of blocks of scripts, in order, with the script's name.
SCRIPT_BLOCKS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "latin"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"), (0xAC00, "hangul"),
    (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_BLOCKS})
BUCKETS = 1 << 16
#: The counts of a language travel in so many parts, the counts of its scripts in one more.
PARTS = 16
#: A language is looked at for a script that has at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Log probability that a change of language costs.
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: Bytes of text labelled at once; the pass over words has a step for each word of the longest text.
SLICE_CHARS = 4 << 20
#: Bytes of text held as arrays of single characters at once, which take some 60 times as much.
LETTER_BYTES = 512 << 10


class Letters(NamedTuple):
    """Several texts as code points, lower-cased, each followed by a space; everything but letters is a space."""

    codes: np.ndarray
    bounds: np.ndarray  # where each text begins, and the last ends
    start: np.ndarray  # of each word
    end: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # log probabilities of trigram buckets, a row a language
    looked_at: np.ndarray  # which languages each script can be, a row a script


@lru_cache(maxsize=1)
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: itself if it is a letter, else a space; and the number of its script."""
    letters = np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], dtype=np.uint32)
    firsts, names = zip(*SCRIPT_BLOCKS)
    lengths = np.diff([*firsts, 0x110000])
    return letters, np.repeat(np.array([SCRIPTS.index(n) for n in names], dtype=np.uint8), lengths)


def _letters(texts: pa.Array) -> Letters:
    lowered = [t.lower() if t else "" for t in texts.to_pylist()]
    codes = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _character_tables()[0][codes]
    bounds = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    letter = np.concatenate([[False], codes != 32])
    return Letters(codes, bounds, np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(~letter[1:] & letter[:-1]))


def _trigrams(codes: np.ndarray) -> np.ndarray:
    """The bucket of each place's character with the two before it; nothing before a word's start counts."""
    before = np.concatenate([[32], codes[:-1]]).astype(np.uint32)
    first = np.concatenate([[32], before[:-1]]).astype(np.uint32)
    first[before == 32] = 32
    mixed = codes * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA77) + first * np.uint32(0xC2B2AE3D)
    return ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def train(labelled: DataFrame) -> Model:
    """Count the letter trigrams of ``text`` by ``lang`` over all rows; rows without either are left out."""
    labelled = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())

    @returns_memory
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in slices(batch, "text", LETTER_BYTES):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                for lang in set(langs):
                    text = _letters(part.column("text").filter(pa.array(langs == lang)))
                    held = sums.setdefault(lang, (np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS), np.int64)))
                    word = (text.codes != 32) | np.concatenate([[False], text.codes[:-1] != 32])
                    held[0][:] += np.bincount(_trigrams(text.codes)[word], minlength=BUCKETS)
                    held[1][:] += np.bincount(_character_tables()[1][text.codes[text.codes != 32]], minlength=len(SCRIPTS))
        for lang, (trigrams, scripts) in sums.items():
            parts = [*trigrams.reshape(PARTS, -1), scripts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["lang", "part", "counts"]
            )

    rows = sum_arrays(labelled.mapInArrow(count, "lang string, part int, counts binary"), ["lang", "part"]).collect()
    held = {(r["lang"], r["part"]): np.frombuffer(r["counts"], dtype=np.int64) for r in rows}
    languages = sorted({lang for lang, _ in held})
    scores = np.zeros((len(languages), BUCKETS), dtype=np.float32)
    looked_at = np.zeros((len(SCRIPTS), len(languages)), dtype=bool)
    for i, lang in enumerate(languages):
        counts = np.concatenate([held[lang, p] for p in range(PARTS)])
        scores[i] = np.log((counts + 0.1) / (counts.sum() + 0.1 * BUCKETS))
        scripts = held[lang, PARTS]
        looked_at[:, i] = scripts >= max(1, SCRIPT_SHARE * scripts.sum())
    return Model(languages, scores, looked_at)


def word_scores(text: Letters, model: Model) -> np.ndarray:
    """Log probability of each word in each language; far below the others where the script rules it out."""
    buckets = _trigrams(text.codes)
    out = np.empty((len(text.start), len(model.languages)), dtype=np.float32)
    for i, scores in enumerate(model.scores):
        sums = np.concatenate([[0.0], np.cumsum(scores[buckets], dtype=np.float64)])
        out[:, i] = sums[text.end + 1] - sums[text.start]  # with the space after the word
    possible = model.looked_at[_character_tables()[1][text.codes[text.start]]]
    known = possible.any(axis=1)
    out[~known] = 0
    out[known[:, None] & ~possible] = -1e4
    return out


def scored_words(batch: pa.RecordBatch, text_col: str, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The scores and the letters of each word of a batch, and how many words each text has.

    Arrays of single characters take much more memory than those of words, so
    they are made for a few texts at a time.
    """
    scores, letters, counts = [], [], []
    for part in slices(batch, text_col, LETTER_BYTES):
        text = _letters(part.column(text_col))
        scores.append(word_scores(text, model))
        letters.append(text.end - text.start)
        counts.append(np.diff(np.searchsorted(text.start, text.bounds)))
    return np.concatenate(scores), np.concatenate(letters), np.concatenate(counts)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of the words with the largest sum of scores, less ``penalty`` for each change inside a text.

    Text i has the words from ``first[i]`` on. All texts take a step together,
    the longest first, so that those with words left are always the first rows.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[order], counts[order]
    left = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), side="left")  # texts with a word at each step
    state = np.zeros((len(counts), scores.shape[1]), dtype=np.float32)
    stays = np.ones(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int16)
    for step, n in enumerate(left):
        at = begin[:n] + step
        now = state[:n]
        if step:
            top = now.argmax(axis=1)
            change = now[np.arange(n), top][:, None] - penalty
            best[at], stays[at] = top, now >= change
            now = np.maximum(now, change)
        state[:n] = now + scores[at]
    label = state.argmax(axis=1)
    path = np.zeros(len(scores), dtype=np.int16)
    for step in range(len(left) - 1, -1, -1):
        n = left[step]
        at = begin[:n] + step
        path[at] = label[:n]
        label[:n] = np.where(stays[at, label[:n]], label[:n], best[at])
    return path


def label_languages(docs: DataFrame, model: Model, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row.

    ``lang_pred`` is the language with the most letters in the text, the first
    by name in a tie, ``score`` its share of the letters. ``lang_spans`` lists
    runs of words of one language with their first and last word, from 0. A
    null text, and one without a letter, is ``und`` with score 0 and no span;
    so is every text if the model was trained on nothing. Columns of these
    names are replaced.
    """
    schema = extended(docs, "lang_pred string, score double, lang_spans array<struct<lang: string, first: long, last: long>>")
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @returns_memory
    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch, text_col, SLICE_CHARS):
                rows = part.num_rows
                scores, sizes, counts = scored_words(part, text_col, model)
                first = np.concatenate([[0], np.cumsum(counts)])
                path = best_path(scores, first, penalty) if model.languages else np.zeros(len(sizes), dtype=np.int16)
                row = np.repeat(np.arange(rows), counts)
                letters = np.zeros((rows, len(names)))
                np.add.at(letters, (row, path), sizes)
                known = (counts > 0) & bool(model.languages)
                top = np.where(known, letters.argmax(axis=1), len(names) - 1)
                share = np.where(known, letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1), 0.0)
                change = np.ones(len(path), dtype=bool) & bool(model.languages)
                change[1:] &= (path[1:] != path[:-1]) | (row[1:] != row[:-1])
                begin = np.flatnonzero(change)
                last = np.concatenate([begin[1:], [len(path)]])[: len(begin)] - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[begin]], pa.string()), pa.array(begin - first[row[begin]]), pa.array(last - first[row[begin]])], names=["lang", "first", "last"]
                )
                yield with_columns(
                    part, schema, lang_pred=pa.array(names[top], pa.string()), score=pa.array(share), lang_spans=lists(spans, np.bincount(row[begin], minlength=rows))
                )

    return docs.mapInArrow(label, schema)


def learned_languages(docs: DataFrame) -> Model:
    """The model from the labels of three quarters of the documents; the rest stay unseen."""
    return train(docs.where(remainder("doc_id", 4) != 2))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likeliest language and how much of it that covers; ``held_out`` rows taught the model nothing."""
    docs = read_documents(spark, folder)
    held_out = (remainder("doc_id", 4) == 2).alias("held_out")
    return label_languages(docs.select("doc_id", held_out, "text"), learned_languages(docs)).select("doc_id", "held_out", "lang_pred", "score")
