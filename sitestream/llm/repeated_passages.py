"""Remove passages that a document with a smaller id has as well.

Every window of so many words is an edge of a de Bruijn graph: it leads from
its first words but one to its last. Most of the graph is paths without
branches, so single edges are hardly ever moved:

1. Each text is cut into short paths. Consecutive windows belong to one path
   while the same piece of a few words, the anchor, has the smallest hash in
   them. Equal windows have equal anchors, wherever they stand.
2. Paths meet by anchor and are compacted: of equal paths only the first
   document's stays, and all others are known to repeat it.
3. Where different paths meet at an anchor, the graph branches. Only there
   single windows of the paths that stayed are compared in the same way.
4. The documents look up which of their own paths and windows were found, and
   drop the words that those cover.

Tasks compact what they hold before they send it, so a passage that a third of
all documents share comes from each task once, not from each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, free_name, read_documents, with_columns, written
from sitestream.llm.words import WHITE_SPACE, Words, hash_ngrams, hash_words, mix, slices, word_positions

#: Hashes that a task gathers before it compacts and sends them.
GATHERED = 1 << 20
#: Up to so many hashes (80 MB) go to all tasks; more are joined to the texts by a shuffle.
BROADCAST_HASHES = 10_000_000

MEETING = "meeting long, hash long, doc long, known boolean"
ANSWER = "doc long, hash long, open boolean"


class Paths(NamedTuple):
    """Paths of several texts: index of the text, first window, number of windows, and hashes."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


def cut_paths(words: Words, size: int) -> tuple[Paths, np.ndarray]:
    """The paths of each text, and the hash of the window at each word. Texts with fewer words than a window have none."""
    windows = hash_ngrams(words.hashes, size)
    text, left = word_positions(words)
    n, piece = len(windows), max(1, size // 2)
    if not n:
        return Paths(*(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))), windows
    pieces = hash_ngrams(words.hashes, piece)
    anchor, at = pieces[:n].copy(), np.arange(n)
    for k in range(1, size - piece + 1):
        smaller = np.flatnonzero(pieces[k : k + n] < anchor)
        anchor[smaller] = pieces[smaller + k]
        at[smaller] = smaller + k
    at[left[:n] < size] = -1
    change = np.flatnonzero(at[1:] != at[:-1]) + 1
    start, end = np.append(0, change), np.append(change, n)
    real = at[start] >= 0
    start, end = start[real], end[real]
    count = end - start
    joined = mix(windows[start] + mix(windows[end - 1] + count.astype(np.uint64)))  # both windows together have all words of the path
    return Paths(text[start], start, count, anchor[start], joined), windows


def _sent(meeting: np.ndarray, hashes: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """One row for each hash and document; ``known`` if a smaller document here has the same, so the others need not hear of it."""
    order = np.lexsort((docs, hashes, meeting))
    meeting, hashes, docs = meeting[order], hashes[order], docs[order]
    same = (meeting[1:] == meeting[:-1]) & (hashes[1:] == hashes[:-1])
    begin = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(docs))))
    kept = np.append(True, ~(same & (docs[1:] == docs[:-1])))
    columns = [meeting.view(np.int64), hashes.view(np.int64), docs, docs > docs[begin]]
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=["meeting", "hash", "doc", "known"])


def _gathered(rows: DataFrame, found_in) -> DataFrame:
    """Apply ``found_in`` to slices of texts; it gives where hashes meet, the hashes, and the index of the text of each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                meeting, hashes, text = found_in(part)
                held.append((meeting, hashes, part.column("doc").to_numpy()[text]))
                size += len(hashes)
                if size >= GATHERED:
                    yield _sent(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield _sent(*map(np.concatenate, zip(*held)))

    return rows.mapInArrow(run, MEETING)


def _answers(rows: DataFrame) -> DataFrame:
    """Tell each document which of its hashes a smaller one has.

    ``open`` marks the other case: no smaller document has the hash, but a
    different hash came to the same meeting place.
    """

    def answer(docs: np.ndarray, hashes: np.ndarray, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(hashes), pa.array(np.full(len(docs), is_open))], names=["doc", "hash", "open"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joined = [np.zeros(0, np.int64)] * 3, False  # the first row of the last hash so far; whether its place had another hash before
        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("meeting", "hash", "doc", "known")]
            known = rows.pop()
            yield answer(rows[2][known], rows[1][known], False)
            meeting, hashes, docs = (np.concatenate([old, new[~known]]) for old, new in zip(last, rows))
            if not len(docs):
                continue
            first = np.append(True, (meeting[1:] != meeting[:-1]) | (hashes[1:] != hashes[:-1]))
            later = docs > docs[np.maximum.accumulate(np.where(first, np.arange(len(docs)), 0))]
            yield answer(docs[later], hashes[later], False)
            at = np.flatnonzero(first)
            next_too = meeting[at[1:]] == meeting[at[:-1]]
            branch = np.append(joined, next_too)
            branch[:-1] |= next_too
            yield answer(docs[at[:-1]][branch[:-1]], hashes[at[:-1]][branch[:-1]], True)
            last, joined = [x[at[-1:]] for x in (meeting, hashes, docs)], bool(branch[-1])
        if joined:
            yield answer(last[2], last[1], True)

    spread = F.when(F.col("known"), F.xxhash64("hash", "doc")).otherwise(F.xxhash64("meeting"))
    return written(rows.repartition(spread).sortWithinPartitions("meeting", "hash", "doc").mapInArrow(run, ANSWER))


def _with_hashes(rows: DataFrame, id_col: Column, answers: DataFrame, name: str, how: str) -> DataFrame:
    """Add the hashes that were found for each document."""
    lists = answers.groupBy(F.col("doc").alias(f"{name}_of")).agg(F.collect_list("hash").alias(name))
    lists = F.broadcast(lists) if answers.count() <= BROADCAST_HASHES else lists
    return rows.join(lists, id_col == F.col(f"{name}_of"), how).drop(f"{name}_of")


def _looked_up(hashes: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list that came with its text."""
    own = lambda values, row: mix(values.astype(np.uint64) + mix(row.astype(np.uint64) + np.uint64(1)))
    sizes = np.diff(lists.offsets.to_numpy()) if not lists.null_count else np.array([len(x) if x else 0 for x in lists.to_pylist()])
    listed = lists.flatten().to_numpy().view(np.uint64)
    return np.isin(own(hashes, text), own(listed, np.repeat(np.arange(len(sizes)), sizes)))


def drop_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop the words of every window of ``size`` words that a document with a smaller id has too.

    Returns every row with its columns, ``text_col`` as the words that are left
    with one space between them, ``n_words`` (before) and ``n_removed``.
    Windows are judged on the texts as they came in. Words are separated by
    white space; upper and lower case differ. A null text has no words and
    becomes empty. Rows that share an id count as one document; rows without
    an id come after all others. Ids are whole numbers. Columns named
    ``n_words`` or ``n_removed`` are replaced.
    """
    order = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select(order.alias("doc"), F.col(text_col).alias("text"))

    def paths_in(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        paths, _ = cut_paths(hash_words(part.column("text"), WHITE_SPACE, any_case=False), size)
        return paths.anchor, paths.hash, paths.text

    def windows_in(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        paths, windows = cut_paths(hash_words(part.column("text"), WHITE_SPACE, any_case=False), size)
        chosen = np.flatnonzero(_looked_up(paths.hash, paths.text, part.column("branches")))
        count = paths.count[chosen]
        at = np.repeat(paths.start[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return windows[at], windows[at], np.repeat(paths.text[chosen], count)

    by_path = _answers(_gathered(texts, paths_in))
    branching = _with_hashes(texts, F.col("doc"), by_path.where("open"), "branches", "inner")
    by_window = _answers(_gathered(branching, windows_in))
    name = free_name(docs, "repeated")
    joined = _with_hashes(docs, order, by_path.unionByName(by_window).where("not open"), name, "left")
    schema = StructType([StructField(f.name, f.dataType, True) for f in extended(docs, "n_words long, n_removed long")])

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = hash_words(part.column(text_col), WHITE_SPACE, any_case=False)
                paths, windows = cut_paths(words, size)
                found = _looked_up(paths.hash, paths.text, part.column(name))
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(change, paths.start[found], 1)
                np.add.at(change, paths.start[found] + paths.count[found] + size - 1, -1)
                text, left = word_positions(words)
                single = np.flatnonzero(_looked_up(windows, text[: len(windows)], part.column(name)) & (left[: len(windows)] >= size))
                np.add.at(change, single, 1)
                np.add.at(change, single + size, -1)
                gone, removed, kept = np.cumsum(change[:-1]) > 0, [], []
                for value, a, b in zip(part.column(text_col).cast(pa.binary()).to_pylist(), words.first, words.first[1:]):
                    removed.append(int(gone[a:b].sum()))
                    kept.append(b" ".join(compress((value or b"").split(), ~gone[a:b]) if removed[-1] else (value or b"").split()))
                yield with_columns(
                    part, schema, **{text_col: pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed, pa.int64())}
                )

    return joined.mapInArrow(remove, schema)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many were removed as repeated from earlier documents, and the digest of what is left."""
    kept = drop_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
