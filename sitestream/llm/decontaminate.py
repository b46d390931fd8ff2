"""Find documents that contain passages of benchmark items.

An item is contaminating where one of its windows, a run of 13 words, stands
word by word in a document. The join is a prefix-filtered containment join:
since all of a window must occur, its rarest shingle alone decides where to
look. Shingle frequencies over the whole corpus pick that shingle; a document
shingle that equals it proposes one start, from the shingle's place in the
window; the start must leave room for the whole window inside the document;
then all its words are compared.

The windows are the small side and go to every task in blocks of bounded size.
A benchmark of several blocks takes several passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, lists, read_documents, returns_memory, with_columns, written
from sitestream.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams, hash_words, slices
from sitestream.plans.workspace import table_path

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
#: Text of benchmark items that one block holds; a block's arrays take about ten times as much.
BLOCK_BYTES = 8 << 20

ADDED = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<first: long, last: long>>"


class Windows(NamedTuple):
    """Distinct windows of one length, found by the hash of their rarest shingle."""

    words: np.ndarray  # one row a window
    shingle: int  # words in a shingle
    keys: np.ndarray  # sorted hashes of the rarest shingles
    window: np.ndarray  # for each key: its window
    place: np.ndarray  # for each key: where in the window the shingle begins
    near: np.ndarray  # which values the top 20 bits of the keys have
    items: np.ndarray  # item numbers, grouped by window
    items_first: np.ndarray


def _near(keys: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 20, dtype=bool)
    table[keys >> np.uint64(44)] = True
    return table


def _item_windows(texts: pa.Array, size: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By window length: distinct windows, and the items that have them with the first item of each window."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    found: dict[int, list] = {}
    for item, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if b > a:
            length = min(size, int(b - a))
            rows = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], length)
            found.setdefault(length, []).append((rows, np.full(len(rows), item)))
    out = {}
    for length, parts in found.items():
        windows, which = np.unique(np.concatenate([p[0] for p in parts]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate([p[1] for p in parts])]), axis=1)
        out[length] = windows, pairs[1], np.searchsorted(pairs[0], np.arange(len(windows) + 1))
    return out


def _shingles(windows: np.ndarray, size: int) -> np.ndarray:
    """Shingle hashes of each window, one column a place."""
    return np.stack([hash_ngrams(windows[:, i : i + size].ravel(), size)[::size] for i in range(windows.shape[1] - size + 1)], axis=1)


def _starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and which of them lie inside one text."""
    hashes = hash_ngrams(words.hashes, size)
    inside = np.ones(len(hashes), dtype=bool)
    for back in range(1, size):
        ends = words.first[1:] - back
        inside[ends[(ends >= 0) & (ends < len(hashes))]] = False
    return hashes, inside


def _count_shingles(texts: DataFrame, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each wanted shingle, given by its length, occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast({size: (keys, _near(keys)) for size, keys in wanted.items()})

    @returns_memory
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {size: np.zeros(len(keys), dtype=np.int64) for size, (keys, _) in shared.value.items()}
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"), NOT_ALPHANUMERIC)
                for size, (keys, near) in shared.value.items():
                    hashes, _ = _starts(words, size)
                    hashes = hashes[near[hashes >> np.uint64(44)]]
                    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    sums[size] += np.bincount(at[keys[at] == hashes], minlength=len(keys))
        for size, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, dtype=np.int32)), pa.array(at), pa.array(total[at])], names=["size", "place", "n"])

    counts = {size: np.zeros(len(keys), dtype=np.int64) for size, keys in wanted.items()}
    for row in texts.mapInArrow(count, "size int, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n")).collect():
        counts[row["size"]][row["place"]] = row["n"]
    return counts


def _index(docs: DataFrame, texts: pa.Array, window_words: int) -> list[Windows]:
    """The windows of a block of items, each filed under its rarest shingle in the documents."""
    by_length = _item_windows(texts, window_words)
    shingles = {length: _shingles(rows, min(SHINGLE_WORDS, length)) for length, (rows, _, _) in by_length.items()}
    wanted: dict[int, np.ndarray] = {}
    for length, hashes in shingles.items():
        size = min(SHINGLE_WORDS, length)
        wanted[size] = np.union1d(wanted.get(size, np.zeros(0, np.uint64)), hashes)
    counts = _count_shingles(docs, wanted) if wanted else {}
    out = []
    for length, (rows, items, items_first) in by_length.items():
        size, hashes = min(SHINGLE_WORDS, length), shingles[length]
        place = counts[size][np.searchsorted(wanted[size], hashes)].argmin(axis=1)
        keys = hashes[np.arange(len(rows)), place]
        order = np.argsort(keys, kind="stable")
        out.append(Windows(rows, size, keys[order], order, place[order], _near(keys), items, items_first))
    return out


def _occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows stand in the texts: the first word of each occurrence, and its window."""
    length = windows.words.shape[1]
    hashes, inside = _starts(words, windows.shingle)
    at = np.flatnonzero(inside & windows.near[hashes >> np.uint64(44)])
    low, high = (np.searchsorted(windows.keys, hashes[at], side=side) for side in ("left", "right"))
    times = high - low
    at, low = np.repeat(at, times), np.repeat(low, times)
    key = low + np.arange(len(low)) - np.repeat(np.cumsum(times) - times, times)
    text = np.searchsorted(words.first, at, side="right") - 1
    start, window = at - windows.place[key], windows.window[key]
    fits = (start >= words.first[text]) & (start + length <= words.first[text + 1])
    start, window = start[fits], window[fits]
    for k in range(length):
        same = words.hashes[start + k] == windows.words[window, k]
        start, window = start[same], window[same]
    return start, window


def _runs(covered: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of runs of covered words; a run ends with its text."""
    edge = np.zeros(len(covered) + 1, dtype=bool)
    edge[words.first] = True
    begins = covered & (edge[:-1] | ~np.concatenate([[False], covered[:-1]]))
    ends = covered & (edge[1:] | ~np.concatenate([covered[1:], [False]]))
    return np.flatnonzero(begins), np.flatnonzero(ends)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every document with the benchmark passages in it.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters,
    digits and non-ASCII characters, the case of A-Z aside. An item of fewer
    than ``window_words`` words is one window. Adds ``n_words``, ``n_hit``
    (words inside a window), ``item_ids`` (sorted as strings) and ``hit_spans``
    (first and last word of each hit run, counted from 0); columns of these
    names are replaced. Null texts and items without words have no window, and
    a null item id counts as the empty string. Repeated rows of either table
    are looked at one by one.
    """
    spark, schema = docs.sparkSession, extended(docs, ADDED)
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    texts = docs.select(F.col(text_col).alias("text"))
    for block in range(blocks):
        if block:
            docs = written(docs)
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = _index(texts, held.column("text").combine_chunks(), window_words)
        shared = spark.sparkContext.broadcast((index, held.column("item").to_pylist()))
        docs = docs.mapInArrow(_marker(shared, schema, text_col, again=block > 0), schema)
    return docs


def _marker(shared, schema: StructType, text_col: str, again: bool):
    """The pass that looks for one block of windows; ``again``: it adds to what earlier passes found."""

    @returns_memory
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, names = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                words = hash_words(part.column(text_col), NOT_ALPHANUMERIC)
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                found: dict[int, set[str]] = {}
                if again:
                    for row, (ids, spans) in enumerate(zip(part.column("item_ids").to_pylist(), part.column("hit_spans").to_pylist())):
                        if ids:
                            found[row] = set(ids)
                            for span in spans:
                                change[words.first[row] + span["first"]] += 1
                                change[words.first[row] + span["last"] + 1] -= 1
                for windows in index:
                    start, window = _occurrences(words, windows)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows.words.shape[1], -1)
                    text = np.searchsorted(words.first, start, side="right") - 1
                    for row, w in np.unique(np.stack([text, window]), axis=1).T.tolist():
                        found.setdefault(row, set()).update(names[i] for i in windows.items[windows.items_first[w] : windows.items_first[w + 1]])
                covered = np.cumsum(change[:-1]) > 0
                begins, ends = _runs(covered, words)
                text = np.searchsorted(words.first, begins, side="right") - 1
                spans = pa.StructArray.from_arrays([pa.array(begins - words.first[text]), pa.array(ends - words.first[text])], names=["first", "last"])
                hits = np.concatenate([[0], np.cumsum(covered)])
                yield with_columns(
                    part, schema,
                    n_words=pa.array(np.diff(words.first)), n_hit=pa.array(np.diff(hits[words.first])),
                    item_ids=pa.array([sorted(found.get(i, ())) for i in range(part.num_rows)], pa.list_(pa.string())),
                    hit_spans=lists(spans, np.bincount(text, minlength=part.num_rows)),
                )

    return mark


def is_contaminated(share_percent: int = 5):
    """Whether a marked document counts as contaminated: at least this share of its words is hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= share_percent * F.col("n_words"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, the items they come from, and the verdict."""
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    marked = mark_contamination(read_documents(spark, folder).select("doc_id", "text"), benchmark)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
