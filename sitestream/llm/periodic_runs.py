"""Find stretches of text that repeat with a period, such as stuck output or pasted rows, and collapse them.

A run is a stretch of words in which words one period apart are equal, at least
two periods long, and as long as it can be. Blocks of 4, 8, 16 and more words
are taken at even distances. In a run, one of them lies in the first period, so
it occurs once more exactly a period later, in a window not much wider than the
block. All blocks of a slice of texts are looked up at once: the suffix array
puts equal blocks next to each other, and a wavelet tree over it answers which
of their places come next from a given one on. Occurrences that close together
form an arithmetic progression, whose members are the candidate periods. A
candidate becomes a run by following the equal words to both sides.

Everything stays within one text, so no data moves between tasks, and a text of
n words takes about n log n steps, however often it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, with_columns
from sitestream.llm.words import WHITE_SPACE, Words, hash_ngrams, hash_words, mix, slices, word_positions

#: Words of the shortest blocks.
BLOCK = 4
#: The shortest run for which those blocks find every period.
LEAST_LENGTH = 9

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs(NamedTuple):
    """Runs by start, then period; starts are word numbers over all texts."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class WaveletTree:
    """Order statistics of any range of an array of numbers below ``2**bits``, for many ranges at once."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []  # by falling bit: ones before each place, and the number of zeros
        for bit in reversed(range(bits)):
            ones = values >> bit & 1
            before = np.zeros(len(values) + 1, dtype=np.int64)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(values) - int(before[-1])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in ``[low, high)`` are below the bound."""
        count = np.zeros(len(low), dtype=np.int64)
        for bit, before, zeros in self.levels:
            a, b = before[low], before[high]
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, high - low - (b - a), 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value in ``[low, high)`` that ``rank`` others there are below."""
        value = np.zeros(len(low), dtype=np.int64)
        for bit, before, zeros in self.levels:
            a, b = before[low], before[high]
            left = high - low - (b - a)
            one = rank >= left
            value |= one.astype(np.int64) << bit
            rank = np.where(one, rank - left, rank)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return value


class RepeatedBlocks:
    """The suffix array of all places where a block of at least ``BLOCK`` words stands that its text has again.

    Words are ordered by their hashes. ``ranks[k]`` gives, for each such place,
    where the suffixes that begin with its block of ``BLOCK << k`` words begin in
    the array, or -1 if its text has the block only once; ``ends[k]`` where they end.
    """

    def __init__(self, words: Words):
        text, left = word_positions(words)
        self.words, self.begin, self.end = words.hashes, words.first[text], np.arange(len(text)) + left
        keys = hash_ngrams(words.hashes, BLOCK)
        keys = mix(keys + text[: len(keys)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        inside = np.flatnonzero(left[: len(keys)] >= BLOCK)
        order = inside[np.argsort(keys[inside])]
        first, size = self._groups(keys[order])
        again = size > 1
        self.places = np.sort(order[again])
        self.slots = np.full(len(text) + 1, -1, dtype=np.int64)
        self.slots[self.places] = np.arange(len(self.places))
        self.ranks, self.ends = [], []
        rank, order = np.empty(len(self.places), dtype=np.int64), self.slots[order[again]]
        real = np.ones(len(order), dtype=bool)
        first, size = self._groups(keys[self.places[order]])
        while True:
            rank[order] = first
            repeated = np.zeros(len(order), dtype=bool)
            repeated[order] = size > 1
            repeated &= real
            if not repeated.any():
                break
            self.order = order
            self.ranks.append(np.where(repeated, rank, -1))
            ends = np.empty(len(order), dtype=np.int64)
            ends[order] = first + size
            self.ends.append(ends)
            after = self.rank_at(len(self.ranks) - 1, np.minimum(self.places + (BLOCK << len(self.ranks) - 1), len(text)))
            real = repeated & (after >= 0)
            key = rank * (len(order) + 1) + np.where(real, after + 1, 0)
            order = np.argsort(key, kind="stable")
            first, size = self._groups(key[order])

    @staticmethod
    def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of the sorted keys: where its equals begin, and how many they are."""
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        return np.repeat(starts, sizes), np.repeat(sizes, sizes)

    def rank_at(self, level: int, place: np.ndarray) -> np.ndarray:
        slot = self.slots[place]
        return np.where(slot >= 0, self.ranks[level][slot], -1)

    def equal_ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from the later place ``b`` on."""
        n = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.ranks))):
            rank = self.rank_at(level, a + n)
            n[(rank >= 0) & (rank == self.rank_at(level, b + n))] += BLOCK << level
        for _ in range(BLOCK - 1):
            inside = b + n < self.end[b]
            n += inside & (self.words[a + n] == self.words[np.where(inside, b + n, b)])
        return n

    def equal_behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before the later place ``b``."""
        n = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.ranks))):
            back = n + (BLOCK << level)
            rank = np.where(a >= back, self.rank_at(level, np.maximum(a - back, 0)), -1)
            n = np.where((rank >= 0) & (rank == self.rank_at(level, np.maximum(b - back, 0))), back, n)
        for _ in range(BLOCK - 1):
            n += (a - n > self.begin[a]) & (self.words[a - n - 1] == self.words[b - n - 1])
        return n


def _candidates(blocks: RepeatedBlocks, tree: WaveletTree, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks of one length, and the periods that their occurrences in the windows ahead suggest."""
    size = BLOCK << level
    slot = np.flatnonzero((blocks.ranks[level] >= 0) & (blocks.places % (size // 2) == 0))
    low, high, at = blocks.ranks[level][slot], blocks.ends[level][slot], blocks.places[slot]
    shortest, longest = 1 if level == 0 else size * 3 // 2 - 1, size * 3 - 2
    half = (longest - shortest + 1) // 2
    places, periods = [], []
    for begin in (shortest, shortest + half):
        bounds = [np.searchsorted(blocks.places, at + p) for p in (begin, begin + half)]
        before, upto = (tree.count_below(low, high, b) for b in bounds)
        some = np.flatnonzero(upto > before)
        where, a, b, k, count = at[some], low[some], high[some], before[some], (upto - before)[some]
        first, last = (blocks.places[tree.smallest(a, b, n)] for n in (k, k + count - 1))
        step = (last - first) // np.maximum(count - 1, 1)
        # A stretch that repeats with the step itself, from the block to its last occurrence, has no other period of its own.
        many = np.flatnonzero(count > 2)
        same = blocks.equal_ahead(where[many], where[many] + step[many]) >= last[many] + size - step[many] - where[many]
        count[many[same]] = 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places.append(np.repeat(where, count))
        periods.append(np.repeat(first - where, count) + nth * np.repeat(step, count))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: Words, min_length: int) -> Runs:
    """All runs of at least ``min_length`` words in each text, with their smallest periods."""
    blocks = RepeatedBlocks(words)
    if not blocks.ranks:
        return Runs(*(np.zeros(0, dtype=np.int64) for _ in range(3)))
    tree = WaveletTree(blocks.order, len(blocks.order).bit_length())
    at, period = (np.concatenate(x) for x in zip(*(_candidates(blocks, tree, level) for level in range(len(blocks.ranks)))))
    start = at - blocks.equal_behind(at, at + period)
    length = at + period + blocks.equal_ahead(at, at + period) - start
    long = length >= np.maximum(min_length, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])]) if len(start) else np.zeros(0, bool)
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def repeated_words(runs: Runs, total: int) -> np.ndarray:
    """For each word, whether it comes after the first period of a run that contains it."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    return np.cumsum(change[:-1]) > 0


def collapse_runs(docs: DataFrame, min_length: int = 12, text_col: str = "text") -> DataFrame:
    """Add ``runs``, the periodic runs of each whole text, and ``collapsed``, the text with only the first period of each.

    Words are separated by white space, and upper and lower case differ. A
    run's ``start`` is a word number from 0; runs are ordered by start, then
    period. ``collapsed`` has one space between words. A null or empty text
    has no runs and collapses to an empty one. Repeated rows and ids do not
    matter. Columns of these names are replaced.
    """
    if min_length < LEAST_LENGTH:
        raise ValueError(f"min_length must be at least {LEAST_LENGTH}")
    schema = StructType([StructField(f.name, f.dataType, True) for f in extended(docs, RUNS)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                words = hash_words(part.column(text_col), WHITE_SPACE, any_case=False)
                runs = find_runs(words, min_length)
                gone = repeated_words(runs, len(words.hashes))
                collapsed = []
                for text, a, b in zip(part.column(text_col).cast(pa.binary()).to_pylist(), words.first, words.first[1:]):
                    kept = (text or b"").split()
                    collapsed.append(b" ".join(compress(kept, ~gone[a:b]) if gone[a:b].any() else kept))
                first = np.searchsorted(runs.start, words.first)
                begin = words.first[np.searchsorted(words.first, runs.start, side="right") - 1]
                found = pa.StructArray.from_arrays([pa.array(x) for x in (runs.start - begin, runs.length, runs.period)], names=["start", "length", "period"])
                yield with_columns(
                    part, schema, runs=pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), found), collapsed=pa.array(collapsed, pa.binary()).cast(pa.string()),
                )

    return docs.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
