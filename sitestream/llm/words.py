"""Words and word n-grams of Arrow text columns as 64-bit hashes.

Text operators that compare words at corpus scale never need the words
themselves, only their identity. These helpers cut a whole Arrow column into
words with a few numpy passes and give each word a 64-bit hash, so a task
spends nanoseconds a byte and no Python object a word.

Letters A-Z count as a-z unless told otherwise. All separators are ASCII
bytes, so multi-byte characters never break. Two different words share a hash
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: white space only.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words: every ASCII byte but letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

#: A slice of a batch that is worked on at once holds about so many bytes of text.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Word hashes of several texts, one after the other; text i has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=8)
def _byte_codes(separators: bytes, any_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and its 64-bit code, which with ``any_case`` both cases of a letter share."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    every = bytes(range(256))
    lowered = np.frombuffer(every.lower() if any_case else every, dtype=np.uint8)
    codes = mix(lowered.astype(np.uint64) + np.uint64(1) << np.uint64(7))
    return inside, codes


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended as longer slices need them."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES * 5 // 4)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and where each text starts in them (and the last ends). Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


def hash_words(texts: pa.Array, separators: bytes, any_case: bool = True) -> Words:
    """The words of each text: longest runs of bytes that are not separators."""
    data, bounds = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(bounds), dtype=np.int64))
    inside, codes = _byte_codes(separators, any_case)
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]  # no word runs on into the next text
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _Powers.of(len(data))
    sums = codes[data]
    sums *= up[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = sums[end]
    hashes[start > 0] -= sums[start[start > 0] - 1]
    return Words(mix(hashes * down[start]), np.searchsorted(start, bounds))


def word_positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word: the index of its text, and how many words of the text follow it, itself included."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, words.first[text + 1] - np.arange(len(text))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each place on; the last ``size - 1`` places have none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mix(total)


def hash_sequence(hashes: np.ndarray) -> int:
    """One hash for a whole sequence of words, the same as ``hash_ngrams`` of its length gives."""
    return int(hash_ngrams(hashes, len(hashes))[0])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each; a longer text is a run of its own."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
        to = min(to, batch.num_rows)
        yield batch.slice(at, to - at)
        at = to
