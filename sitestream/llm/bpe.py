"""Byte-pair encoding and decoding with the vocabulary of a trained tokenizer.

A text is cut into pieces by the tokenizer's pattern, and each piece is encoded
exactly as its merge rules would do it, but without replaying the merges. Two
neighbouring tokens can stand in a merged result only if merging their joint
bytes would have kept the border between them; this holds for a whole sequence
if it holds for each pair. So the encoder walks through the piece, takes the
longest token that an Aho-Corasick automaton finds at each place, checks it
against the token before, falls back to shorter ones, and steps back where none
fits. Each place is given up at most once, so the time is linear in the piece.

Decoding looks up the bytes of all tokens in one buffer by a table of offsets.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, lists, read_documents, returns_memory, with_columns
from sitestream.llm.words import slices

#: The pattern of byte-level tokenizers: contractions, then words, numbers and other signs with a space before, then white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A worker remembers the tokens of so many pieces before it starts anew.
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens of a byte-level BPE file, by rank: 256 bytes first, then merges in their order."""

    def __init__(self, text: str):
        held = json.loads(text)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        ids, merges = held["model"]["vocab"], [m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"]]
        tokens = [bytes([b]) for b in range(256)]
        rank = {t: i for i, t in enumerate(tokens)}
        self.halves: list[tuple[int, int]] = [(i, i) for i in range(256)]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = rank[to_bytes(left)], rank[to_bytes(right)]
            token = tokens[pair[0]] + tokens[pair[1]]
            self.merged[pair] = rank.setdefault(token, len(tokens))
            if rank[token] == len(tokens):
                tokens.append(token)
                self.halves.append(pair)
        self.tokens = tokens
        known = {to_bytes(t): i for t, i in ids.items() if all(c in letters for c in t)}
        self.packed = [known[t].to_bytes(4, "little") for t in tokens]
        self.shorter = [next((rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in rank), -1) for t in tokens]
        self.special = {t["content"]: t["id"] for t in held.get("added_tokens", [])}
        self.automaton = ahocorasick.Automaton()
        for i, t in enumerate(tokens):
            self.automaton.add_word(t.decode("latin-1"), i)
        self.automaton.make_automaton()
        by_id = {i: t.encode() for t, i in self.special.items()} | {known[t]: t for t in tokens}
        lengths = np.zeros(max(by_id) + 2, dtype=np.int64)
        for i, t in by_id.items():
            lengths[i + 1] = len(t)
        self.offsets = np.cumsum(lengths)
        self.bytes = np.frombuffer(b"".join(by_id[i] for i in sorted(by_id)), dtype=np.uint8)
        self.fits = lru_cache(maxsize=1 << 19)(self._fits)

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens keeps the border between them.

        Going back through the merges that made them, the latest first, no two
        parts that touch at the border may have a rule that comes before the
        merge that took one of them away from the border.
        """
        bound = len(self.tokens)
        while True:
            if self.merged.get((left, right), bound) < bound:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                bound, left = left, self.halves[left][1]
            else:  # of two equal merges, the left one comes first
                bound, right = right + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece as little-endian 32-bit numbers."""
        data = piece.encode("utf-8", "replace").decode("latin-1")
        longest = [0] * len(data)
        for end, token in self.automaton.iter(data):
            longest[end + 1 - len(self.tokens[token])] = token
        out: list[int] = []
        dead = bytearray(len(data) + 1)
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0:
                end = at + len(self.tokens[token])
                if not dead[end] and (not out or self.fits(out[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
            else:  # nothing leads on from here: take the token before back, and try a shorter one in its place
                dead[at] = 1
                last = out.pop()
                at -= len(self.tokens[last])
                token = self.shorter[last]
        return b"".join([self.packed[t] for t in out])


class Encoder(dict):
    """Pieces that were met already, with their ids."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES).findall
        special = vocabulary.special
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")").split if special else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self.vocabulary.encode_piece(piece)
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self.split:
            parts = self.split(text)
            if len(parts) > 1:
                return b"".join(self.vocabulary.special[p].to_bytes(4, "little") if i % 2 else self.encode_plain(p) for i, p in enumerate(parts))
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(Vocabulary(vocabulary))


def read_vocabulary(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text; a null or empty text has none.

    The strings of special tokens inside a text become those tokens. The file
    is read where the job starts and travels to the tasks, which need no copy.
    """
    schema = extended(docs, f"`{ids_col}` array<int>")
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @returns_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part in slices(batch, text_col):
                packed = [encoder.encode(t) if t else b"" for t in part.column(text_col).to_pylist()]
                ids = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
                yield with_columns(part, schema, **{ids_col: lists(ids, np.array([len(p) // 4 for p in packed]))})

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each list of token ids stands for, special tokens included; null or no ids give an empty text.

    Ids that the vocabulary lacks stand for nothing, and bytes that are not UTF-8 become U+FFFD.
    """
    schema = extended(docs, f"`{text_col}` string")
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @returns_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _encoder(shared.value).vocabulary
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = part.column(ids_col)
                ids = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                ids = np.where((ids < 0) | (ids >= len(held.offsets) - 1), len(held.offsets) - 1, ids)
                offsets = np.append(held.offsets, held.offsets[-1])
                lengths = offsets[ids + 1] - offsets[ids]
                ends = np.concatenate([[0], np.cumsum(lengths)])
                data = held.bytes[np.arange(ends[-1]) + np.repeat(offsets[ids] - ends[:-1], lengths)].tobytes()
                counts = rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                cuts = ends[np.concatenate([[0], np.cumsum(counts)])]
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
                yield with_columns(part, schema, **{text_col: pa.array(texts, pa.string())})

    return docs.mapInArrow(run, schema)


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    encoded = encode(read_documents(spark, folder).select("doc_id", "text"), vocabulary).drop("text")
    return decode(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
