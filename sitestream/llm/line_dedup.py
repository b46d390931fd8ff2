"""Remove lines that many documents repeat: menus, notices, footers.

Most lines of a corpus occur once, so the work is to find the few that do not
without moving the others. One pass over the texts sends 64-bit line hashes to
slices of two Bloom filters, one of hashes seen once and one of hashes seen
again. Both grow with the input, the second up to a size that can go to every
task. Another pass keeps only the lines that it suspects; those are counted
exactly by a 128-bit digest, and the document that keeps the line is chosen.
While few lines are repeated, they are sent to the texts; beyond that each
document gets its own list of lines to drop. A full filter lets more lines
through to the exact count and never loses a repeated one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, free_name, join_counted, read_documents, returns_memory, with_columns, written
from sitestream.llm.words import slices as text_slices

#: The filters are cut into slices by the top bits of a hash: so many at least, and one for so many bytes of text.
SLICES, SLICE_BYTES = 64, 400_000_000
#: Bits of each slice of the filter of lines seen once (it stays in its task) and seen again.
ONCE_BITS, AGAIN_BITS = 1 << 25, 1 << 21
#: The slices of lines seen again get smaller beyond so many bits in all (128 MB), since every task needs them.
MOST_AGAIN_BITS = 1 << 30
PROBES = 4
#: Up to so many repeated lines are sent to all tasks.
SENT_LINES = 200_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The digest by which lines are compared: white space at both ends and the case of A-Z do not count.

    None for lines of fewer than ``min_chars`` characters.
    """
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return blake2b(key, digest_size=16).digest()


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The places of each hash in a filter slice, one row a probe."""
    step = (hashes >> np.uint64(20)) | np.uint64(1)
    return np.stack([((hashes + step * np.uint64(i)) & np.uint64(bits - 1)).astype(np.int64) for i in range(PROBES)])


def _slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of each hash; ``slices`` is a power of two."""
    return (hashes >> np.uint64(65 - slices.bit_length())).astype(np.int64)


def slices_for(text_bytes: int) -> int:
    """How many slices a corpus of so many bytes needs."""
    return max(SLICES, 1 << (text_bytes // SLICE_BYTES).bit_length())


def _repeated_filter(texts: DataFrame, min_chars: int) -> np.ndarray:
    """The filter of line hashes that at least two documents have, one row of packed bits a slice."""
    slices = slices_for(texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0)
    again_bits = min(AGAIN_BITS, MOST_AGAIN_BITS // slices)

    @returns_memory
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = bytearray()
            for part in text_slices(batch, batch.schema.names[0]):
                for text in part.column(0).cast(pa.binary()).to_pylist():
                    if text:
                        for key in {line_key(line, min_chars) for line in text.split(b"\n")}:
                            found += key[:8] if key else b""
            values, counts = np.unique(np.frombuffer(bytes(found), dtype=np.uint64), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))  # twice says enough
            cuts = np.searchsorted(_slice_of(values, slices), np.arange(slices + 1))
            rows = [(s, values[a:b].tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({"slice": pa.array([s for s, _ in rows], pa.int32()), "data": pa.array([d for _, d in rows], pa.binary())})

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def full(number: int, again: np.ndarray) -> pa.RecordBatch:
            packed = zlib.compress(np.packbits(again).tobytes(), 1)
            return pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "data": pa.array([packed], pa.binary())})

        current, once, again = None, None, None
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != current:
                    if current is not None:
                        yield full(current, again)
                    current, once, again = number, np.zeros(ONCE_BITS, dtype=bool), np.zeros(again_bits, dtype=bool)
                values, counts = np.unique(np.frombuffer(data, dtype=np.uint64), return_counts=True)
                places = _probes(values, ONCE_BITS)
                seen = (counts > 1) | once[places].all(axis=0)
                once[places] = True
                again[_probes(values[seen], again_bits)] = True
        if current is not None:
            yield full(current, again)

    parts = texts.mapInArrow(hashes, "slice int, data binary").repartition("slice").sortWithinPartitions("slice")
    filters = np.zeros((slices, again_bits // 8), dtype=np.uint8)
    for row in parts.mapInArrow(fill, "slice int, data binary").collect():  # at most MOST_AGAIN_BITS / 8 bytes
        filters[row["slice"]] = np.frombuffer(zlib.decompress(row["data"]), dtype=np.uint8)
    return filters


def _suspected(filters: np.ndarray, keys: list[bytes]) -> list[bytes]:
    """The keys that the filter of repeated lines may hold."""
    if not keys:
        return keys
    hashes = np.frombuffer(b"".join(k[:8] for k in keys), dtype=np.uint64)
    places = _probes(hashes, filters.shape[1] * 8)
    bits = filters[_slice_of(hashes, len(filters)), places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1
    return [keys[i] for i in np.flatnonzero(bits.all(axis=0))]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop each line that at least ``min_docs`` documents have from all but the one with the largest id.

    Returns every row with its columns, ``text_col`` without the dropped
    lines, ``n_lines`` (before dropping) and ``n_dropped``. A null or empty
    text is one empty line; a null text becomes empty. Each row counts as a
    document; rows that share the largest id all keep the line. Rows without
    an id lose the line unless no row that has it has an id. Columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = docs.sparkSession
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    filters = spark.sparkContext.broadcast(_repeated_filter(ids.select("text"), min_chars))

    @returns_memory
    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, "text")):
            rows, found = [], []
            for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                if text:
                    keys = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                    kept = _suspected(filters.value, list(keys))
                    rows += [row] * len(kept)
                    found += kept
            yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], names=["id", "key"])

    lines = written(ids.mapInArrow(suspects, StructType([ids.schema["id"], *StructType.fromDDL("key binary")])))
    repeated = written(lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs))
    few = repeated.limit(SENT_LINES + 1).count() <= SENT_LINES
    if few:
        keepers = spark.sparkContext.broadcast({bytes(r.key): r.keeper for r in repeated.select("key", "keeper").collect()})
        joined, by = docs, id_col
    else:
        drops = join_counted(lines, repeated, "key", lines.count()).where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id").agg(F.collect_list("key").alias("keys"))
        owner, by = free_name(docs, "line_owner"), free_name(docs, "line_keys")
        joined = docs.join(drops.select(F.col("id").alias(owner), F.col("keys").alias(by)), F.col(id_col).eqNullSafe(F.col(owner)), "left").drop(owner)
    schema = extended(docs, "n_lines long, n_dropped long")

    def without_repeated(lines: list[bytes], own) -> list[bytes]:
        """The lines that stay. ``own`` is the document's id or, if many lines are repeated, its list of those to drop."""
        if few:
            return [line for line in lines if keepers.value.get(line_key(line, min_chars), own) == own]
        gone = set(own or ())
        return [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines

    @returns_memory
    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, text_col)):
            texts, before, dropped = [], [], []
            for text, own in zip(part.column(text_col).cast(pa.binary()).to_pylist(), part.column(by).to_pylist()):
                lines = (text or b"").split(b"\n")
                kept = without_repeated(lines, own)
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept))
            yield with_columns(
                part, schema, **{text_col: pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(before, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
            )

    return joined.mapInArrow(apply, StructType([StructField(f.name, f.dataType, True) for f in schema]))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated elsewhere, and the digest of what is left."""
    cleaned = drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
