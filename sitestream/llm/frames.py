"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.plans.workspace import fresh_folder, table_path

#: The columns of the table ``documents``.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: A join side of at most so many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 500_000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def written(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it as a table in the session's shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did
    it, and take only the columns they need.
    """
    path = fresh_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``limit`` rows; else the join shuffles."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def remainder(id_col: str, divisor: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``divisor``: a stable fold of the corpus. Null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def extended(df: DataFrame, added: str) -> StructType:
    """The table's schema with the columns of a DDL text added; columns of the same name give way."""
    more = StructType.fromDDL(added)
    new = {f.name.lower() for f in more}
    return StructType([*(f for f in df.schema if f.name.lower() not in new), *more])


def with_columns(batch: pa.RecordBatch, schema: StructType, **columns: pa.Array) -> pa.RecordBatch:
    """A batch in the order of ``schema``: the given columns, and the batch's own for the rest."""
    names = [f.name for f in schema]
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else batch.column(n) for n in names], names=names)


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column from its flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)


def return_memory() -> None:
    """Give freed memory back to the system, where the C library offers that."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returns_memory(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a function for ``mapInArrow`` give back what it has freed, after each batch and at the end of its task.

    Spark keeps Python workers for later tasks, and the C library keeps the
    memory of freed arrays and texts. So each worker would go on holding about
    the most that any of its tasks has used.
    """

    def one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            return_memory()

    @wraps(run)
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(one_by_one(batches))
        return_memory()

    return task


def sum_arrays(df: DataFrame, keys: list[str], partitions: int | None = None, kind: type = np.int64) -> DataFrame:
    """Add up the arrays of ``kind`` in the binary column ``counts`` by key, one running sum a key and task."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *key, counts in zip(*(batch.column(k).to_pylist() for k in [*keys, "counts"])):
                found = np.frombuffer(counts, dtype=kind)
                held = sums.get(tuple(key))
                sums[tuple(key)] = found.copy() if held is None else np.add(held, found, out=held)
        for key, counts in sums.items():
            yield pa.RecordBatch.from_pylist([dict(zip(keys, key)) | {"counts": counts.tobytes()}], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    df = df.select(*keys, "counts")
    arrow = to_arrow_schema(df.schema)
    dealt = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return dealt.mapInArrow(add, df.schema)


def join_counted(rows: DataFrame, table: DataFrame, key: str, total: int, share: int = 2048) -> DataFrame:
    """Inner join to a written table with one row for each key and ``n``, the key's number of ``rows``.

    A key with more than one in ``share`` of the ``total`` rows would fill a
    task. There are at most ``share`` such keys, so they are broadcast and
    their rows stay where they are; the others are shuffled.
    """
    hot = F.broadcast(table.where(F.col("n") * share > total))
    cold = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col("n") * share <= total), key)
    return rows.join(hot, key).unionByName(cold)
