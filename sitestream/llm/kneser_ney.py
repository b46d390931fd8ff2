"""Score texts with an interpolated modified Kneser-Ney model of word sequences.

All counts are made in Spark over all training texts. Words become 64-bit
hashes and are numbered in the order of their hashes. A longer sequence is one
number as well: that of the sequence without its last word, and that of the
last word; in their order these are numbered again. Tasks send sorted arrays of
distinct sequences, with their counts, to shards by ranges; a shard merges what
it gets into sorted arrays in files of the shared checkpoint folder. Workers
that score texts memory-map these files and look up the distinct sequences of
many texts at once, so the model takes disk, not memory, however large it grows.

A text is its words and one end mark, which also stands before the first word.
Sequences that begin there keep their counts; other sequences shorter than the
model's order count the different words that they follow.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sitestream.llm.frames import extended, read_documents, remainder, with_columns, written
from sitestream.llm.shared_arrays import load, save
from sitestream.llm.words import WHITE_SPACE, hash_words, slices
from sitestream.plans.workspace import fresh_folder

#: Text that one shard is made for; the number of shards is a power of two.
SHARD_BYTES = 32 << 20
#: A task merges its counts whenever it holds so many words.
MERGED_WORDS = 4 << 20
END = np.uint64(1)
#: Words of the longest sequences that are counted.
ORDER = 3
HALF, LOWER = np.uint64(32), np.uint64(0xFFFFFFFF)
PARTS = "shard int, data binary, name string, n long, total long, few array<long>"


class Level(NamedTuple):
    """Sequences of one length, by keys of their context's number and their last word's."""

    contexts: np.ndarray  # number of the first context of each shard, and of all
    first: np.ndarray  # number of the first sequence of each shard, and of all
    keys: list[str]
    counts: list[str]
    rest: list[str]  # for each context: how often a word follows, and how many words do so once, twice and more often
    discounts: np.ndarray


class Model(NamedTuple):
    """File names and totals of a trained model."""

    folder: str
    shards: int
    words: list[str]  # sorted hashes, one file a shard
    counts: list[str]  # of each word in training
    first: np.ndarray  # number of the first word of each shard, and of all words
    tokens: int
    levels: list[Level]  # from pairs of words on
    alone: list[str]  # for each word: how many different words it follows
    alone_discounts: np.ndarray
    kinds: int  # distinct pairs
    spread: float  # the share of probability that words by themselves leave to be spread evenly

    @property
    def word_bits(self) -> np.uint64:
        """The lower bits of a sequence's key, which hold its last word; the others have the number of its context."""
        return np.uint64(max(1, int(self.first[-1]).bit_length()))

    def keys(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return contexts.astype(np.uint64) << self.word_bits | words.astype(np.uint64)

    def contexts_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self.word_bits).astype(np.int64)

    def last_words_of(self, keys: np.ndarray) -> np.ndarray:
        return keys & ((np.uint64(1) << self.word_bits) - np.uint64(1))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end mark after each; where each text begins."""
    words = hash_words(texts, WHITE_SPACE)
    return np.insert(np.maximum(words.hashes, 2), words.first[1:], END), words.first + np.arange(len(words.first))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys and their counts: gaps of the upper halves, lower halves and counts, bytes of the same weight together."""
    values = np.stack([np.diff(keys >> HALF, prepend=np.uint64(0)), keys & LOWER, counts.astype(np.uint64)]).astype("<u4")
    planes = values.view(np.uint8).reshape(3, len(keys), 4).transpose(0, 2, 1)
    return len(keys).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 12 * n, "zstd", asbytes=True), dtype=np.uint8).reshape(3, 4, n)
    gaps, lower, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4").reshape(3, n)
    return np.cumsum(gaps, dtype=np.uint64) << HALF | lower, counts.astype(np.int64)


def _part(shard: int, data: bytes = b"", name: str | None = None, n: int = 0, total: int = 0, few: tuple = ()) -> dict:
    return {"shard": shard, "data": data, "name": name, "n": n, "total": total, "few": list(few)}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(_part(0), kinds))))


def _sent(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted keys cut at the bounds of the shards."""
    cuts = np.searchsorted(keys, bounds)
    for shard, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(keys)))):
        if b > a:
            yield _batch([_part(shard, _packed(keys[a:b], counts[a:b]))])


def _received(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for shard, data in zip(batch.column("shard").to_pylist(), batch.column("data").to_pylist()):
        yield shard, *(_unpacked(data) if data else (np.zeros(0, np.uint64), np.zeros(0, np.int64)))


def _counted(texts: DataFrame, keys_of, bounds: np.ndarray) -> DataFrame:
    """Count the keys that ``keys_of`` makes of slices of texts, and send them to their shards."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                keys, counts = np.unique(keys_of(part.column("text")), return_counts=True)
                held.append((keys, counts))
                size += len(keys)
                if size >= MERGED_WORDS:
                    yield from _sent(*_merged(held), bounds)
                    held, size = [], 0
        if held:
            yield from _sent(*_merged(held), bounds)

    return texts.mapInArrow(count, PARTS)


def _by_shard(parts: DataFrame, finish) -> DataFrame:
    """Merge the parts of each shard, one shard after the other, and give the sorted keys and counts to ``finish``."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for shard, keys, counts in _received(batch):
                if shard != current and held:
                    yield from finish(current, *_merged(held))
                    held = []
                current = shard
                held.append((keys, counts))
        if held:
            yield from finish(current, *_merged(held))

    return parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(merge, PARTS)


def _few(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _discounts(few: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and of 3 or more."""
    n1, n2, n3, n4 = (float(n) for n in few)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


def _numbers(model: Model, hashes: np.ndarray) -> np.ndarray:
    """The numbers of sorted distinct word hashes; -1 for unknown words."""
    out = np.full(len(hashes), -1, dtype=np.int64)
    cuts = np.searchsorted(hashes, _hash_bounds(model.shards))
    for shard, (a, b) in enumerate(zip(cuts, np.append(cuts[1:], len(hashes)))):
        if b > a and model.words[shard]:
            known = load(model.folder, model.words[shard])
            at = np.minimum(np.searchsorted(known, hashes[a:b]), len(known) - 1)
            out[a:b] = np.where(known[at] == hashes[a:b], at + model.first[shard], -1)
    return out


def _taken(model: Model, names: list[str], numbers: np.ndarray) -> np.ndarray:
    """Values of ascending word numbers from arrays that have one for each word; 0 for unknown words."""
    out = np.zeros(len(numbers), dtype=np.float64)
    cuts = np.searchsorted(numbers, model.first)
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a and names[shard]:
            out[a:b] = load(model.folder, names[shard])[numbers[a:b] - model.first[shard]]
    return out


def _hash_bounds(shards: int) -> np.ndarray:
    return np.arange(shards, dtype=np.uint64) * np.uint64(2**64 // shards if shards > 1 else 0)


def _save_counts(folder: str, counts: np.ndarray) -> str:
    """Save counts in a byte each; those that do not fit follow with their places."""
    large = np.flatnonzero(counts > 254)
    return ":".join(save(folder, a) for a in (np.minimum(counts, 255).astype(np.uint8), large.astype(np.uint64), counts[large].astype(np.uint64)))


def _load_counts(folder: str, name: str, at: np.ndarray) -> np.ndarray:
    small, places, large = (load(folder, n) for n in name.split(":"))
    out = small[at].astype(np.float64)
    over = out == 255
    out[over] = large[np.searchsorted(places, at[over].astype(np.uint64))]
    return out


def _found(model: Model, level: Level, keys: np.ndarray) -> np.ndarray:
    """The numbers of sorted distinct sequences; -1 for unknown ones."""
    out = np.full(len(keys), -1, dtype=np.int64)
    cuts = np.searchsorted(model.contexts_of(keys), level.contexts)
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a and level.keys[shard]:
            known = load(model.folder, level.keys[shard])
            at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
            out[a:b] = np.where(known[at] == keys[a:b], at + level.first[shard], -1)
    return out


def _placed(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Where each text begins, the number of each word, and by length those of its contexts (one more) and sequences."""
    tokens, begin = _tokens(texts)
    distinct, which = np.unique(np.append(tokens, END), return_inverse=True)
    numbers = _numbers(model, distinct)[which]
    words, before = numbers[:-1], np.roll(numbers[:-1], 1)
    before[begin[:-1]] = numbers[-1]
    contexts, sequences = [before], []
    for level in model.levels:
        both = (contexts[-1] >= 0) & (words >= 0)
        keys, where = np.unique(model.keys(contexts[-1][both], words[both]), return_inverse=True)
        at = np.full(len(words), -1, dtype=np.int64)
        at[both] = _found(model, level, keys)[where]
        sequences.append(at)
        before = np.roll(at, 1)
        before[begin[:-1]] = -1
        contexts.append(before)
    return begin, words, contexts, sequences


def _next_keys(model: Model, texts: pa.Array) -> np.ndarray:
    """The sequences of training texts that are one word longer than the model's."""
    _, words, contexts, _ = _placed(model, texts)
    full = contexts[-1] >= 0
    return model.keys(contexts[-1][full], words[full])


def _tails(model: Model, depth: int, numbers: np.ndarray) -> np.ndarray:
    """For ascending numbers of sequences of a level: the number of each without its first word."""
    level, keys = model.levels[depth], np.zeros(len(numbers), dtype=np.uint64)
    cuts = np.searchsorted(numbers, level.first)
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            keys[a:b] = load(model.folder, level.keys[shard])[numbers[a:b] - level.first[shard]]
    if not depth:
        return model.last_words_of(keys)
    distinct, where = np.unique(model.keys(_tails(model, depth - 1, model.contexts_of(keys)), model.last_words_of(keys)), return_inverse=True)
    return _found(model, model.levels[depth - 1], distinct)[where].astype(np.uint64)


def _summed(model: Model, contexts: np.ndarray, shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Save the final counts of a shard's sequences, and their sums by context."""
    folder, left, n = model.folder, model.contexts_of(keys) - contexts[shard], int(contexts[shard + 1] - contexts[shard])
    sums = np.concatenate([np.bincount(left, weights=w, minlength=n) for w in (counts, counts == 1, counts == 2, counts > 2)])
    return _part(shard, name=f"{_save_counts(folder, counts)} {_save_counts(folder, sums)}", n=len(keys), few=tuple(_few(counts).tolist()))


def _with_counts(level: Level, rows: list) -> Level:
    names = {r["shard"]: r["name"].split()[-2:] for r in rows}
    counts, rest = zip(*(names.get(s, ["", ""]) for s in range(len(level.keys))))
    return level._replace(counts=list(counts), rest=list(rest), discounts=_discounts(sum((np.array(r["few"]) for r in rows if r["few"]), np.zeros(4))))


def _add_level(model: Model, texts: DataFrame, last: bool) -> Model:
    """Count sequences that are one word longer, and with them how many words the shorter ones follow."""
    spark, folder, shards, depth = texts.sparkSession, model.folder, model.shards, len(model.levels)
    below = model.levels[-1] if depth else None
    total = int((below or model).first[-1])
    if total.bit_length() + int(model.word_bits) > 64:
        raise ValueError(f"{total} sequences of {depth + 1} words are too many to be numbered; train with a lower order")
    contexts = np.arange(shards + 1) * total // shards if depth else model.first
    bounds = model.keys(below.contexts[:-1], np.zeros(shards)) if depth else model.first[:-1].astype(np.uint64)
    shared = spark.sparkContext.broadcast(model)

    def save_keys(shard: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        part = _summed(shared.value, contexts, shard, keys, counts) if last else _part(shard, name=f"{_save_counts(folder, counts)} -", n=len(keys))
        yield _batch([part | {"name": f"{save(folder, keys)} {part['name']}"}])
        held, tails = shared.value, shared.value.last_words_of(keys)
        if depth:
            tails = held.keys(_tails(held, depth - 1, held.contexts_of(keys)), tails)
        tails, lefts = np.unique(tails, return_counts=True)
        if depth:  # what occurs once follows one word, so its count is right already
            known = held.levels[-1]
            often = _counts_of(held, known.first, known.counts, _found(held, known, tails))[0] > 1
            tails, lefts = tails[often], lefts[often]
        yield from _sent(tails, lefts, bounds)

    out = written(_by_shard(_counted(texts, lambda t: _next_keys(shared.value, t), model.keys(contexts[:-1], np.zeros(shards))), save_keys))
    rows = out.where("name is not null").select("shard", "name", "n", "few").collect()
    found = {r["shard"]: r for r in rows}
    keys = [found[s]["name"].split()[0] if s in found else "" for s in range(shards)]
    first = np.cumsum([0, *(found[s]["n"] if s in found else 0 for s in range(shards))])
    level = _with_counts(Level(contexts, first, keys, [], [], np.zeros(4)), rows)

    def save_lefts(shard: int, tails: np.ndarray, lefts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if depth:
            if below.keys[shard]:
                known = load(folder, below.keys[shard])
                counts = _load_counts(folder, below.counts[shard], np.arange(len(known))).astype(np.int64)
                counts[np.searchsorted(known, tails)] = lefts
                yield _batch([_summed(shared.value, below.contexts, shard, known, counts)])
        else:
            dense = np.zeros(int(model.first[shard + 1] - model.first[shard]), dtype=np.uint32)
            dense[tails.astype(np.int64) - model.first[shard]] = lefts
            yield _batch([_part(shard, name=save(folder, dense), few=tuple(_few(lefts).tolist()))])

    # Shards whose sequences all begin a text get no counts from longer ones, but have sums to save.
    every = spark.createDataFrame([tuple(_part(s).values()) for s in range(shards)], PARTS) if depth else out.limit(0)
    rows = _by_shard(out.where("name is null").union(every), save_lefts).collect()
    if depth:
        return model._replace(levels=[*model.levels[:-1], _with_counts(below, rows), level])
    alone, few, kinds = {r["shard"]: r["name"] for r in rows}, sum(np.array(r["few"]) for r in rows), int(first[-1])
    off = _discounts(few)
    return model._replace(
        levels=[level], alone=[alone.get(s, "") for s in range(shards)], alone_discounts=off, kinds=kinds,
        spread=float(off[1] * few[0] + off[2] * few[1] + off[3] * (total - few[0] - few[1])) / kinds,
    )


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """Count sequences of up to ``order`` words, two at least, of the column ``text`` over all rows. A null text is an empty one."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << max(0, int(size // SHARD_BYTES)).bit_length()
    folder = fresh_folder(spark, "word_pairs")

    def save_words(shard: int, hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield _batch([_part(shard, name=f"{save(folder, hashes)} {save(folder, counts)}", n=len(hashes), total=int(counts.sum()))])

    found = {r["shard"]: r for r in _by_shard(_counted(texts, lambda t: _tokens(t)[0], _hash_bounds(shards)), save_words).collect()}
    names = [found[s]["name"].split() if s in found else ["", ""] for s in range(shards)]
    first = np.cumsum([0, *(found[s]["n"] if s in found else 0 for s in range(shards))])
    model = Model(folder, shards, [n[0] for n in names], [n[1] for n in names], first, sum(r["total"] for r in found.values()), [], [""] * shards, _discounts(np.zeros(4)), 0, 1.0)
    for length in range(2, order + 1) if found else ():
        model = _add_level(model, texts, length == order)
    return model


def _each(numbers: np.ndarray, values_of) -> np.ndarray:
    """What ``values_of`` gives for ascending distinct numbers, for each number; 0 for unknown ones."""
    known = numbers >= 0
    distinct, where = np.unique(numbers[known], return_inverse=True)
    values = values_of(distinct)
    out = np.zeros((*values.shape[:-1], len(numbers)))
    out[..., known] = values[..., where]
    return out


def _counts_of(model: Model, first: np.ndarray, names: list[str], numbers: np.ndarray, rows: int = 1) -> np.ndarray:
    """Counts of ascending numbers from files that have ``rows`` of them for each number."""
    out = np.zeros((rows, len(numbers)))
    cuts = np.searchsorted(numbers, first)
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a and names[shard]:
            out[:, a:b] = _load_counts(model.folder, names[shard], np.arange(rows)[:, None] * (first[shard + 1] - first[shard]) + numbers[a:b] - first[shard])
    return out


def _scored(model: Model, texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For each text: tokens, known tokens, and log10 probability with add-one words and with the model."""
    begin, words, contexts, sequences = _placed(model, texts)
    counts, lefts = (_each(words, lambda n: _taken(model, names, n)) for names in (model.counts, model.alone))
    size = float(model.first[-1] + 1)
    base = np.log10((counts + 1) / (model.tokens + size))
    chance = np.maximum(lefts - model.alone_discounts[np.minimum(lefts, 3).astype(np.int64)], 0) / max(model.kinds, 1) + model.spread / size
    for level, context, sequence in zip(model.levels, contexts, sequences):
        times = _each(sequence, lambda n: _counts_of(model, level.first, level.counts, n))[0]
        total, *few = _each(context, lambda n: _counts_of(model, level.contexts, level.rest, n, 4))
        rest = np.where(total > 0, level.discounts[1:] @ np.stack(few) / np.maximum(total, 1), 1.0)
        chance = np.maximum(times - level.discounts[np.minimum(times, 3).astype(np.int64)], 0) / np.maximum(total, 1) + rest * chance
    add = lambda values: np.add.reduceat(values, begin[:-1])
    return np.diff(begin), add((counts > 0).astype(np.int64)), add(base), add(np.log10(chance))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add the log10 probability of each whole text.

    ``n_tokens`` counts words and the end mark, ``n_known`` those met in
    training. ``base_score`` uses words alone with add-one smoothing,
    ``score`` the model; ``perplexity`` is that of the model. A null text is
    an empty one. A model of no texts gives every word the same probability.
    Columns of these names are replaced.
    """
    schema = extended(docs, "n_tokens long, n_known long, base_score double, score double, perplexity double")
    schema = StructType([StructField(f.name, f.dataType, True) for f in schema])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                tokens, known, base, total = _scored(shared.value, part.column(text_col))
                yield with_columns(
                    part, schema, n_tokens=pa.array(tokens, pa.int64()), n_known=pa.array(known, pa.int64()), base_score=pa.array(base), score=pa.array(total),
                    perplexity=pa.array(10 ** (-total / tokens)),
                )

    return docs.mapInArrow(run, schema)


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability. A seventh of the documents, ``held_out``, taught the model nothing."""
    docs = read_documents(spark, folder).select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "text")
    model = train(docs.where("not held_out").select("text"))
    return score(docs, model).select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
