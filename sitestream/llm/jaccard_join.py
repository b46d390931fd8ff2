"""Link documents whose sets of word shingles are nearly equal, and group what is linked.

Documents with equal sets are one class from the start, so copies cost nothing
further. Two classes can only link if each lacks few of the other's shingles.
So among a fixed share of a set's smallest hashes more than half must be in the
partner's, and a class most of whose sampled shingles occur nowhere else is
done. For the rest, the rarest shared shingles say where partners can meet.

Classes that meet are linked in two steps. First each is compared with the
most typical class at each of its meeting places, which joins large groups of
near copies by as many comparisons as they have members. Only where classes of
different groups still meet does the search for T occurrences run: inverted
lists of the classes there are merged for each query, except for the longest
ones, which are only probed for candidates that the short lists bring near the
threshold T (DivideSkip). Its counts are exact overlaps. Pairs that are in one
group already are passed over, so no link between groups is missed, while links
within a group are not all listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitestream.llm.components import components
from sitestream.llm.frames import free_name, join_counted, lists, read_documents, returns_memory, small_side, written
from sitestream.llm.words import WHITE_SPACE, hash_ngrams, hash_sequence, hash_words, slices

#: Classes that meet at one place are searched in blocks of about so many classes and shingles.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20
#: A family of classes of at most so many blocks is searched as a whole.
WHOLE_BLOCKS = 8


def _tolerated(n, percent: int):
    """How many of its ``n`` shingles a set may have that its partner lacks."""
    return n * (100 - percent) // 100 if isinstance(n, (int, np.integer)) else F.floor(n * (100 - percent) / 100)


def shingle_sets(docs: DataFrame, size: int, percent: int, keep: str) -> DataFrame:
    """The shingle set of each row's ``text``: its size ``n`` and its digest ``class``.

    ``keep`` adds ``shingles``: all of them, the smallest ``window`` that linked
    sets must share more than half of, or ``none``. Other columns stay.
    """
    others = [f for f in docs.schema if f.name != "text"]
    added = "n long, class binary" + ("" if keep == "none" else ", shingles array<long>")

    @returns_memory
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = hash_words(part.column("text"), WHITE_SPACE)
                hashes = hash_ngrams(words.hashes, size)
                counts, digests, kept = [], [], []
                for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
                    found = np.unique(hashes[a : b - size + 1]) if b - a >= size else np.array([hash_sequence(words.hashes[a:b])] if b > a else [], dtype=np.uint64)
                    counts.append(len(found))
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                    kept.append(found[: 2 * _tolerated(len(found), percent) + 1] if keep == "window" else found)
                columns = [part.column(f.name) for f in others] + [pa.array(counts, pa.int64()), pa.array(digests, pa.binary())]
                if keep != "none":
                    columns.append(lists(pa.array(np.concatenate(kept).view(np.int64)), np.array([len(k) for k in kept])))
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in others), "n", "class", "shingles"][: len(columns)])

    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), added])
    return docs.mapInArrow(run, ddl)


def _seekers(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a partner, with the shingles at which they would meet it (``places``)."""
    sampled = classes.select("id", F.explode("shingles").alias("shingle"))
    shared = written(sampled.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    total = classes.agg(F.sum(F.size("shingles"))).first()[0] or 0
    met = join_counted(sampled, shared, "shingle", total).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("met"))
    least = _tolerated(F.ceil(F.col("n") * percent / 100), percent) + 1  # any partner shares so many of the sampled ones
    places = F.slice(F.col("met.shingle"), 1, F.greatest(F.size("met") - F.col("least") + 1, F.lit(0)).cast("int"))
    typical = F.aggregate("met", F.lit(0.0), lambda s, x: s + F.ln(x["n"].cast("double"))) / F.size("shingles")
    return (
        classes.withColumn("least", least).join(met, "id").where(F.size("met") >= F.col("least"))
        .select("class", "id", typical.alias("typical"), places.alias("places"))
    )


def _alike(a: Column, b: Column, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both * 100 >= percent * (F.size(a) + F.size(b) - both)


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """A row for each class and place, by band of size: linked sets are of like size, so their bands are equal or next to each other."""
    size = F.size("shingles")
    band = F.floor(F.ln(size.cast("double")) / math.log(100 / percent) + 1e-9)
    at = members.select("id", "typical", size.alias("size"), F.explode("places").alias("place"), band.alias("band"))
    return at.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).withColumn("place", F.xxhash64("place", "band")).drop("band")


def _links_to_typical(members: DataFrame, percent: int) -> DataFrame:
    """Links of each class to the most typical class at each of its places."""
    at = _meetings(members, percent)
    leaders = written(at.groupBy("place").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("typical", "id"))["id"].alias("leader")).where("n > 1"))
    total = 2 * (members.agg(F.sum(F.size("places"))).first()[0] or 0)
    pairs = written(join_counted(at.select("place", "id"), leaders, "place", total).where("id != leader").select("id", "leader").distinct())
    followed = written(pairs.groupBy(F.col("leader").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(members.select("id", F.col("shingles").alias("theirs")), "id").withColumnRenamed("id", "leader"))
    own = pairs.join(members.select("id", "shingles"), "id")
    return join_counted(own, followed, "leader", pairs.count()).where(_alike(F.col("shingles"), F.col("theirs"), percent)).select(F.col("id").alias("a"), F.col("leader").alias("b"))


def search(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups, enough of them to join every two groups that any pair links.

    Each set outside the largest group is a query to the inverted lists of all.
    """
    sizes = np.array([len(s) for s in sets])
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((row, flat))
    flat, row = flat[order], row[order]
    begin = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    keys, length = flat[begin], np.diff(np.append(begin, len(flat)))
    entry = np.repeat(np.arange(len(keys)), length) * len(sets) + row  # ascending: list, then row
    values, members = np.unique(groups, return_counts=True)
    groups, found = groups.copy(), []
    for query in np.flatnonzero(groups != values[members.argmax()]):
        need = -(-percent * sizes[query] // 100)  # T: no partner shares less
        of = np.searchsorted(keys, sets[query])
        of = of[np.argsort(length[of], kind="stable")]
        skipped = min(need - 1, int(need / (0.01 * np.log2(length[of[-1]] + 1) + 1)))
        short, long = of[: len(of) - skipped], of[len(of) - skipped :]
        spread = np.repeat(begin[short] - np.cumsum(length[short]) + length[short], length[short]) + np.arange(length[short].sum())
        counts = np.bincount(row[spread], minlength=len(sets))
        near = np.flatnonzero((counts >= need - skipped) & (groups != groups[query]) & (100 * sizes >= percent * sizes[query]) & (percent * sizes <= 100 * sizes[query]))
        if not len(near):
            continue
        probes = long[:, None] * len(sets) + near[None, :]
        at = np.minimum(np.searchsorted(entry, probes), len(entry) - 1)
        both = counts[near] + (entry[at] == probes).sum(axis=0)
        for other in near[100 * both >= percent * (sizes[near] + sizes[query] - both)]:
            if groups[other] != groups[query]:
                found.append((int(ids[query]), int(ids[other])))
                groups[groups == groups[other]] = groups[query]
    return found


def _blocks(rows: str, shingles: str) -> Column:
    return F.ceil(F.greatest(F.col(rows) / BLOCK_ROWS, F.col(shingles) / BLOCK_SHINGLES))


def _links_between_groups(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links that the first step left out, found where classes of different groups meet.

    Classes that meet, directly or through others, are a family. A family that
    fits into a few blocks is searched as a whole, so each set moves once; in
    a larger one each meeting place is searched by itself.
    """
    at = written(_meetings(members, percent).join(small_side(groups), "id", "left").withColumn("component", F.coalesce("component", "id")))
    # Neighbouring shingles of one passage meet the same classes; one place stands for all that do.
    mixed = written(
        at.groupBy("place").agg(
            F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("id")).alias("who")
        )
        .where("low != high").groupBy("n", "size", "who", "low").agg(F.min("place").alias("place"))
    )
    meeting = written(join_counted(at.select("id", "component", "place"), mixed, "place", mixed.agg(F.sum("n")).first()[0] or 0))
    families = components(meeting.where("component != low").select(F.col("component").alias("a"), F.col("low").alias("b")).distinct())
    families = families.select(F.col("id").alias("component"), F.col("component").alias("family"))
    own = meeting.select("id", "component").distinct().join(small_side(families), "component").join(members.select("id", F.size("shingles").alias("size")), "id")
    own = written(own)
    sizes = own.groupBy("family").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")).select("family", _blocks("rows", "size").alias("blocks"))
    own = own.join(small_side(written(sizes)), "family")
    whole = own.where(F.col("blocks") <= WHOLE_BLOCKS).select("id", "component", F.col("family").alias("unit"), "blocks")
    apart = meeting.join(own.where(F.col("blocks") > WHOLE_BLOCKS).select("id"), "id", "left_semi")
    tasks = whole.unionByName(apart.select("id", "component", F.col("place").alias("unit"), _blocks("n", "size").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    tasks = tasks.withColumn("block", block).withColumn("other", other).select("id", "component", "unit", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def run(table: pa.Table) -> pa.Table:
        links = search(table.column("id").to_numpy(), table.column("component").to_numpy(), table.column("shingles").to_pandas().tolist(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return tasks.join(members.select("id", "shingles"), "id").groupBy("unit", "low", "high").applyInArrow(run, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by links: sets of word shingles with a Jaccard similarity of at least ``percent`` / 100.

    Returns every row's ``id_col`` with ``n_shingles`` and ``component_id``,
    the smallest id that links lead to, its own included. Words end at white
    space and the case of A-Z does not count. A text of fewer words than a
    shingle is one shingle. Texts without words have none and link with
    nothing; so do rows without an id, whose component is null unless they
    equal a text with an id. Ids are integers; rows that share an id count as
    one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = shingle_sets(texts.where(F.col("id").isNotNull()), shingle_words, percent, "window").where("n > 0")
    classes = written(sets.groupBy("class").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("shingles").alias("shingles")))
    seekers = written(_seekers(classes, percent))
    wanted = small_side(seekers.select("id", F.col("class").alias("wanted")))
    full = shingle_sets(texts.join(wanted, "id"), shingle_words, percent, "all").where(F.col("class") == F.col("wanted"))
    members = written(full.select("id", "class", "shingles").join(seekers, ["id", "class"]).drop("class"))
    links = written(_links_to_typical(members, percent))
    groups = components(links)
    further = written(_links_between_groups(members, groups, percent))
    if not further.isEmpty():
        groups = components(links.unionByName(further))
    found = classes.select("class", "copies", "id").join(groups, "id", "left").where("copies > 1 or component is not null")
    found = written(found.select("class", F.col("copies").alias("n"), F.coalesce("component", "id").alias("component")))
    rows = shingle_sets(texts, shingle_words, percent, "none")
    joined = rows.join(small_side(found.drop("n")), "class", "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id") -> DataFrame:
    """Documents without the near copies of one with a smaller id."""
    copies = near_copies(docs, shingle_words, percent, id_col).where(F.col(id_col) != F.col("component_id"))
    gone = free_name(docs, "gone")
    copies = written(copies.select(F.col(id_col).alias(gone)).distinct())
    return docs.join(small_side(copies), F.col(id_col) == F.col(gone), "left_anti")


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set of four-word shingles, and the group of texts at least 85 % alike."""
    return near_copies(read_documents(spark, folder), shingle_words=4, percent=85)
