"""Ingest and upkeep in turn on one table: nothing is lost, doubled or hidden from readers."""

from __future__ import annotations

import collections
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.operators.ingest import land_topic
from sitestream.operators.maintenance import file_layout
from sitestream.plans.committed import CommittedTable
from sitestream.plans.upkeep import backfill_range, compact_dates, merge_equal_rows
from sitestream.schema import LANDED_SCHEMA
from sitestream.sources.topic import read_topic, stream_topic
from sitestream.streaming.pipeline import await_queries, commit_stream


@pytest.fixture
def table(spark):
    root = tempfile.mkdtemp(prefix="sitestream-committed-")
    return CommittedTable(spark, f"{root}/rows", os.path.basename(root).replace("-", "_"), "committed")


def landed(spark, rows):
    """Landed rows from (user, day of March) pairs."""
    at = spark.createDataFrame(rows, "user_id string, day int").select("user_id", F.make_timestamp(F.lit(2026), F.lit(3), "day", F.lit(9), F.lit(0), F.lit(0)).alias("timestamp"))
    return at.select(*[F.date_format("timestamp", "yyyy-MM-dd").alias("date") if f.name == "date" else F.col(f.name) if f.name in at.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA])


def seen(table):
    return sorted((r.user_id, int(r.date[-2:])) for r in table.read().collect())


def files(table):
    """Data files that readers use for each date; the view itself does not tell."""
    return {r.date: r.files for r in file_layout(table.read_parts()).collect()}


def test_ingest_merge_compaction_backfill_and_ingest_again(spark, sf001, table):
    source = os.path.join(os.path.dirname(table.path), "topic")
    segments = [read_topic(spark, os.path.join(sf001, f"topic_seg_{i}.parquet")) for i in range(3)]

    def ingest(number):
        segments[number].write.mode("append").parquet(source)
        await_queries([commit_stream(stream_topic(spark, source), table, f"{source}-checkpoint").start()])
        return rows_of(land_topic(read_topic(spark, source)))

    first = ingest(0)
    assert rows_of(table.read()) == first
    merge_equal_rows(table)
    merged = sorted(set(first), key=repr)
    assert rows_of(table.read()) == merged and len(merged) < len(first)
    compact_dates(table)
    assert rows_of(spark.table(table.name)) == merged and set(files(table).values()) == {1}
    both = ingest(1)
    after = collections.Counter(merged) + collections.Counter(both) - collections.Counter(first)
    assert collections.Counter(rows_of(table.read())) == after
    backfill_range(table, land_topic(read_topic(spark, source)), "2026-04-01", "2026-04-03")
    in_range = lambda r: "2026-04-01" <= r[-1] <= "2026-04-03"
    after = collections.Counter([r for r in after.elements() if not in_range(r)] + [r for r in both if in_range(r)])
    assert collections.Counter(rows_of(table.read())) == after
    whole = ingest(2)
    assert collections.Counter(rows_of(table.read())) == after + collections.Counter(whole) - collections.Counter(both)


def test_files_stay_few_over_many_batches(spark, table):
    draw, want, most = random.Random(3), [], 0
    for batch in range(50):
        rows = [(f"u{batch}", draw.randint(1, 3)) for _ in range(draw.choice([1, 5, 40]))]
        want += rows
        table.append(landed(spark, rows).repartition(3), "ingest", batch)
        if batch % 7 == 0:
            found = files(table)
            assert seen(table) == sorted(want)
            most = max(most, *found.values())
    assert seen(table) == sorted(want) and most <= 4
    assert sum(p.files for p in table.live_parts()) == sum(files(table).values())


def test_a_repeated_batch_adds_nothing(spark, table):
    table.append(landed(spark, [("a", 1)]), "ingest", 0)
    table.append(landed(spark, [("a", 1)]), "ingest", 0)
    table.append(landed(spark, [("b", 1)]), "other", 0)
    assert seen(table) == [("a", 1), ("b", 1)]


@pytest.mark.parametrize("step", ["_show", "_drop"])
def test_a_failure_between_the_steps_of_a_commit(spark, table, monkeypatch, step):
    """Before the view changes readers see nothing of the batch, afterwards all of it; a repeat completes it."""
    for batch in range(4):
        table.append(landed(spark, [("old", 1), ("old", 2)]), "ingest", batch)
    before, whole = seen(table), sorted([("old", 1), ("old", 2)] * 4 + [("new", 1), ("new", 3)])
    calls = []

    def fail(*args):
        calls.append(args)
        if step == "_show" or len(calls) > 1:  # the first clearing is that of the commit before
            raise RuntimeError("lost")
        return real(*args)

    real = getattr(table, step)
    monkeypatch.setattr(table, step, fail)
    with pytest.raises(RuntimeError, match="lost"):
        table.append(landed(spark, [("new", 1), ("new", 3)]), "ingest", 4)
    monkeypatch.undo()
    assert seen(table) == (before if step == "_show" else whole)
    table.append(landed(spark, [("new", 1), ("new", 3)]), "ingest", 4)
    table.append(landed(spark, []), "ingest", 5)
    assert seen(table) == whole


def test_a_folder_that_the_catalog_has_lost_is_not_begun_anew(spark, table):
    table.append(landed(spark, [("a", 1)]), "ingest", 0)
    with pytest.raises(ValueError, match="has files"):
        CommittedTable(spark, table.path, "another", "committed")


def test_a_commit_in_between_is_noticed(spark, table, monkeypatch):
    other = CommittedTable(spark, table.path, table.name.split(".")[1].strip("`"), "committed")
    real = table._write

    def write(*args, **more):
        monkeypatch.undo()
        other.append(landed(spark, [("b", 2)]), "other", 0)
        return real(*args, **more)

    monkeypatch.setattr(table, "_write", write)
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(landed(spark, [("a", 1)]), "ingest", 0)
    assert seen(table) == [("b", 2)]
    table.append(landed(spark, [("a", 1)]), "ingest", 0)
    assert seen(table) == [("a", 1), ("b", 2)]
