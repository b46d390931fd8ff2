"""Copy removal switch, and maintenance of tables that the ingest wrote."""

from __future__ import annotations

import collections
import math
import os
import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from sitestream.operators.ingest import land_topic
from sitestream.operators.maintenance import backfill_dates, compact, file_layout, files_per_date, merge_distinct
from sitestream.plans.catalog import switch_dates
from sitestream.schema import RECORD_KEY
from sitestream.sources.tables import read_landed
from sitestream.sources.topic import read_topic, stream_topic
from sitestream.streaming.pipeline import run_ingest


def test_dedupe_off_equals_on_without_copies(spark, sf001):
    work = tempfile.mkdtemp(prefix="sitestream-nodup-")
    topic = read_topic(spark, os.path.join(sf001, "site_topic.parquet")).dropDuplicates(RECORD_KEY)
    topic.write.parquet(f"{work}/topic")
    run_ingest(spark, stream_topic(spark, f"{work}/topic"), f"{work}/a", f"{work}/ck_a", dedupe=True)
    run_ingest(spark, stream_topic(spark, f"{work}/topic"), f"{work}/b", f"{work}/ck_b", dedupe=False)
    a, b = rows_of(read_landed(spark, f"{work}/a")), rows_of(read_landed(spark, f"{work}/b"))
    assert a == b == rows_of(land_topic(topic, dedupe=False))


def test_compaction_files_follow_target_size(spark, sf01):
    work = tempfile.mkdtemp(prefix="sitestream-compact-")
    landed = read_landed(spark, os.path.join(sf01, "site_landed.parquet"))
    landed.repartition(8).write.partitionBy("date").parquet(f"{work}/v0")
    source = read_landed(spark, f"{work}/v0")
    on_disk = collections.Counter()
    for path in source.inputFiles():
        on_disk[path.split("date=")[1][:10]] += os.path.getsize(path.removeprefix("file:").replace("//", "/"))
    assert {r.date: r.bytes for r in file_layout(source).collect()} == on_disk
    target = 20_000
    out = compact(spark, f"{work}/v0", f"{work}/v1", target_file_bytes=target)
    assert rows_of(out) == rows_of(landed)
    files = {r.date: r.files for r in files_per_date(spark, f"{work}/v1").collect()}
    for d, size in on_disk.items():
        want = max(1, math.ceil(size / target))
        # Rows hash over the slots, so a tiny date may leave a slot empty.
        assert 1 <= files[d] <= want
    assert max(files.values()) > 1


def test_maintained_ingest_table_is_read_through_the_catalog(spark, sf001):
    work = tempfile.mkdtemp(prefix="sitestream-maintain-")
    topic = os.path.join(sf001, "site_topic.parquet")
    _, name = run_ingest(spark, stream_topic(spark, topic), f"{work}/landed", f"{work}/ck", table="maintained", database="maintenance")
    landed = rows_of(spark.table(name))
    compact(spark, f"{work}/landed", f"{work}/v1")
    switch_dates(spark, name, f"{work}/v1")
    assert rows_of(spark.table(name)) == landed
    assert all("/v1/" in f for f in spark.table(name).inputFiles())

    # The replay lacks one date of the range, and holds rows outside it.
    first, gap, last = "2026-03-05", "2026-03-07", "2026-03-09"
    replay = land_topic(read_topic(spark, topic)).where(f"date <> '{gap}'").limit(600)
    replay.write.parquet(f"{work}/replay")
    replay = read_landed(spark, f"{work}/replay")
    out = rows_of(backfill_dates(spark, name, replay, first, last, f"{work}/backfill"))
    kept = [r for r in landed if not first <= r[-1] <= last]
    assert out == sorted(kept + [r for r in rows_of(replay) if first <= r[-1] <= last], key=repr)
    assert any(r[-1] == gap for r in landed) and not any(r[-1] == gap for r in out)



def test_backfill_of_a_table_that_the_ingest_has_just_written(spark, sf001):
    work = tempfile.mkdtemp(prefix="sitestream-fresh-")
    topic = os.path.join(sf001, "site_topic.parquet")
    _, name = run_ingest(spark, stream_topic(spark, topic), f"{work}/landed", f"{work}/ck", table="fresh", database="maintenance")
    landed = rows_of(spark.table(name))
    day = "2026-03-05"
    nothing = read_landed(spark, f"{work}/landed").limit(0)
    assert rows_of(backfill_dates(spark, name, nothing, day, day, f"{work}/v1")) == [r for r in landed if r[-1] != day]
    again = read_landed(spark, f"{work}/landed")
    assert rows_of(backfill_dates(spark, name, again, day, day, f"{work}/v2")) == landed


def test_a_merge_writes_only_what_changes(spark, sf001):
    work = tempfile.mkdtemp(prefix="sitestream-merge-")
    topic = os.path.join(sf001, "site_topic.parquet")
    _, name = run_ingest(spark, stream_topic(spark, topic), f"{work}/landed", f"{work}/ck", table="merged", database="maintenance")
    landed = rows_of(spark.table(name))
    again = read_landed(spark, f"{work}/landed")
    distinct = sorted(set(landed), key=repr)
    assert len(distinct) < len(landed)
    assert rows_of(merge_distinct(spark, name, again, f"{work}/v1")) == distinct
    for whole in (True, False):
        assert rows_of(merge_distinct(spark, name, again, f"{work}/none", whole)) == distinct
    assert not os.path.exists(f"{work}/none")

    # One changed row, on one date: only that date is written.
    new = again.where("date = '2026-03-07'").limit(1).withColumn("user_id", F.lit("someone new"))
    new.write.parquet(f"{work}/new")
    new = read_landed(spark, f"{work}/new")
    assert rows_of(merge_distinct(spark, name, new, f"{work}/v2", whole=False)) == sorted(distinct + rows_of(new), key=repr)
    assert [d for d in os.listdir(f"{work}/v2") if d.startswith("date=")] == ["date=2026-03-07"]
