"""Copies of records are found by ranges of offsets, over batches and restarts."""

import random
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.streaming import offsets
from sitestream.streaming.offsets import SeenOffsets
from sitestream.streaming.upsert import KeyedBatches

SCHEMA = "topic string, partition int, offset long, value string"


def test_each_record_comes_once(spark, monkeypatch):
    monkeypatch.setattr(offsets, "BLOCK", 16)
    root, draw, had = tempfile.mkdtemp(prefix="sitestream-seen-"), random.Random(5), set()
    for batch in range(9):
        keys = [(draw.choice("ab"), draw.randrange(2), draw.randrange(15 * batch, 15 * batch + 40)) for _ in range(60)]
        rows = spark.createDataFrame([(*k, "x") for k in keys], SCHEMA)
        for _ in range(1 + (batch % 3 == 1)):  # now and then a batch is repeated after a failure
            got = SeenOffsets(root).new_records(rows, batch)
            assert got.columns == rows.columns
            assert sorted((r.topic, r.partition, r.offset) for r in got.collect()) == sorted(set(keys) - had)
        had |= set(keys)
    held = {(r.topic, r.partition, k) for r in SeenOffsets(root).blocks.read(spark).collect() for a, b in r.ranges for k in range(a, b + 1)}
    assert held == had


def test_offsets_without_gaps_need_a_row_a_block(spark):
    seen = SeenOffsets(tempfile.mkdtemp(prefix="sitestream-dense-"))
    for batch in range(3):
        rows = spark.range(batch * 30_000, (batch + 1) * 30_000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("").alias("value"))
        assert seen.new_records(rows, batch).count() == 30_000
    blocks = seen.blocks.read(spark).collect()
    assert len(blocks) == 90_000 // offsets.BLOCK + 1 and all(len(b.ranges) == 1 for b in blocks)


def test_old_batches_are_folded(spark):
    root = tempfile.mkdtemp(prefix="sitestream-fold-")
    schema = StructType.fromDDL("k int, v int")
    sink, want, draw = KeyedBatches(f"{root}/rows", ["k"], schema, fold_every=4), {}, random.Random(2)
    before = {}
    for batch in range(14):
        before[batch] = dict(want)
        rows = [(k, batch) for k in draw.sample(range(30), 5)]
        sink(spark.createDataFrame(rows, schema), batch)
        want |= dict(rows)
    assert {r.k: r.v for r in sink.read(spark).collect()} == want
    for batch in (0, 3, 4, 5, 12):
        assert {r.k: r.v for r in sink.read(spark, before=batch).collect()} == before[batch]
    plan = sink.read(spark)._jdf.queryExecution().executedPlan().toString()
    assert "(_batch#" in plan and "= 11)" in plan and "> 11)" in plan  # older folders are left out
