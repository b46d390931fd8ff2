"""Which records of a topic have arrived before, kept as ranges of offsets.

A topic numbers its records without many gaps. So all that has been seen of a
partition is a few ranges, where a state store would keep a row for each record
for ever. Offsets are cut into blocks: a batch touches only the blocks of its
own offsets, and no block has more ranges than half its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.schema import RECORD_KEY
from sitestream.streaming.upsert import KeyedBatches

#: Offsets in a block.
BLOCK = 8192
BLOCK_KEY = ["topic", "partition", "block"]
RANGES = "topic string, partition int, block long, ranges array<struct<first: long, last: long>>"


class SeenOffsets:
    """The offsets of all earlier batches, in folders under ``root``."""

    def __init__(self, root: str):
        self.blocks = KeyedBatches(root, BLOCK_KEY, StructType.fromDDL(RANGES))

    def new_records(self, rows: DataFrame, batch: int) -> DataFrame:
        """One row for each record of a batch that no earlier batch had, and remember them.

        A batch that is repeated after a failure gives the same rows again,
        since only what lies before it counts. Copies of a record are equal.
        """
        spark = rows.sparkSession
        before = self.blocks.read(spark, before=batch)
        numbered = rows.dropDuplicates(RECORD_KEY).withColumn("block", F.floor(F.col("offset") / BLOCK))
        found = numbered.join(before, BLOCK_KEY, "left")
        fresh = found.where(~F.coalesce(F.exists("ranges", lambda r: F.col("offset").between(r["first"], r["last"])), F.lit(False)))

        touched = numbered.select(BLOCK_KEY).distinct()
        earlier = before.join(touched, BLOCK_KEY, "left_semi").select(*BLOCK_KEY, F.inline("ranges"))
        single = numbered.select(*BLOCK_KEY, F.col("offset").alias("first"), F.col("offset").alias("last"))
        by_place = Window.partitionBy(*BLOCK_KEY).orderBy("first", "last")
        reach = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
        parts = earlier.unionByName(single).withColumn("apart", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
        stretches = parts.withColumn("stretch", F.sum("apart").over(by_place)).groupBy(*BLOCK_KEY, "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        self.blocks(stretches.groupBy(*BLOCK_KEY).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")), batch)
        return fresh.select(rows.columns)
