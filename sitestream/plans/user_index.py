"""Find a user's landed events without reading the whole table.

The index names, for each user, the data files that hold events of theirs. It
grows with the table: parts of the table are immutable, so only those that came
since the last refresh are read. Entries of parts that upkeep has replaced are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitestream.plans.committed import CommittedTable
from sitestream.schema import LANDED_COLUMNS
from sitestream.streaming.upsert import read_batches

#: A look-up reads one of so many slices of the index for each user.
SLICES = 64
ENTRIES = "user long, date string, part string, file string, slice int"


def same_user(user_id: Column) -> Column:
    """User ids count as equal without white space around them and in any case."""
    return F.lower(F.regexp_replace(user_id, r"(?U)^\s+|\s+$", ""))


class UserIndex:
    """The index of a committed table, in folders under ``root``."""

    def __init__(self, table: CommittedTable, root: str):
        self.table, self.root = table, root.rstrip("/")

    def entries(self) -> DataFrame:
        return read_batches(self.table.spark, self.root, StructType.fromDDL(ENTRIES))

    def refresh(self) -> None:
        """Add the parts that the table has gained. A part without users has an entry too, with the user null."""
        known = {f"{r.date}/{r.part}" for r in self.entries().select("date", "part").distinct().collect()}  # a few a date
        new = [name for p in self.table.live_parts() if (name := f"{p.date}/{p.name}") not in known]
        if new:
            rows = self.table.read_parts().where(F.concat_ws("/", "date", "part").isin(new))
            user = F.xxhash64(same_user(F.col("user_id")))
            pairs = rows.select(F.when(F.col("user_id").isNotNull(), user).alias("user"), "date", "part", F.col("_metadata.file_path").alias("file")).distinct()
            sliced = pairs.withColumn("slice", F.coalesce(F.pmod("user", F.lit(SLICES)), F.lit(0)).cast("int"))
            sliced.repartition("slice").write.mode("append").partitionBy("slice").parquet(self.root)

    def files(self, users: Iterable[str]) -> list[str]:
        """The data files that may hold events of the given users."""
        spark = self.table.spark
        asked = spark.createDataFrame([(u,) for u in set(users)], "user_id string").select(F.xxhash64(same_user(F.col("user_id"))).alias("user"))
        hashes = [r.user for r in asked.distinct().collect()]
        found = self.entries().where(F.col("slice").isin([h % SLICES for h in hashes]) & F.col("user").isin(hashes))
        live = {f"{p.date}/{p.name}" for p in self.table.live_parts()}
        return sorted({r.file for r in found.select("date", "part", "file").distinct().collect() if f"{r.date}/{r.part}" in live})

    def history(self, users: Iterable[str]) -> DataFrame:
        """Every landed event of the given users, as it landed, read from their files only."""
        users = list(users)
        asked = self.table.spark.createDataFrame([(u,) for u in set(users)], "asked string").select(same_user(F.col("asked")).alias("asked")).distinct()
        rows = self.table.read_parts().where(F.col("_metadata.file_path").isin(self.files(users)))
        return rows.join(F.broadcast(asked), same_user(F.col("user_id")) == F.col("asked"), "left_semi").select(*LANDED_COLUMNS)
